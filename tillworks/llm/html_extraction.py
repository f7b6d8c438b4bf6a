"""Extract the main text of web pages by inferring each host's template from token equivalence classes.

See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003).

1. A token's *occurrence vector* holds its count on each distinct page of its host. Recurring tokens with equal vectors
   form an *equivalence class*: they come from the same part of the template. Vectors are represented as sums of page
   hashes, which allows partial aggregation before the shuffle, so no task has to collect all pages of a host.
2. A class is *valid* if its tokens have a consistent order and it nests within the other classes. Containers that a
   layout inserts into a wrapper shared with other layouts do not nest as a group, so each becomes its own class.
3. The valid classes form the template, and the gaps between their tokens are its *slots*. Text statistics for each
   slot are aggregated over all pages of the host. Pages with the same element names share a *layout* and are joined
   only to the classes and slots of their tags, so the per-page payload does not grow with the host's layout count.
4. On each page, the container with the highest-weighted slots is the article. Markup hints such as `nav` or
   `class="comments"` are also used. For a single-page host they are the only signal besides the page's own text.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import batched_udf
from tillworks.llm.columns import url_host
from tillworks.llm.html_page import BLOCK_TAGS, Page
from tillworks.llm.html_template import Template
from tillworks.operators.joins import broadcast_if_small, lookup
from tillworks.storage.scratch import Workspace, materialize

# Tolerate a few malformed pages when validating a class.
_MIN_VALID_SHARE = 0.9
_LAYOUT_KEY = ["host", "layout"]
_START_TAG_PATTERN = rf"(?i)<(?:{'|'.join(sorted(BLOCK_TAGS))})\b[^>]*+"
_ELEMENT_NAME_PATTERN = r"""(?i)<\w++|\b(?:class|id)\s*+=[\s"']*+[^\s"']*+"""


def infer_templates(pages: DataFrame) -> DataFrame:
    """Infer the template of each `host` that has one from the `url` and `html` columns of all rows.

    Each output row holds one `class` or one `slot`, plus a `tag` present on every page that contains it. A class or
    slot must appear on at least two distinct pages, regardless of the host's page count. Rows without a host are
    dropped, and pages with identical tags and text are deduplicated.
    """
    with Workspace() as workspace:
        return materialize(
            _infer_from_outlines(
                workspace, *_build_outlines_and_layouts(workspace, pages)
            )
        )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace the `text` column with the article extracted from each row's `html`.

    `templates` is the output of `infer_templates` and is inferred from `pages` by default. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined in document order with a blank line. A single
    `br` is whitespace, and two in a row end a block. The whole page is parsed without truncation. Null, empty and
    boilerplate-only pages yield an empty string. Pages without a host are processed without a template. Ties between
    containers go to the first one. All input rows are preserved, including duplicates.
    """
    with Workspace() as workspace:
        outlines, layouts = _build_outlines_and_layouts(workspace, pages)
        templates = (
            _infer_from_outlines(workspace, outlines, layouts)
            if templates is None
            else templates
        )
        layout_templates = materialize(
            _serialize_layout_templates(
                layouts, templates, classes="class", slots="slot"
            )
        )
    keyed_pages = pages.drop("text").select(
        F.struct("*").alias("row"), url_host("url").alias("host"), _layout_hash("html")
    )
    keyed_pages = lookup(
        keyed_pages,
        broadcast_if_small(layout_templates, F.octet_length("template")),
        _LAYOUT_KEY,
        "left",
    )
    main_text_udf = F.arrow_udf(_extract_main_text_batch, "string").asNondeterministic()
    return keyed_pages.select(
        "row.*", main_text_udf(F.make_valid_utf8("row.html"), "template").alias("text")
    )


def _build_outlines_and_layouts(
    workspace: Workspace, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the outlines of pages that have a host, and their distinct (`host`, `layout`, `tag`) rows."""
    outline_udf = batched_udf(
        _parse_outlines,
        "struct<tokens:array<long>,characters:array<int>,linked:array<int>>",
        1 << 20,
    )
    pages_with_host = pages.select(
        url_host("url").alias("host"), F.make_valid_utf8("html").alias("html")
    ).filter("host != ''")
    parsed_pages = pages_with_host.select(
        "host", _layout_hash("html"), outline_udf(F.col("html")).alias("outline")
    )
    outlines = workspace.store(
        "outlines", parsed_pages.select(*_LAYOUT_KEY, "outline.*")
    )
    layouts = outlines.select(
        *_LAYOUT_KEY, F.explode(_distinct_tag_tokens("tokens")).alias("tag")
    ).distinct()
    return outlines, workspace.store("layouts", layouts)


def _infer_from_outlines(
    workspace: Workspace, outlines: DataFrame, layouts: DataFrame
) -> DataFrame:
    def map_outlines(classes: DataFrame, batch_fn: Callable, schema: str) -> DataFrame:
        layout_templates = workspace.store(
            "described", _serialize_layout_templates(layouts, classes, classes="class")
        )
        layout_templates = broadcast_if_small(
            layout_templates, F.octet_length("template")
        )
        return lookup(outlines, layout_templates, _LAYOUT_KEY).mapInArrow(
            batch_fn, f"host string, {schema}"
        )

    deduplicated = outlines.groupBy("host", "tokens", "characters", "linked").agg(
        F.min("layout").alias("layout")
    )
    outlines = workspace.store(
        "outlines", deduplicated.withColumn("page", F.hash("tokens"))
    )
    candidates = _add_representative_tag(
        _find_equivalence_classes(
            _build_occurrence_vectors(outlines).filter("pages > 1")
        )
    )
    counts_schema = (
        "origin long, whole boolean, tokens array<long>, pages long, valid long"
    )
    orderings = map_outlines(candidates, _count_valid_orderings, counts_schema)
    orderings = orderings.groupBy("host", "origin", "whole", "tokens", "pages").agg(
        F.sum("valid").alias("valid")
    )
    valid = orderings.filter(F.col("valid") >= _MIN_VALID_SHARE * F.col("pages"))
    valid = valid.selectExpr(
        "*", "max(whole) OVER (PARTITION BY host, origin) AS nests"
    ).filter("whole OR NOT nests")
    classes = workspace.store("classes", _add_representative_tag(valid))

    metric_columns = ("pages", "characters", "linked")
    slots = map_outlines(
        classes,
        _measure_slots,
        "tag long, slot long, pages long, characters long, linked long",
    )
    slots = slots.groupBy("host", "tag", "slot").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    slots = slots.filter("pages > 1").select(
        "host", "tag", F.struct("slot", *metric_columns).alias("slot")
    )
    return classes.unionByName(slots, allowMissingColumns=True)


def _distinct_tag_tokens(tokens_column: str) -> Column:
    return F.array_distinct(F.filter(tokens_column, lambda token: token % 2 == 0))


def _layout_hash(html_column: str) -> Column:
    """Hash the tags, classes and ids of a page's block elements, ignoring serial numbers.

    This needs no HTML parsing and does not affect results, since a layout includes the entries of all its pages.
    """
    start_tags = F.array_distinct(
        F.regexp_extract_all(
            F.make_valid_utf8(html_column), F.lit(_START_TAG_PATTERN), 0
        )
    )
    names = F.regexp_extract_all(
        F.array_join(start_tags, " "), F.lit(_ELEMENT_NAME_PATTERN), 0
    )

    def strip_numbers(name: Column) -> Column:
        return F.when(name.ilike("id%"), F.regexp_replace(name, r"\d", "")).otherwise(
            F.regexp_replace(name, r"[-_]\d+$", "")
        )

    return F.xxhash64(
        F.sort_array(F.array_distinct(F.transform(names, strip_numbers)))
    ).alias("layout")


def _build_occurrence_vectors(outlines: DataFrame) -> DataFrame:
    """Compute the occurrence `vector` and document frequency (`pages`) of each token per host."""
    occurrences = outlines.selectExpr(
        "host", "explode(tokens) AS token", "page", "0 AS present"
    )
    presence_flags = outlines.selectExpr(
        "host", "explode(array_distinct(tokens)) AS token", "0 AS page", "1 AS present"
    )
    grouped_tokens = occurrences.union(presence_flags).groupBy("host", "token")
    return grouped_tokens.agg(
        F.sum("page").alias("vector"), F.sum("present").alias("pages")
    )


def _find_equivalence_classes(vectors: DataFrame) -> DataFrame:
    """Group tokens by occurrence vector. Drop text-only classes, which are duplicated articles, not template parts."""
    classes = vectors.groupBy("host", "vector", "pages").agg(
        F.sort_array(F.collect_list("token")).alias("tokens")
    )
    return classes.filter(F.exists("tokens", lambda token: token % 2 == 0)).drop(
        "vector"
    )


def _add_representative_tag(classes: DataFrame) -> DataFrame:
    """Pick one tag per class as its join key. One is enough because a class's tokens all occur on the same pages."""
    tag = F.array_min(_distinct_tag_tokens("tokens"))
    return classes.select(
        "host", tag.alias("tag"), F.struct("tokens", "pages").alias("class")
    )


def _serialize_layout_templates(
    layouts: DataFrame, entries: DataFrame, **fields: str
) -> DataFrame:
    """Serialize each layout's `template` as JSON. `fields` maps each JSON field to the `entries` column to collect."""
    aggregations = (
        F.sort_array(F.collect_list(column)).alias(name)
        for name, column in fields.items()
    )
    layout_entries = lookup(layouts, entries, ["host", "tag"])
    return layout_entries.groupBy(*_LAYOUT_KEY).agg(
        F.to_json(F.struct(*aggregations)).alias("template")
    )


def _parse_outlines(htmls: pa.Array) -> pa.Array:
    """Parse each page into its tokens and the total and link text length of each block, in document order."""
    pages = [Page(html) for html in htmls.to_numpy(zero_copy_only=False)]
    columns = [
        pa.array([page.tokens for page in pages], pa.list_(pa.int64())),
        pa.array(
            [[len(block.text) for block in page.blocks] for page in pages],
            pa.list_(pa.int32()),
        ),
        pa.array(
            [[block.linked for block in page.blocks] for page in pages],
            pa.list_(pa.int32()),
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["tokens", "characters", "linked"])


def _rows(batch: pa.RecordBatch, *list_columns: str) -> Iterator[tuple]:
    """Iterate over a batch as tuples of host, parsed template and the values of `list_columns`."""
    columns = [
        batch["host"].to_numpy(False),
        map(cache(Template), batch["template"].to_numpy(False)),
    ]
    for name in list_columns:
        values, offsets = batch[name].values.to_numpy(), batch[name].offsets.to_numpy()
        columns.append(
            [values[start:stop].tolist() for start, stop in pairwise(offsets)]
        )
    return zip(*columns, strict=True)


def _count_valid_orderings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the pages on which each `whole` class and each of its parts is `valid`. `origin` identifies the class."""
    for batch in batches:
        counts = Counter(
            (
                host,
                template.classes[template.class_of[ordering[0]]][0],
                is_whole,
                tuple(ordering),
                template.pages_of[ordering[0]],
            )
            for host, template, tokens in _rows(batch, "tokens")
            for is_whole, orderings in (
                (True, template.valid_orders(tokens)),
                (False, template.parts(tokens)),
            )
            for ordering in orderings
        )
        if counts:
            columns = [*map(list, zip(*counts)), list(counts.values())]
            yield pa.record_batch(
                columns, ["host", "origin", "whole", "tokens", "pages", "valid"]
            )


def _measure_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_counts, total_chars, link_chars = Counter(), Counter(), Counter()
        for host, template, tokens, lengths, link_lengths in _rows(
            batch, "tokens", "characters", "linked"
        ):
            token_slots, _, slot_tags = template.nest(tokens)
            slot_keys = [
                (host, slot_tags.get(slot), slot)
                for token, slot in zip(tokens, token_slots)
                if token % 2
            ]
            page_counts.update(set(slot_keys))
            for key, length, link_length in zip(
                slot_keys, lengths, link_lengths, strict=True
            ):
                total_chars[key] += length
                link_chars[key] += link_length
        if rows := [
            (*key, page_counts[key], total_chars[key], link_chars[key])
            for key in page_counts
            if key[2] is not None
        ]:
            yield pa.record_batch(
                [*map(list, zip(*rows))],
                ["host", "tag", "slot", "pages", "characters", "linked"],
            )


def _extract_main_text_batch(htmls: pa.Array, descriptions: pa.Array) -> pa.Array:
    templates = map(cache(Template), descriptions.to_numpy(zero_copy_only=False))
    pages = map(Page, htmls.to_numpy(zero_copy_only=False))
    return pa.array(
        [template.main_text(page) for template, page in zip(templates, pages)],
        pa.string(),
    )
