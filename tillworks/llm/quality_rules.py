"""Low-quality document filtering with two fixed rules and a decision list learned from labelled documents.

All statistics are computed per row with array functions, and the rules compile to one CASE expression. Filtering a
corpus therefore takes a single pass with no shuffle, and every rejected document records the rule it failed.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import WORD_PATTERN, bind_once, null_to_empty
from tillworks.llm.decision_list import Rule, first_matching_rule, learn_rules

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_nonletters",
)
# Ratio features, as (numerator, denominator), that the learned rules can use in addition to the word count.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "nonletter_share": ("n_nonletters", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `STATISTICS` columns, computed over the full `text`. All are 0 for null text.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points, of which `n_symbols` are in
    `#*$%&|<>`, `n_capitals` are uppercase letters and `n_nonletters` are not letters. `n_lines` counts non-blank lines,
    and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by a word trigram
    that occurs more than once in the text.
    """
    text = null_to_empty("text")

    def count_chars_excluding(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            count_chars_excluding("[^#*$%&|<>]"),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _find_repeated_words(words),
            F.size(lines),
            count_chars_excluding(r"\P{Lu}"),
            count_chars_excluding(r"[\p{L}\p{M}\x20\x09-\x0D]"),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = bind_once(
        all_words,
        lambda words: bind_once(
            all_lines, lambda lines: build_statistics(words, lines)
        ),
    )
    # A generator is evaluated once per row, whereas a projection would be inlined into every downstream filter.
    return docs.drop(*STATISTICS).select("*", F.inline(F.array(stats)))


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules that flag documents whose `quality` is 0 in `labels`, joined on `doc_id`.

    Trains on a hash-based sample of at most `max_examples` labelled documents. Labels containing nulls are ignored,
    duplicate rows count once, and conflicting labels resolve to the highest quality. Returns no rules unless both
    classes are present.
    """
    order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("junk"))
    )
    sample = F.broadcast(targets.orderBy(*order).limit(max_examples))
    features = _feature_columns()
    examples = (
        add_text_statistics(docs.select("doc_id", "text").join(sample, "doc_id"))
        .drop("text")
        .distinct()
    )
    rows = (
        examples.orderBy(*order, *STATISTICS)
        .limit(max_examples)
        .select("junk", *features.values())
        .collect()
    )
    is_low_quality, *columns = (
        np.array(rows, float).reshape(len(rows), len(features) + 1).T
    )
    return learn_rules(
        dict(zip(features, columns, strict=True)), is_low_quality > 0, seed=seed
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace the statistics columns, `base_failed`, `rule` and `kept`. No rows are dropped.

    `base_failed` flags texts with fewer than `MIN_WORDS` words, including null and empty texts, or with more than
    `MAX_REPEATED_PERCENT` percent repeated words. `rule` is the first learned rule that flags the text. `kept` is true
    if neither applies.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return (
        add_text_statistics(docs.drop("base_failed", "rule", "kept"))
        .withColumns(
            {
                "base_failed": base_failed,
                "rule": first_matching_rule(rules, _feature_columns()),
            }
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numer) / F.greatest(F.col(denom), F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words")}


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. Sorting the entries must also order them by key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                [key(F.get(ordered, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(F.sort_array(entries), keep_duplicates)


def _find_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits. Sorting these
    yields a small set of candidates, whose words are then compared to rule out hash collisions.
    """

    def trigram_at(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    packed = F.transform(
        F.slice(words, 3, F.size(words)),
        lambda _, i: F.shiftleft(F.hash(*trigram_at(i)).cast("long"), 32) + i,
    )
    candidates = _filter_duplicate_entries(
        packed, lambda value: F.shiftright(value, 32)
    )
    starts = F.transform(
        candidates, lambda value: value.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    trigrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *trigram_at(i)).alias("words"), i.alias("at")
        ),
    )
    repeat_starts = _filter_duplicate_entries(trigrams, lambda entry: entry["words"])[
        "at"
    ]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(repeat_starts, lambda i: F.array(i, i + 1, i + 2)))
        )
    )
