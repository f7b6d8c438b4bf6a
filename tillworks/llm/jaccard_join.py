"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Deduplicate identical texts into one *node*, so exact duplicates add no further cost.
2. Shuffle nodes by band hash. Nodes that share a hash, a *bucket*, are candidates.
3. Pack candidates into size-bounded *cells*, co-locating neighbours. A large group is split across many cells.
4. Two cells that share a bucket form a *tile*. A task verifies a tile's candidate pairs against their full n-gram
   sets. Every pair belongs to exactly one tile, and a text is shuffled once per tile rather than once per pair.
5. Tiles emit link counts and a spanning forest, never the pairs. Connected components give the clusters.

Counting links in a group of near-duplicates requires verifying all its pairs, distributed across tiles. Deduplication
does not: it first verifies each cell together with its leaders, then only compares nodes from different clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillworks.llm.arrays import (
    list_array,
    make_hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64_finalize,
    batched_udf,
)
from tillworks.llm.columns import digest
from tillworks.operators.components import find_component_roots
from tillworks.operators.joins import broadcast_if_small, lookup
from tillworks.storage.scratch import Workspace, materialize

# Per-node overhead added to the text size, so a cell of short texts also has a bounded row count.
_NODE_BYTES = 1024


@dataclass(frozen=True)
class LshBanding:
    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Choose the most rows per band (fewest false positives) that reach `recall` within `max_hashes` hashes."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose sets of `words`-grams have a Jaccard similarity of at least `threshold`.

    Texts are split on whitespace and lowercased. A text shorter than `words` yields one n-gram, and a blank text
    yields none and is never linked. N-grams are compared by 64-bit hash. A pair exactly at the threshold is found
    with probability `recall`, and more similar pairs with higher probability.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 320

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def similarity_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_bytes: int = 2 << 20,
) -> DataFrame:
    """Add or replace `class_id`, `n_links` and `n_copies` on a DataFrame with `doc_id` and `text` columns.

    `n_links` counts the other rows a row is linked to, and `n_copies` counts the exact duplicates among them.
    A cluster is a connected component, and its `class_id` is its minimum `doc_id`, or null if all its ids are null.
    Every row counts as a document, even if its id is duplicated or null. Null and blank texts are singleton clusters.
    Texts are never truncated. `cell_bytes` bounds task memory and does not affect results.
    """
    rows = _with_digests(docs.drop("class_id", "n_links", "n_copies"))
    return lookup(
        rows,
        _cluster_similar_texts(docs, similarity, cell_bytes, all_links=True),
        "digest",
        "left",
    ).select(
        "row.*",
        F.coalesce("class_id", "row.doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_bytes: int = 2 << 20,
) -> DataFrame:
    """Keep exactly one row per `similarity_join` cluster: one with the minimum `doc_id`, with all its columns."""
    rows = lookup(
        _with_digests(docs),
        _cluster_similar_texts(docs, similarity, cell_bytes, all_links=False),
        "digest",
        "left",
    )
    unique_rows = rows.filter("leads IS NULL OR leads AND n_copies = 0")
    # The representative row can only occur more than once if its text has exact duplicates.
    deduplicated_rows = rows.filter(
        "leads AND n_copies > 0 AND row.doc_id <=> class_id"
    ).dropDuplicates(["digest"])
    return unique_rows.union(deduplicated_rows).select("row.*")


def _with_digests(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), digest("text").alias("digest"))


def _cluster_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig, cell_bytes: int, all_links: bool
) -> DataFrame:
    """Return `digest`, the three join output columns and `leads` (is cluster representative) per distinct linked text.

    If `all_links` is false the clusters are the same, but links within a known cluster are skipped and not counted.
    """
    kernel = _MinHashKernel(similarity.words, similarity.threshold, similarity.banding)
    texts = docs.select(
        "doc_id",
        F.make_valid_utf8("text").alias("text"),
        digest("text").alias("digest"),
    )
    with Workspace() as workspace:
        nodes = workspace.store("nodes", _build_nodes(texts, kernel))
        members = _get_bucket_members(workspace, nodes)
        cells = _assign_cells(workspace, nodes, members, cell_bytes)
        member_cells = members.join(cells.select("node", "cell"), "node")
        if all_links:
            links = workspace.store(
                "links",
                _verify_candidates(
                    texts, cells, _get_candidate_cells(member_cells), kernel
                ),
            )
        else:
            local_cells = cells.selectExpr(
                "explode(array(node, leader)) AS node", "cell", "cell AS other"
            )
            local_links = workspace.store(
                "ties", _verify_candidates(texts, cells, local_cells, kernel)
            )
            candidate_cells = _get_cross_cluster_candidate_cells(
                workspace,
                member_cells,
                find_component_roots(local_links.select("node", "root")),
            )
            candidate_nodes = cells.join(candidate_cells, "node", "left_semi")
            links = workspace.store(
                "links",
                _verify_candidates(texts, candidate_nodes, candidate_cells, kernel),
            ).union(local_links)

        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = (
            nodes.join(link_counts, "node", "left")
            .filter("copies > 1 OR links IS NOT NULL")
            .join(find_component_roots(links.select("node", "root")), "node", "left")
            .selectExpr(
                "digest", "first_id", "copies", "links", "coalesce(root, node) AS root"
            )
        )
        representatives = linked_nodes.groupBy("root").agg(
            F.expr("min(struct(first_id IS NULL, first_id, digest)) AS first")
        )
        clusters = lookup(linked_nodes, representatives, "root").selectExpr(
            "digest",
            "first.first_id AS class_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "copies - 1 AS n_copies",
            "digest = first.digest AS leads",
        )
        return broadcast_if_small(materialize(clusters), row_bytes=80)


def _build_nodes(texts: DataFrame, kernel: _MinHashKernel) -> DataFrame:
    bands_udf = batched_udf(kernel.band_lists, "array<long>", 1 << 20)
    return (
        texts.select(
            "doc_id",
            "digest",
            F.octet_length("text").alias("size"),
            bands_udf(F.col("text")).alias("bands"),
        )
        .filter(F.size("bands") > 0)
        .groupBy("digest", "size", "bands")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_bucket_members(workspace: Workspace, nodes: DataFrame) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the bucket's minimum node as `leader`."""
    node_buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = workspace.store(
        "buckets", buckets.filter("members > 1").drop("members")
    )
    return workspace.store(
        "members",
        lookup(
            node_buckets, broadcast_if_small(shared_buckets, row_bytes=32), "bucket"
        ),
    )


def _assign_cells(
    workspace: Workspace, nodes: DataFrame, members: DataFrame, cell_bytes: int
) -> DataFrame:
    """Assign each candidate a `cell`, co-locating nodes with the same minimum leader and salting oversized groups."""
    node_leaders = (
        members.groupBy("node")
        .agg(F.min("leader").alias("leader"))
        .join(nodes.drop("bands"), "node")
    )
    node_leaders = workspace.store(
        "homes",
        node_leaders.withColumn("size", F.col("size").cast("long") + _NODE_BYTES),
    )
    num_cells = ceil((node_leaders.agg(F.sum("size")).first()[0] or 1) / cell_bytes)
    groups = node_leaders.groupBy("leader").agg(
        F.ceil(F.sum("size") / cell_bytes).alias("parts")
    )
    cell = F.pmod(
        F.hash("leader") + F.pmod(F.xxhash64("node"), "parts"), F.lit(num_cells)
    )
    return workspace.store(
        "cells", lookup(node_leaders, groups, "leader").withColumn("cell", cell)
    )


def _get_candidate_cells(member_cells: DataFrame) -> DataFrame:
    """Pair each `node` and its `cell` with every `other` cell that may contain a match, including its own."""
    return lookup(
        member_cells,
        member_cells.selectExpr("bucket", "cell AS other").distinct(),
        "bucket",
    )


def _get_cross_cluster_candidate_cells(
    workspace: Workspace, member_cells: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the subset of `_get_candidate_cells` where the `other` cell has a candidate from a different cluster."""
    member_cells = workspace.store(
        "classed",
        member_cells.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        ),
    )
    single_cluster = F.expr("if(min(root) = max(root), min(root), NULL) AS only_class")
    bucket_cells = member_cells.groupBy("bucket", F.col("cell").alias("other")).agg(
        single_cluster
    )
    cross_cluster = lookup(
        member_cells.select("bucket", "root").distinct(), bucket_cells, "bucket"
    ).filter("NOT root <=> only_class")
    candidate_cells = lookup(member_cells, cross_cluster, ["bucket", "root"])
    return workspace.store(
        "visits", candidate_cells.select("node", "cell", "other").distinct()
    )


def _verify_candidates(
    texts: DataFrame,
    cells: DataFrame,
    candidate_cells: DataFrame,
    kernel: _MinHashKernel,
) -> DataFrame:
    """Shuffle each candidate's text to the tiles given by `candidate_cells`, and verify the pairs in each tile."""
    candidates = broadcast_if_small(
        cells.select("node", "digest", "first_id", "copies"), row_bytes=80
    )
    candidate_texts = lookup(
        texts, candidates, {"doc_id": "first_id", "digest": "digest"}, null_safe=True
    )
    candidate_texts = candidate_texts.select("node", "copies", "text").dropDuplicates(
        ["node"]
    )
    node_tiles = candidate_cells.selectExpr(
        "node", "cell", "least(cell, other) AS low", "greatest(cell, other) AS high"
    ).distinct()
    tiles = candidate_texts.join(node_tiles, "node").groupBy("low", "high")
    return tiles.applyInArrow(
        lambda key, tile: kernel.verify_tile(key, tile),
        "node long, root long, links long",
    )


@dataclass(frozen=True)
class _MinHashKernel:
    """Executor-side MinHash computation and candidate verification."""

    words: int
    threshold: float
    banding: LshBanding

    def band_lists(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = self._ngrams(texts)
        non_empty = np.diff(offsets) > 0
        return list_array(
            self._bands(ngrams, offsets[:-1][non_empty]).ravel(),
            lengths_to_offsets(non_empty * self.banding.bands),
        )

    def verify_tile(self, key: tuple, tile: pa.Table) -> pa.Table:
        """Return the linked row count and tile-local component root of each node that has links in the tile."""
        tile = tile.sort_by("cell")
        nodes, cells, copies = (
            tile[name].to_numpy() for name in ("node", "cell", "copies")
        )
        ngrams, offsets = self._ngrams(tile["text"].combine_chunks())
        bands = self._bands(ngrams, offsets[:-1])
        vocabulary, ngram_ids = np.unique(ngrams, return_inverse=True)
        ngram_sets = [
            np.sort(ngram_ids[start:stop]) for start, stop in pairwise(offsets)
        ]
        ngram_sets = [ids[run_offsets(ids)[:-1]] for ids in ngram_sets]
        sizes = np.array([len(ids) for ids in ngram_sets])

        link_counts = np.zeros(len(nodes), np.int64)
        roots = nodes.copy()
        ngram_mask = np.zeros(len(vocabulary), np.uint8)
        low_cell, high_cell = (cell.as_py() for cell in key)
        high_start = np.searchsorted(cells, high_cell)
        for row in np.flatnonzero(cells == low_cell):
            scan_start = max(high_start, row + 1)
            candidates = scan_start + np.flatnonzero(
                (bands[scan_start:] == bands[row]).any(axis=1)
            )
            if not len(candidates):
                continue
            ngram_mask[ngram_sets[row]] = 1
            hits = ngram_mask.take(
                np.concatenate(
                    [ngram_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            ngram_mask[ngram_sets[row]] = 0
            intersection = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                intersection / (sizes[row] + sizes[candidates] - intersection)
                >= self.threshold
            ]
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            roots_to_merge = np.unique(roots[np.append(matches, row)])
            if len(roots_to_merge) > 1:
                roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge[0]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    def _ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all n-gram hashes, including duplicates, and each text's offset into it."""
        texts = pc.utf8_trim_whitespace(texts)
        word_lists = pc.utf8_split_whitespace(
            pc.if_else(pc.equal(texts, ""), None, texts)
        )
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        words = word_lists.flatten().dictionary_encode()
        vocabulary = (
            pc.utf8_lower(words.dictionary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )

        # Zero-pad the end of each text so a short text still yields one n-gram.
        starts = lengths_to_offsets(lengths + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = hashes.take(
            words.indices.to_numpy()
        )
        ngrams = sum(
            padded[shift : shift + starts[-1]] * multiplier
            for shift, multiplier in enumerate(make_hash_multipliers(self.words))
        )
        counts = np.maximum(lengths - self.words + 1, lengths > 0)
        return splitmix64_finalize(
            ngrams[concat_ranges(starts[:-1], counts)]
        ), lengths_to_offsets(counts)

    def _bands(self, ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per n-gram set, given the sets' offsets in `starts`."""
        bands = self.banding.bands
        rows = self.banding.rows
        values = ngrams.astype(np.uint32) | 1
        permuted = np.empty(len(ngrams), np.uint32)
        multipliers = make_hash_multipliers(bands * rows)
        signatures = np.empty((bands * rows, len(starts)), np.uint64)
        for multiplier, minhashes in zip(multipliers.astype(np.uint32), signatures):
            minhashes[:] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        hashes = (
            splitmix64_finalize(signatures * multipliers[:, None])
            .reshape(bands, rows, len(starts))
            .sum(axis=1)
        )
        return np.ascontiguousarray(hashes.T).view(np.int64)
