"""Exact top-k vector search with coarse-to-fine pruning on segment means and standard deviations.

For two vectors split into segments of n components, the squared distance is at least the sum over the segments of
n (mean - mean')^2 + n (std - std')^2, and shorter segments tighten that bound. See Hwang, Han and Ahn,
"A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (CVPR 2012). Since
2 dot(q, x) = |q|^2 + |x|^2 - distance^2, this also gives an upper bound on the inner product. A pair is pruned as
soon as it cannot reach its query's k-th best score, and the remaining pairs are scored exactly.

Queries and candidates are both hash-partitioned into blocks of bounded size, so neither is collected or broadcast.
Each task searches one pair of blocks and sends at most k rows per query to the next shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillworks.llm.arrays import run_offsets
from tillworks.operators.ranking import top_n_per_group

_QUERIES_PER_STEP = 256
_CANDIDATES_PER_STEP = 1024
_COMPONENTS_PER_GATHER = 1 << 17
# When at least this fraction of pairs remains, one matrix multiplication is cheaper than per-pair dot products.
_DENSITY_THRESHOLD = 0.03
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    *,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Only the `vec_id` and `embedding` columns are read. The score is the inner product or the negative squared
    distance. It is an exact long if both inputs hold integers (overflow raises an error), and a double otherwise.
    Ties go to the smaller `vec_id`, and a query never matches its own id. If there are fewer than `k` candidates,
    all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
    zero-padded. Candidates with the same id remain separate rows, and queries with the same id share one ranking.
    `block_components` bounds memory per task and does not affect results.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    element_types = [
        df.select("embedding").schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = _prepare_vectors(
        queries, numeric_type
    ).distinct(), _prepare_vectors(candidates, numeric_type)

    query_blocks, candidate_blocks = (
        ceil((df.agg(F.sum(F.size("vector") + 8)).first()[0] or 1) / block_components)
        for df in (queries, candidates)
    )
    candidate_blocks = max(
        candidate_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // query_blocks,
    )
    candidates = _limit_duplicates(candidates, k)
    tile_keys = ["query_block", "candidate_block"]
    search = _TopKSearch(k, by_distance=metric == "euclidean")
    matches = (
        _assign_block_pairs(
            queries, "query_block", query_blocks, "candidate_block", candidate_blocks
        )
        .groupBy(*tile_keys)
        .cogroup(
            _assign_block_pairs(
                candidates,
                "candidate_block",
                candidate_blocks,
                "query_block",
                query_blocks,
            ).groupBy(*tile_keys)
        )
        .applyInArrow(
            lambda left, right: search.of_tile(left, right),
            f"query_id long, vec_id long, score {numeric_type}",
        )
    )
    top_matches = top_n_per_group(
        matches, "rank", [F.desc("score"), "vec_id"], ["query_id"], k
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite("embedding"))
    return valid_df.selectExpr(
        "cast(vec_id AS long) AS id",
        f"cast(embedding AS array<{numeric_type}>) AS vector",
    )


def _limit_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` copies of each (id, vector): duplicates hash to one block, and no ranking needs more."""
    counts = vectors.groupBy("id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).cast("int").alias("copies")
    )
    return counts.select(
        "id", F.explode(F.array_repeat("vector", F.col("copies"))).alias("vector")
    )


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    return vectors.select(
        "id",
        "vector",
        F.pmod(F.hash("id", "vector"), F.lit(num_blocks)).alias(block_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
            other_block_col
        ),
    )


@dataclass(frozen=True)
class _VectorBlock:
    """A block of vectors with their squared norms and segment summaries.

    `summaries` holds one matrix per resolution, coarse to fine. Distances between summary rows are lower bounds
    on the distances between the corresponding rows of `values`.
    """

    ids: np.ndarray
    values: np.ndarray
    squares: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, dim: int) -> _VectorBlock:
        segment_lengths = [
            length for length in (1024, 256, 64, 16, 4) if 2 * length <= dim
        ] + [2]
        flat = pc.list_flatten(rows["vector"]).to_numpy()
        values = np.zeros(
            (len(rows), ceil(dim / segment_lengths[0]) * segment_lengths[0]), flat.dtype
        )
        values[
            np.arange(values.shape[1])
            < pc.list_value_length(rows["vector"]).to_numpy()[:, None]
        ] = flat
        floats = values.astype(np.float64)
        segmentations = (
            floats.reshape(len(rows), -1, length) for length in segment_lengths
        )
        summaries = [
            np.hstack([seg.mean(axis=2), seg.std(axis=2)]) * np.sqrt(seg.shape[2])
            for seg in segmentations
        ]
        return cls(
            rows["id"].to_numpy(), values, np.square(floats).sum(axis=1), summaries
        )

    def __getitem__(self, rows: slice) -> _VectorBlock:
        return _VectorBlock(
            self.ids[rows],
            self.values[rows],
            self.squares[rows],
            [summary[rows] for summary in self.summaries],
        )


@dataclass(frozen=True)
class _TopKSearch:
    k: int
    by_distance: bool

    def of_tile(self, query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        score_type = query_rows.schema.field("vector").type.value_type
        tables = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
            ).empty_table()
        ]
        if len(query_rows) and len(candidate_rows):
            inputs = (query_rows, candidate_rows)
            dim = max(
                1,
                *(
                    pc.max(pc.list_value_length(rows["vector"])).as_py()
                    for rows in inputs
                ),
            )
            queries, candidates = (_VectorBlock.of(rows, dim) for rows in inputs)
            for start in range(0, len(query_rows), _QUERIES_PER_STEP):
                tables.append(
                    self._best(queries[start : start + _QUERIES_PER_STEP], candidates)
                )
        return pa.concat_tables(tables)

    def _best(self, queries: _VectorBlock, candidates: _VectorBlock) -> pa.Table:
        """Return the top k per query, scanning candidates in growing batches to get a pruning threshold early."""
        thresholds = np.full(len(queries.ids), -np.inf)
        best = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries.values.dtype),
        ]
        start = 0
        while start < len(candidates.ids):
            batch = candidates[
                start : start + min(start + 4 * self.k, _CANDIDATES_PER_STEP)
            ]
            start += len(batch.ids)
            rows, columns = self.survivors(queries, batch, thresholds)
            scores = self._exact(queries, batch, rows, columns)
            mask = scores >= thresholds[rows]
            rows, ids, scores = map(
                np.concatenate,
                zip(best, (rows[mask], batch.ids[columns[mask]], scores[mask])),
            )

            order = np.lexsort((ids, -scores, rows))
            group_offsets = run_offsets(rows[order])
            ranks = np.arange(1, len(order) + 1) - np.repeat(
                group_offsets[:-1], np.diff(group_offsets)
            )
            kth_indices = order[ranks == self.k]
            thresholds[rows[kth_indices]] = scores[kth_indices]
            best = [values[order[ranks <= self.k]] for values in (rows, ids, scores)]
        return pa.table(
            {"query_id": queries.ids[best[0]], "vec_id": best[1], "score": best[2]}
        )

    def survivors(
        self, queries: _VectorBlock, candidates: _VectorBlock, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of pairs whose score upper bound meets the query's threshold at every resolution."""
        sq_norm_sums = queries.squares[:, None] + candidates.squares
        max_sq_distance = (
            -thresholds[:, None]
            if self.by_distance
            else sq_norm_sums - 2 * thresholds[:, None]
        )
        # Summaries preserve norms, so the distance bound is `sq_norm_sums` minus twice the summaries' dot product.
        min_product = (sq_norm_sums * (1 - _TOLERANCE) - max_sq_distance) / 2
        mask = queries.ids[:, None] != candidates.ids
        for query_summary, candidate_summary in zip(
            queries.summaries, candidates.summaries, strict=True
        ):
            if np.count_nonzero(mask) >= _DENSITY_THRESHOLD * mask.size:
                mask &= query_summary @ candidate_summary.T >= min_product
            else:
                pairs = np.nonzero(mask)
                mask[pairs] = (
                    _score_pairs(
                        query_summary, candidate_summary, *pairs, by_distance=False
                    )
                    >= min_product[pairs]
                )
        return np.nonzero(mask)

    def _exact(
        self,
        queries: _VectorBlock,
        candidates: _VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        query_vectors = queries.values
        candidate_vectors = candidates.values
        if (
            query_vectors.dtype == np.int64
            and queries.squares.max() + candidates.squares.max() >= 2.0**62
        ):
            estimates = _score_pairs(
                query_vectors.astype(float),
                candidate_vectors.astype(float),
                rows,
                columns,
                self.by_distance,
            )
            if (np.abs(estimates) >= 2.0**63).any():
                raise OverflowError(
                    "A score does not fit a long; search these vectors as doubles"
                )
        return _score_pairs(
            query_vectors, candidate_vectors, rows, columns, self.by_distance
        )


def _score_pairs(
    query_vectors: np.ndarray,
    candidate_vectors: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    scores = np.empty(len(rows), query_vectors.dtype)
    batch_size = ceil(_COMPONENTS_PER_GATHER / query_vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        left = query_vectors.take(rows[batch], axis=0)
        right = candidate_vectors.take(columns[batch], axis=0)
        if by_distance:
            left, right = left - right, right - left
        scores[batch] = np.einsum("ij,ij->i", left, right)
    return scores
