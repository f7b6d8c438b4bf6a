from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import add_extra_columns
from tests.records import frame
from tillworks.llm import top_k as search
from tillworks.llm.top_k import top_k

SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: a * b,
    "euclidean": lambda a, b: -((a - b) ** 2),
}


def make_embeddings_df(spark, rows, element_type="bigint"):
    return frame(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def brute_force_top_k(queries, candidates, k, metric):
    for query_id, query in queries:
        scored = [
            (
                -sum(
                    SCORE_FUNCTIONS[metric](*pair)
                    for pair in zip_longest(query, vector, fillvalue=0)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
@pytest.mark.parametrize(
    "block_components", [1 << 20, 1500], ids=["large blocks", "small blocks"]
)
def test_top_k_matches_brute_force(spark, metric, block_components):
    rng = np.random.default_rng(1)
    random_walks = rng.integers(-3, 4, (900, 37)).cumsum(axis=1).tolist()
    # Include many ties, mismatched dimensions, and scores that are indistinguishable in double precision.
    rows = list(
        enumerate(
            [
                *random_walks,
                *[random_walks[0]] * 300,
                [],
                [0] * 37,
                [5],
                [1] * 70,
                [2**30, 1],
                [2**30, 2],
            ]
        )
    )
    queries = rows[::25] + rows[-6:]
    candidates = [*rows, rows[1], rows[-1]]
    candidates_df = add_extra_columns(
        make_embeddings_df(spark, candidates), "id", "vector", "score", "query_block"
    )
    result_df = top_k(
        make_embeddings_df(spark, queries),
        candidates_df,
        5,
        metric,
        block_components=block_components,
    )
    assert sorted(result_df.collect()) == sorted(
        set(brute_force_top_k(queries, candidates, 5, metric))
    )


def test_heavily_duplicated_row_fills_ranking_but_is_capped_at_k_copies(spark):
    rows = [(1, [1, 1]), (2, [9, 9]), (2, [9, 9]), *[(3, [5, 5])] * 5000]
    candidates_df = make_embeddings_df(spark, rows)
    actual = top_k(make_embeddings_df(spark, rows[:1]), candidates_df, 5).collect()
    assert sorted(actual) == list(brute_force_top_k(rows[:1], rows, 5, "inner_product"))
    assert (
        search._limit_duplicates(candidates_df.toDF("id", "vector"), 5).count()
        == 1 + 2 + 5
    )


def test_most_pairs_are_pruned_before_exact_scoring():
    vectors = np.random.default_rng(2).standard_normal((2000, 64)).cumsum(axis=1)
    block = search._VectorBlock.of(
        pa.table({"id": np.arange(len(vectors)), "vector": vectors.tolist()}), 64
    )
    fifth_best_scores = -np.sort(
        np.square(vectors[:20, None] - vectors).sum(axis=2), axis=1
    )[:, 5]
    rows, _ = search._TopKSearch(5, by_distance=True).survivors(
        block[:20], block, fifth_best_scores
    )
    assert 20 * 5 <= len(rows) < 20 * 10


def test_invalid_vectors_are_ignored(spark):
    invalid_rows = [
        (3, None),
        (4, [None, 1.0]),
        (5, [float("nan")]),
        (6, [float("-inf")]),
        (None, [9.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [(1, [1.0, 0.5]), (2, [-1.0, 1.0]), *invalid_rows], "float"
    )
    assert sorted(top_k(embeddings_df, embeddings_df, 5).collect()) == [
        (1, 1, 2, -0.5),
        (2, 1, 1, -0.5),
    ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_df = make_embeddings_df(spark, [(1, [1])])
    empty_df = make_embeddings_df(spark, [])
    assert [
        top_k(*inputs, 3).count()
        for inputs in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    ] == [0, 0, 0]


def test_raises_when_score_overflows_long(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="does not fit"):
        top_k(embeddings_df, embeddings_df, 1).collect()
