"""Test the generic operators against brute-force reference results."""

from collections import Counter
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.records import row_multiset, frame
from tillworks.operators.components import find_component_roots
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.joins import flag_matches, lookup
from tillworks.operators.ranking import (
    running_total,
    sample_range_bucket,
    top_n_per_group,
)

# Many small baskets, 12 that exceed a size threshold of 6, and an item that is only bought alone.
_random = Random(1)
BASKETS = [
    sorted(_random.sample("abcdefghijklmn", size))
    for size in [1, 2, 3, 4, 5] * 12 + [7, 9, 11, 14] * 3
]
BASKETS += [["z"]]
BASKET_SIZE_THRESHOLDS = pytest.mark.parametrize(
    "large", [100, 6], ids=["small baskets", "large baskets"]
)


@pytest.fixture
def members(spark):
    rows = [(f"B{i}", item) for i, basket in enumerate(BASKETS) for item in basket]
    return frame(spark, rows, "basket string, item string")


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = Random(3).sample(range(100, 200), 100)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(40, 60)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    expected = [
        *((node, 100) for node in range(101, 200)),
        *((node, 40) for node in range(41, 60)),
        (9, 8),
    ]
    assert row_multiset(
        find_component_roots(frame(spark, edges, "a int, b int"))
    ) == Counter(expected)


@pytest.mark.parametrize("version", [None, "version"])
def test_deduplicates_by_key_and_flags_conflicts(spark, version):
    choice = Random(4).choice
    rows = [
        (
            choice(range(150)),
            choice([None, 1, 2, 2, 3, 3]),
            choice([None, "a", "a", "b"]),
        )
        for _ in range(400)
    ]
    deduplicated_df = settle_keys(
        frame(spark, rows, "key int, version int, text string").repartition(3),
        ["key"],
        version,
    )
    results = {row.key: row for row in deduplicated_df.collect()}
    for key, row_count in Counter(row[0] for row in rows).items():
        candidates = {row for row in rows if row[0] == key}
        versions = {row[1] for row in candidates}
        if version and None not in versions:
            candidates = {row for row in candidates if row[1] == max(versions)}
        assert (results[key].row_count, results[key].contested) == (
            row_count,
            len(candidates) > 1,
        )
        assert results[key][:3] in candidates


@pytest.mark.parametrize("band", [None, "position div 7"])
def test_running_total_accumulates_across_partitions(spark, band):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    amounts = {
        "long": [(position * 37) % 11 - 3 for position in range(200)],
        "short": [5],
    }
    rows = [
        (name, position, amount)
        for name in amounts
        for position, amount in enumerate(amounts[name])
    ]
    df = frame(
        session,
        Random(5).sample(rows, len(rows)),
        "name string, position int, amount int",
    )
    result_df = running_total(
        df, F.col("amount"), ["position"], ["name"], F.expr(band) if band else None
    )
    expected = [
        (name, position, cumulative_sum, sum(amounts[name]))
        for name in amounts
        for position, cumulative_sum in enumerate(accumulate(amounts[name]))
    ]
    assert row_multiset(
        result_df, "name", "position", "running_total", "group_total"
    ) == Counter(expected)


def test_sampled_range_buckets_preserve_order_and_split_ties(spark):
    df = spark.range(4000).selectExpr(
        "cast(id % 2 AS decimal(18,2)) AS amount", "'é\\'' || id AS key"
    )
    sorted_df = df.withColumn(
        "band", sample_range_bucket(df, -df.amount, df.key)
    ).orderBy(F.desc("amount"), "key")
    buckets = [row.band for row in sorted_df.collect()]
    assert buckets == sorted(buckets) and max(Counter(buckets).values()) < 2000


def test_top_n_per_group(spark):
    df = frame(
        spark, [("a", 1), ("a", 3), ("a", 2), ("b", 1)], "name string, value int"
    )
    top_df = top_n_per_group(df, "place", [F.desc("value")], ["name"], size=2)
    assert row_multiset(top_df) == Counter([("a", 3, 1), ("a", 2, 2), ("b", 1, 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("equals", ["=", "<=>"])
def test_lookup_matches_standard_join(spark, how, equals):
    df = frame(
        spark,
        [("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)],
        "key string, value int",
    )
    lookup_df = frame(
        spark, [("a", "x"), ("a", "y"), (None, "z")], "id string, label string"
    )
    expected_df = df.join(lookup_df, F.expr(f"key {equals} id"), how).drop("id")
    assert row_multiset(
        lookup(df, lookup_df, {"key": "id"}, how, null_safe=equals == "<=>")
    ) == row_multiset(expected_df)


@pytest.mark.parametrize("kind", ["bigint", "decimal(12,2)", "double", "string"])
def test_lookup_matches_join_keys_of_different_types(spark, kind):
    df, lookup_df = (
        spark.range(5).selectExpr(f"cast(id AS {key_type}) AS key")
        for key_type in ("int", kind)
    )
    assert (
        lookup(df, lookup_df, "key").count()
        == lookup(lookup_df, df, "key").count()
        == 5
    )


def test_flag_matches_does_not_duplicate_rows_or_match_nulls(spark):
    df = frame(spark, [("a",), ("b",), (None,)], "key string")
    keys_df = frame(spark, [("a",), ("a",), (None,)], "key string")
    assert row_multiset(flag_matches(df, "key", keys_df, "found")) == Counter(
        [("a", True), ("b", False), (None, False)]
    )
