import pytest

from tillworks.llm.sampling import prefilter_sample_candidates, sample_per_group


@pytest.fixture
def rows(spark):
    kind_expr = "CASE WHEN id < 7 THEN 'rare' WHEN id % 3 > 0 THEN 'common' END AS kind"
    return spark.range(60_000).selectExpr(kind_expr, "xxhash64(id) AS lot")


@pytest.mark.parametrize("size", [1, 1500])
def test_sample_matches_full_sort_per_group(rows, size):
    keys_by_group = {}
    for group, sort_key in rows.collect():
        keys_by_group.setdefault(group, []).append(sort_key)
    expected = {
        (group, sort_key, rank)
        for group in keys_by_group
        for rank, sort_key in enumerate(sorted(keys_by_group[group])[:size], 1)
    }
    assert set(sample_per_group(rows, ["kind"], size).collect()) == expected


def test_prefilter_limits_rows_to_sort_in_large_groups(rows):
    counts = dict(
        prefilter_sample_candidates(rows, ["kind"], 200)
        .groupBy("kind")
        .count()
        .collect()
    )
    assert counts == pytest.approx({"rare": 7, "common": 500, None: 500}, rel=0.14)


def test_empty_input_returns_no_rows(rows):
    assert sample_per_group(rows.filter("false"), ["kind"], 5).collect() == []
