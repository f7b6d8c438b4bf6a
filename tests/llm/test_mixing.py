from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import documents, extra_columns_preserved, add_extra_columns
from tests.records import frame
from tillworks.llm.mixing import (
    Tempered,
    keyword_topic,
    sample_mixture,
    compute_sampling_probabilities,
    word_count,
)

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"


def sum_tokens_by(rows, group_column, weight_column):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.n_tokens * (
            row[weight_column] if weight_column else 1
        )
    return dict(totals)


@pytest.mark.parametrize("few_cells", [1000, 0], ids=["one partition", "shuffled"])
def test_sample_meets_source_language_and_topic_targets(spark, monkeypatch, few_cells):
    monkeypatch.setattr("tillworks.llm.mixing._FEW_CELLS", few_cells)
    if not few_cells:
        # This path must not use a window, which would move all cells of a language into a single task.
        monkeypatch.delattr("tillworks.llm.mixing.Window")
    rng = Random(1)
    sources = rng.choices(["web", "books", None], [6, 2, 2], k=30_000)
    rows = [
        (
            n,
            source,
            rng.choice("eeed" if source == "web" else "ed"),
            rng.choice("aab"),
            rng.randint(1, 99),
        )
        for n, source in enumerate(sources)
    ]
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 5},
        "lang": Tempered(0),
        "topic": Tempered(0.5),
    }
    result = sample_mixture(
        frame(spark, rows, SCHEMA), targets, keep_share=0.4
    ).collect()

    token_budget = 0.4 * sum(row.n_tokens for row in result)
    topic_weights = {
        name: tokens**0.5
        for name, tokens in sum_tokens_by(result, "topic", None).items()
    }
    expected_weights = {
        "source": {"web": 2, "books": 1, None: 1},
        "lang": {"e": 1, "d": 1},
        "topic": topic_weights,
    }
    for column, weights in expected_weights.items():
        expected_tokens = {
            name: token_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        assert sum_tokens_by(result, column, "probability") == pytest.approx(
            expected_tokens, rel=1e-3
        )
        assert sum_tokens_by(result, column, "selected") == pytest.approx(
            expected_tokens, rel=0.05
        )


def test_shortfall_of_saturated_cell_is_redistributed(spark):
    rows = [
        (1, "a", "x", None, 10),
        (2, "a", "y", None, 100),
        (3, "b", "x", None, 100),
        (4, "b", "y", None, 790),
    ]
    cells = compute_sampling_probabilities(
        frame(spark, rows, SCHEMA),
        {"source": {"a": 1, "b": 3}, "lang": {"x": 1, "y": 3}},
        keep_share=0.4,
    )
    expected = {"ax": 1, "ay": 0.9, "bx": 0.9, "by": 210 / 790}
    assert {
        "".join(row.cell): row.probability for row in cells.collect()
    } == pytest.approx(expected, abs=1e-3)


def test_handles_edge_case_rows_and_infeasible_targets(spark):
    sizes = [
        ("small", 1),
        ("small", 1),
        ("large", 10**12),
        ("large", None),
        ("unlisted", 8),
        ("void", -3),
        (None, 0),
    ]
    rows = [(None, source, None, None, tokens) for source, tokens in sizes]
    extra_columns = ("cell", "tokens", "row", "factor")
    docs = add_extra_columns(frame(spark, rows, SCHEMA), "probability", *extra_columns)
    result = sample_mixture(
        docs,
        {"source": {"small": 1, "large": 1, "void": 1}, "lang": Tempered(1)},
        keep_share=0.5,
    ).collect()
    expected = {"small": 1, "large": 0.25, "unlisted": 0, "void": 0, None: 0}
    assert {row.source: row.probability for row in result} == pytest.approx(expected)
    assert len(result) == len(rows) and extra_columns_preserved(result, *extra_columns)
    assert all(
        row.selected == bool(row.probability) for row in result if row.source != "large"
    )


def test_accepts_empty_input_and_rejects_invalid_targets(spark):
    assert (
        sample_mixture(
            frame(spark, [], SCHEMA), {"source": Tempered(0)}, keep_share=1
        ).collect()
        == []
    )
    for targets, share in [
        ({}, 0.5),
        ({"source": {"a": -1}}, 0.5),
        ({"source": Tempered(0)}, 1.5),
    ]:
        with pytest.raises(ValueError):
            compute_sampling_probabilities(frame(spark, [], SCHEMA), targets, share)


def test_topic_and_word_count_use_full_text(spark):
    texts = [None, "", "A PRICE,\ta license.", "word " * 100_000 + "api_token price"]
    actual = (
        documents(spark, enumerate(texts))
        .select(keyword_topic("text"), word_count("text"))
        .collect()
    )
    assert actual == [
        ("general", 0),
        ("general", 0),
        ("commerce", 4),
        ("software", 100_002),
    ]
