from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    extra_columns_preserved,
    random_text,
    add_extra_columns,
)
from tests.records import frame
from tillworks.llm.language import identify_languages, train_language_model

SCHEMA = "text string, lang string"


def make_labelled_texts(seed, count, word_count_range):
    rng = Random(seed)
    return [
        (random_text(rng, rng.randint(*word_count_range), lang), lang)
        for lang in rng.choices(list(SYLLABLES), k=count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, "north"), ("123", "digits"), ("lari", None)]
    return train_language_model(
        add_extra_columns(
            frame(spark, make_labelled_texts(1, 600, (5, 80)) + edge_cases, SCHEMA),
            "lot",
            "turn",
        )
    )


def test_held_out_texts_are_identified_and_kept(spark, model):
    rows = identify_languages(
        frame(spark, make_labelled_texts(2, 500, (3, 60)), SCHEMA), model
    ).collect()
    assert model.languages == tuple(sorted(SYLLABLES))
    assert sum(row.lang_pred == row.lang and not row.rejected for row in rows) >= 495


def test_scores_are_calibrated_with_noisy_labels(spark):
    rng = Random(3)
    noisy_rows = [
        (text, rng.choice(list(SYLLABLES)) if rng.random() < 0.3 else lang)
        for text, lang in make_labelled_texts(3, 2400, (20, 40))
    ]
    model = train_language_model(frame(spark, noisy_rows[:1500], SCHEMA))
    rows = identify_languages(frame(spark, noisy_rows[1500:], SCHEMA), model).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert 0.7 < accuracy < 0.9 and np.mean(
        [row.score for row in rows]
    ) == pytest.approx(accuracy, abs=0.07)


def test_handles_edge_case_texts(spark, model):
    rng = Random(4)
    mixed_text = (
        f"{random_text(rng, 10_000, 'north')} {random_text(rng, 100_000, 'east')}"
    )
    short_text = random_text(rng, 9, "south")
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        "名前 はまだ 無い " * 50,
        mixed_text,
        short_text,
        short_text.upper(),
    ]
    docs = add_extra_columns(
        documents(spark, enumerate(texts)), "score", "lang_pred", "lang"
    )
    rows = sorted(identify_languages(docs, model).collect())
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert [row.rejected for row in rows] == [True] * 4 + [False] * 3 and rows[
        3
    ].lang_pred in model.languages
    assert [row.lang_pred for row in rows[4:]] == ["east", "south", "south"]
    assert rows[5].score == pytest.approx(rows[6].score) and extra_columns_preserved(
        rows, "lang"
    )


def test_training_sample_includes_rare_languages_and_ignores_order_and_duplicates(
    spark,
):
    rows = [
        *(row for row in make_labelled_texts(5, 300, (9, 9)) if row[1] != "east"),
        ("szczow przyny", "east"),
    ]
    base_model, reordered_model = (
        train_language_model(frame(spark, data, SCHEMA), max_texts=12)
        for data in (rows, rows[::-1] * 2)
    )
    assert "east" in base_model.languages and np.array_equal(
        base_model.embeddings, reordered_model.embeddings
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0, True)), ([("a", "one")], ("one", 1, False))]
)
def test_training_on_fewer_than_two_languages(spark, rows, verdict):
    model = train_language_model(frame(spark, rows, SCHEMA))
    assert identify_languages(documents(spark, [(1, "text")]), model).collect() == [
        (1, "text", *verdict)
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
