from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, random_text, add_extra_columns
from tests.records import frame
from tillworks.llm.tables import DOCUMENTS
from tillworks.storage.scratch import materialize

REPEATED_PASSAGE = random_text(Random(0), 60, "north")
CLEAN_DOC_IDS = range(10, 300)


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng, languages = Random(1), list(SYLLABLES)
    texts = {
        doc_id: random_text(rng, 120, languages[doc_id % 3]) for doc_id in range(300)
    }
    texts |= {
        0: f"{texts[0]} {REPEATED_PASSAGE}",
        3: f"{REPEATED_PASSAGE} {texts[3]}",
        9: random_text(rng, 40_000, "north"),
    }
    texts |= {
        300: texts[6],
        303: f"{texts[6]} skal",
        306: None,
        309: "",
        312: "12 34 !",
    }
    rows = [
        (doc_id, text, languages[doc_id % 3], "hot" if doc_id % 5 else None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[1], (None, random_text(rng, 50), None, None, None)]
    docs = frame(spark, rows, DOCUMENTS.schema)
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                add_extra_columns(docs, "rejected", "selected", "topic", "token_ids"),
                "",
            )
        )
        results[name] = docs.collect()
    return results


def texts_by_doc_id(rows):
    return {row.doc_id: row.text for row in rows}


def test_intermediate_stages_return_document_columns(stages):
    assert {tuple(rows[0].asDict()) for rows in list(stages.values())[:-1]} == {
        corpus_pipeline.COLUMNS
    }


def test_only_texts_without_a_language_are_rejected(stages):
    assert texts_by_doc_id(stages["input"]).keys() - texts_by_doc_id(
        stages["language_id"]
    ).keys() == {306, 309, 312}
    assert [row.lang for row in stages["language_id"] if row.doc_id is None] == [
        "south"
    ]


def test_removes_exact_duplicates_near_duplicates_and_duplicate_rows(stages):
    deduped_texts = texts_by_doc_id(stages["jaccard_join"])
    assert texts_by_doc_id(stages["language_id"]).keys() - deduped_texts.keys() == {
        300,
        303,
    }
    assert len(deduped_texts) == len(stages["jaccard_join"])


def test_duplicate_passage_is_kept_only_in_first_document(stages):
    before = texts_by_doc_id(stages["input"])
    after = texts_by_doc_id(stages["suffix_dedup"])
    assert after[3] == before[3].removeprefix(REPEATED_PASSAGE) and all(
        after[n] == before[n] for n in (0, *CLEAN_DOC_IDS)
    )
    assert all(row.n_chars == len(row.text) for row in stages["suffix_dedup"])


def test_tokenizes_exactly_the_sampled_documents(stages):
    sampled_texts = texts_by_doc_id(stages["source_mixing"])
    assert sampled_texts.items() < texts_by_doc_id(stages["suffix_dedup"]).items()
    assert {row.doc_id for row in stages["bpe_round_trip"]} == sampled_texts.keys()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in stages["bpe_round_trip"]
    )


@pytest.mark.parametrize("position", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_all_null_rows(spark, position):
    null_df = frame(spark, [(None,) * 5] * 2, DOCUMENTS.schema)
    assert (
        len(corpus_pipeline.STAGES[position][1](spark, null_df, "").collect())
        == (0, 2, 2, 0, 2)[position]
    )


def test_run_on_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, [], DOCUMENTS.schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
