"""Tests that run the queries against the sample tables."""

import re
from hashlib import sha256
from html import unescape
from zlib import crc32

import pytest

from tests.comparing import assert_same_rows, data_dir, run_duckdb_sql
from tillworks.definitions import load_sql_definitions
from tillworks.llm import queries


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return {
        row["doc_id"]: row
        for row in run_duckdb_sql(
            "FROM documents LEFT JOIN labels USING (doc_id)", folder
        ).to_pylist()
    }


@pytest.fixture
def native(usual_spark, folder, capsys):
    """Return a query runner that asserts the plan is JVM-only and has no Cartesian or nested loop joins."""

    def run_query(query):
        result_df = query(usual_spark, folder)
        result_df.explain()
        assert not re.search(
            "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
        )
        return result_df.collect()

    return run_query


@pytest.mark.parametrize(
    "query", [queries.suffix_dedup, queries.jaccard_join, queries.exact_top_k]
)
def test_query_matches_reference_sql(usual_spark, folder, query):
    assert_same_rows(
        query(usual_spark, folder),
        run_duckdb_sql(load_sql_definitions()[query.__name__], folder),
    )


def test_extracted_text_matches_article_element(usual_spark, folder):
    def extract_article_text(html):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    expected_texts = {
        page["page_id"]: extract_article_text(page["html"])
        for page in run_duckdb_sql("FROM pages", folder).to_pylist()
    }
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in queries.html_extraction(usual_spark, folder).collect()
    }
    assert actual == {
        page_id: (text, len(text)) for page_id, text in expected_texts.items()
    }


def test_bpe_round_trip_is_lossless(usual_spark, folder, docs):
    actual = {
        row.doc_id: row.decoded_sha256
        for row in queries.bpe_round_trip(usual_spark, folder).collect()
    }
    assert actual == {
        doc_id: sha256(doc["text"].encode()).hexdigest() for doc_id, doc in docs.items()
    }


def test_language_id_accuracy_on_held_out_split(usual_spark, folder, docs):
    held_out = [
        row
        for row in queries.language_id(usual_spark, folder).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.95 * len(held_out)


def test_mixture_retains_about_half_of_tokens(native, docs):
    rows = native(queries.source_mixing)
    share = sum(row.n_tokens * row.probability for row in rows) / sum(
        row.n_tokens for row in rows
    )
    assert len(rows) == len(docs) and share == pytest.approx(0.5, abs=0.02)


def test_urls_without_matching_rule_fall_back_to_model(native):
    rows = [row for row in native(queries.url_filter) if row.rule is None]
    assert rows and all(
        (row.verdict == "block") == (row.block_probability > 0.5) for row in rows
    )


def test_shards_include_size_and_checksum_of_each_text(native, docs):
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    expected = [
        (doc_id, len(text) + 16, crc32(text), "bytes") for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in native(queries.balanced_shards)) == sorted(
        expected
    )


def test_quality_filter_agrees_with_labels(native, docs):
    results = [
        (row.kept, docs[row.doc_id]["quality"])
        for row in native(queries.quality_rules)
        if not row.base_failed
    ]
    assert (
        sum(prediction != label for prediction, label in results if label is not None)
        <= 2
    )
