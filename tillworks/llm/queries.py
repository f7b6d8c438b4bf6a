"""Queries that run each corpus operator on a full table in a data directory and return compact, comparable results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import recipe
from tillworks.llm.columns import digest, null_to_empty
from tillworks.llm.html_extraction import extract_main_text
from tillworks.llm.jaccard_join import similarity_join
from tillworks.llm.language import identify_languages, train_language_model
from tillworks.llm.mixing import sample_mixture
from tillworks.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tillworks.llm.sharding import build_group_links, shard_documents
from tillworks.llm.suffix_dedup import remove_duplicate_substrings
from tillworks.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tillworks.llm.top_k import is_finite, top_k
from tillworks.llm.url_filter import classify_urls, label_by_keywords, train_url_model
from tillworks.storage.scratch import materialize


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans each document duplicates from earlier documents, and hash the remaining text."""
    docs = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", null_to_empty("text").cast("binary").alias("text")
    )
    removed_bytes = F.expr(
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return remove_duplicate_substrings(docs, recipe.MIN_REPEAT_BYTES).select(
        "doc_id",
        (F.octet_length("text") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing the host's boilerplate."""
    pages = extract_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of its five-word shingles."""
    docs = DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    return similarity_join(docs).drop("text")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    encoded = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", recipe.load_tokenizer(spark).round_trip("text").alias("coded")
    )
    return encoded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for the target source, language and topic mix."""
    docs = recipe.add_mix_columns(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", *recipe.MIX_TARGETS, "n_tokens"
    )
    return sample_mixture(materialize(docs), recipe.MIX_TARGETS, recipe.MIX_SHARE)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on a keyword-labelled sample."""
    pages = PAGES.read(spark, data_dir).select("page_id", "url")
    classified = classify_urls(
        pages, train_url_model(label_by_keywords(pages)), recipe.URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th vector, quantizing components in steps of 1/256."""
    vectors = EMBEDDINGS.read(spark, data_dir).filter(is_finite("embedding"))
    vectors = vectors.withColumn(
        "embedding",
        F.transform("embedding", lambda component: F.floor(256 * component)),
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, recipe.NUM_NEIGHBOURS)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of near-equal byte size, co-locating identical texts."""
    text = null_to_empty("text")
    docs = materialize(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id",
            (F.octet_length(text).cast("long") + 16).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            digest(text).alias("digest"),
        )
    )
    sharded = shard_documents(
        docs.drop("digest"), build_group_links(docs, "digest"), recipe.NUM_SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = DOCUMENTS.read(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, LABELS.read(spark, data_dir))
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = DOCUMENTS.read(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(cast(doc_id AS string)) % 4 = 2")
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )
