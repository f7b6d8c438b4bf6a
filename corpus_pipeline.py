"""Pipeline that turns raw documents into the token ids of a clean, deduplicated and balanced training corpus.

Each stage consumes the previous stage's output. All but the last return the `documents` schema and drop any extra
columns. Every stage returns an empty result for empty input and processes texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import recipe
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.language import identify_languages, train_language_model
from tillworks.llm.mixing import sample_mixture
from tillworks.llm.suffix_dedup import remove_duplicate_substrings
from tillworks.llm.tables import DOCUMENTS
from tillworks.storage.scratch import Workspace, materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the input labels, drop rejected texts, and set `lang` to the prediction.

    Null texts and texts with no letters are dropped. A null `lang` is filled in; if no row is labelled, every text is
    rejected. Duplicate rows are kept or dropped together.
    """
    predictions_df = identify_languages(
        docs.select(*COLUMNS), train_language_model(docs)
    )
    return (
        predictions_df.filter("NOT rejected")
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` per group. Texts with no words are always kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in a document with a lower `doc_id`, and recompute `n_chars`.

    No rows are dropped, even if their text becomes empty. A null text stays null and gets an `n_chars` of 0.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(*COLUMNS), recipe.MIN_REPEAT_BYTES
    )
    return deduped_df.withColumn(
        "n_chars", F.zeroifnull(F.length("text")).cast("long")
    ).select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target mixture.

    A null source or language is treated as its own category. Rows with the same id use the same random draw.
    """
    mixture_df = sample_mixture(
        recipe.add_mix_columns(docs.select(*COLUMNS)),
        recipe.MIX_TARGETS,
        recipe.MIX_SHARE,
    )
    return mixture_df.filter("selected").select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as `token_ids` and flag whether they decode back to it. A null text is treated as empty."""
    return docs.select(
        *COLUMNS, recipe.load_tokenizer(spark).round_trip("text").alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.text") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("suffix_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
