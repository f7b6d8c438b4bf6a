"""Operator configuration shared by the queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.bpe import BytePairTokenizer
from tillworks.llm.mixing import Tempered, keyword_topic, word_count
from tillworks.llm.url_filter import UrlRule

MIN_REPEAT_BYTES = 50
NUM_SHARDS = 40
NUM_NEIGHBOURS = 5

# Keep half of the tokens. Heavily downweight large sources, and slightly upweight rare languages and topics.
MIX_SHARE = 0.5
MIX_TARGETS = {"source": Tempered(0.3), "lang": Tempered(0.7), "topic": Tempered(0.9)}

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def add_mix_columns(docs: DataFrame) -> DataFrame:
    """Add the derived `topic` and `n_tokens` columns required for mixture sampling."""
    return docs.withColumns(
        {"topic": keyword_topic("text"), "n_tokens": word_count("text")}
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the 50,257-token BPE tokenizer from `tokenizer_dir` (default: the TOKENIZER_DIR environment variable)."""
    return BytePairTokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
