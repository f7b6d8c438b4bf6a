"""Synthetic text for tests. All words, hosts and addresses are fictitious."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.records import frame

SYLLABLES = {
    "north": "sk fj ør hv al en st ik tt by gg ær".split(),
    "south": "la ri zz io ne ca gli mo ta ve pi ù".split(),
    "east": "sz cz ow ie prz ny ek ła wy dz ko ż".split(),
}


def words(rng: Random, count: int, language: str = "south") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: Random, count: int, language: str = "south") -> str:
    return " ".join(words(rng, count, language))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, rows, "doc_id bigint, text string")


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, to test for name collisions with an operator's columns."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def extra_columns_preserved(rows: Iterable, *names: str) -> bool:
    return all(row[name] == name for row in rows for name in names)
