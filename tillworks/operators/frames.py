"""Helpers for creating, combining and validating DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillworks.functions.rules import concat_matching_names
from tillworks.rulebook import Field

Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending `label_col` to identify each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or metadata without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return literal_frame(spark, [], schema).limit(0)


def find_columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` that contain nulls in a Parquet table.

    For most types, Parquet statistics answer this without scanning the data. The remaining columns are checked
    separately, because including one in the same filter would prevent Spark from using any statistics.
    """
    dtypes = dict(df.dtypes)
    cols_without_stats = [
        name
        for name in columns
        if dtypes[name].startswith(("timestamp", "array", "map", "struct"))
    ]
    null_columns_df = union_all(
        df.filter(" OR ".join(f"{name} IS NULL" for name in group)).selectExpr(
            f"{concat_matching_names({name: f'{name} IS NULL' for name in group})} AS names"
        )
        for group in (
            cols_without_stats,
            [name for name in columns if name not in cols_without_stats],
        )
        if group
    )
    return [
        name
        for (name,) in null_columns_df.selectExpr("explode(split(names, ','))")
        .distinct()
        .collect()
    ]


def conform_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select the declared columns and cast them to their types. A null in a required column fails the job.

    Parquet has no NOT NULL constraint, so the check runs as part of the write and needs no extra pass.
    """

    def build_field_expr(field: Field) -> str:
        expr = f"cast({field.name} AS {field.type})"
        if field.required:
            expr = f"coalesce({expr}, raise_error('The required column {field.name} is null'))"
        return f"{expr} AS {field.name}"

    return df.selectExpr(*map(build_field_expr, fields))
