"""Suggest corrections for typos and formatting errors. Suggestions are for the data producer and are never applied.

Only unambiguous values get a suggestion, so `03/04/2025` and `1,299` are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions import rules
from tillworks.quality.columns import find_invalid_values
from tillworks.rulebook import Dataset, Field


def _repaired_value_sql(field: Field) -> str:
    """Build a SQL expression that normalizes a field's `bad_value` to its likely intended form."""
    trimmed = r"regexp_replace(bad_value, r'^[\s\p{Z}]+|[\s\p{Z}]+$', '')"
    if field.allowed:
        allowed_values = f"array({', '.join(map(rules.literal, field.allowed))})"
        fuzzy_matches = f"filter({allowed_values}, choice -> levenshtein(lower({trimmed}), lower(choice)) <= 1)"
        return f"if(size({fuzzy_matches}) = 1, {fuzzy_matches}[0], NULL)"
    match field.type:
        case "string":
            return trimmed
        case "boolean":
            return f"string(try_cast({trimmed} AS boolean))"
        case "date":
            hyphenated = (
                rf"regexp_replace({trimmed}, r'^(\d{{4}})(\d\d)(\d\d)$', '$1-$2-$3')"
            )
            return rf"string(try_cast(regexp_extract({hyphenated}, r'^(\d{{4}}-\d\d?-\d\d?)([T ][\d:]+)?$') AS date))"
        case "timestamp":
            return rf"regexp_replace({trimmed}, r'^([\d-]{{10}})[T ]([\d:]{{8}})(\.\d+)?Z?$', '$1T$2')"
        case "int" | "bigint":
            return rf"regexp_replace({trimmed}, r'\.0{{0,2}}$', '')"
        case _:
            numeric_text = rf"regexp_replace({trimmed}, r'[\p{{Sc}}\p{{Z}}]', '')"
            return rf"regexp_replace({numeric_text}, r',(\d\d?)$', '.$1')"


def suggestions(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return malformed or invalid values that have a valid `suggestion`, with the row count for each."""

    def build_case_sql(expressions: dict[str, str]) -> str:
        return (
            "CASE column_name "
            + " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in expressions.items())
            + " END"
        )

    return (
        find_invalid_values(raw, dataset, rules.MALFORMED_VALUE, rules.INVALID_VALUE)
        .withColumn(
            "suggestion",
            F.expr(
                build_case_sql(
                    {field.name: _repaired_value_sql(field) for field in dataset.fields}
                )
            ),
        )
        .filter(
            build_case_sql(
                {
                    field.name: rules.is_valid(field, "suggestion")
                    for field in dataset.fields
                }
            )
        )
        .select("column_name", "bad_value", "suggestion", "row_count")
    )
