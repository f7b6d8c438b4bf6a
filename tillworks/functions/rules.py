"""Spark SQL expressions for trimming, casting and row validation, generated from field declarations.

A dataset needs hundreds of these small expressions. SQL strings reach the JVM in a single call, whereas
`Column` objects would need one call per node. None of the expressions depends on the session time zone,
ANSI mode or date parser policy.

A field's trimmed text is read from the column of the same name, unless a `text` expression is given.
"""

from collections.abc import Iterable, Mapping

from tillworks.rulebook import Dataset, Field

# Row rejection reasons.
NULL_KEY = "null_key"
MISSING_VALUE = "missing_value"
MALFORMED_VALUE = "malformed_value"
INVALID_VALUE = "invalid_value"
CONFLICTING_DUPLICATE = "conflicting_duplicate"
ORPHAN_REFERENCE = "orphan_reference"
PARENT_REJECTED = "parent_rejected"

NON_REFERENTIAL_REASONS = (
    NULL_KEY,
    MISSING_VALUE,
    MALFORMED_VALUE,
    INVALID_VALUE,
    CONFLICTING_DUPLICATE,
)
REASONS = (*NON_REFERENTIAL_REASONS, ORPHAN_REFERENCE, PARENT_REJECTED)

# The only accepted formats: yyyy-MM-dd and yyyy-MM-ddTHH:mm:ss.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_to_null(text: str) -> str:
    """Return SQL that trims leading and trailing spaces (U+0020 only) and converts empty strings to null."""
    return f"nullif(trim({text}), '')"


def parse_field(field: Field, text: str | None = None) -> str:
    """Return SQL that casts trimmed text to the field's type, or to null if malformed. Timestamps are parsed as UTC."""
    text = text or field.name
    match field.type:
        case "string":
            return text
        case "date":
            return rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({text} AS date) END"
        case "timestamp":
            return rf"CASE WHEN {text} RLIKE r'^{_TIMESTAMP_PATTERN}\z' THEN try_cast({text} || 'Z' AS timestamp) END"
        case "boolean":
            return rf"CASE WHEN {text} RLIKE r'(?i)^(true|false)\z' THEN try_cast({text} AS boolean) END"
        case numeric_type:
            return f"try_cast({text} AS {numeric_type})"


def trimmed_columns(dataset: Dataset) -> list[str]:
    return [f"{trim_to_null(name)} AS {name}" for name in dataset.columns]


def typed_columns(dataset: Dataset) -> list[str]:
    return [f"{parse_field(field)} AS {field.name}" for field in dataset.fields]


def is_valid(field: Field, text: str | None = None) -> str:
    """Return a non-null SQL predicate that checks the trimmed text parses and meets the field's constraints."""
    value = parse_field(field, text)
    checks = []
    if field.positive:
        checks.append(f"{value} > 0")
    if field.allowed:
        checks.append(f"{value} IN ({', '.join(map(literal, field.allowed))})")
    return f"(({' AND '.join(checks)}) IS TRUE)" if checks else f"({value} IS NOT NULL)"


def value_violation_expr(field: Field, text: str | None = None) -> str:
    """Return SQL that yields `malformed_value` or `invalid_value`, or null if the trimmed text is valid or missing."""
    if field.type == "string" and not field.allowed:
        return "string(NULL)"
    return (
        f"CASE WHEN {text or field.name} IS NULL OR {is_valid(field, text)} THEN NULL "
        f"WHEN {parse_field(field, text)} IS NULL THEN '{MALFORMED_VALUE}' ELSE '{INVALID_VALUE}' END"
    )


def _get_null_reason(dataset: Dataset, field: Field) -> str | None:
    if field.name == dataset.key:
        return NULL_KEY
    return MISSING_VALUE if field.required else None


def row_violation_exprs(dataset: Dataset) -> list[tuple[str, str]]:
    """Return a (name, SQL) pair per column of a trimmed row. The SQL yields the rejection reason or null."""
    violations = []
    for field in dataset.fields:
        violation = value_violation_expr(field)
        if null_reason := _get_null_reason(dataset, field):
            violation = f"if({field.name} IS NULL, '{null_reason}', {violation})"
        violations.append((field.name, violation))
    return violations


def passes_row_rules(dataset: Dataset) -> str:
    """Return a non-null SQL predicate that checks a trimmed row has no violations (see `row_violation_exprs`)."""
    return " AND ".join(
        (
            is_valid(field)
            if _get_null_reason(dataset, field)
            else f"({value_violation_expr(field)}) IS NULL"
        )
        for field in dataset.fields
    )


def reasons_array_expr(violations: Iterable[tuple[str, str]]) -> str:
    """Return SQL that collects non-null violations into an array of (reason, column) structs, preserving order."""
    entries = ", ".join(
        f"named_struct('reason', {reason}, 'column', '{column}')"
        for column, reason in violations
    )
    return f"filter(array({entries}), entry -> entry.reason IS NOT NULL)"


def record_map_expr(dataset: Dataset, struct: str | None = None) -> str:
    """Return SQL for a map of the data columns, or the same-named fields of `struct`, including null values."""
    prefix = f"{struct}." if struct else ""
    return (
        "map("
        + ", ".join(f"'{name}', {prefix}{name}" for name in dataset.columns)
        + ")"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return SQL that comma-joins, in order, the names whose condition is true (an empty string if none is)."""
    return (
        "concat_ws(',', "
        + ", ".join(f"if({cond}, '{name}', NULL)" for name, cond in conditions.items())
        + ")"
    )


def varies(column: str) -> str:
    """Return a SQL aggregate that checks whether the column has multiple distinct values, counting null as a value."""
    return f"(count({column}) > 0 AND (count({column}) < count(*) OR min({column}) != max({column})))"
