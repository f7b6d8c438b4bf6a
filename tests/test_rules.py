from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.records import frame
from tillworks.functions import rules
from tillworks.functions.dates import to_utc_date
from tillworks.rulebook import Field

WELL_FORMED = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    },
    # This local time does not exist in Berlin because it falls in the daylight saving time gap.
    "timestamp": {"2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30, tzinfo=UTC)},
    "boolean": {"true": True, "TRUE": True, "False": False},
    "int": {"+2": 2, "003": 3, "-1": -1, "\t4\n": 4, "2147483647": 2**31 - 1},
    "decimal(10,2)": {
        ".75": Decimal("0.75"),
        "8.": Decimal(8),
        "1e2": Decimal(100),
        "0.005": Decimal("0.01"),
        "0.004": Decimal(0),
        "99999999.994": Decimal("99999999.99"),
    },
}
MALFORMED = {
    "date": [
        "2025-02-29",
        "2025-4-1",
        "25-01-04",
        "2025-01-04x",
        "2025-01-04\n",
        "2025-01-04T00:00:00",
        "2025",
    ],
    "timestamp": [
        "2025-01-04 10:00:00",
        "2025-01-04T10:00",
        "2025-01-04T10:00:00Z",
        "2025-01-04T24:00:00",
    ],
    "boolean": ["yes", "1", "t", "true\t"],
    "int": ["2.0", "1.5", "1e2", "2147483648", "two", "+"],
    "decimal(10,2)": ["99999999.995", "12,50", "NaN", "Infinity", "$8", "1e400", "."],
}
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "Europe/Berlin",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
}


def evaluate_expression(spark, expression, input_values):
    df = frame(spark, [(value,) for value in input_values], "value string").selectExpr(
        "value", f"{expression} AS result"
    )
    return {row["value"]: row["result"] for row in df.toArrow().to_pylist()}


@pytest.mark.parametrize(
    "settings", [{}, NON_DEFAULT_SPARK_CONF], ids=["usual", "unusual"]
)
@pytest.mark.parametrize("kind", WELL_FORMED)
def test_parsing_is_strict_regardless_of_session_config(spark, kind, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    expected = WELL_FORMED[kind] | dict.fromkeys([*MALFORMED[kind], None])
    assert (
        evaluate_expression(session, rules.parse_field(Field("value", kind)), expected)
        == expected
    )


def test_trimming_removes_spaces_only(spark):
    expected = {
        "  a b ": "a b",
        "   ": None,
        "": None,
        None: None,
        "\ta": "\ta",
        "a\u00a0": "a\u00a0",
    }
    assert evaluate_expression(spark, rules.trim_to_null("value"), expected) == expected


def test_amount_that_rounds_to_zero_is_invalid_not_malformed(spark):
    expected = {
        "0.004": "invalid_value",
        "-1": "invalid_value",
        "abc": "malformed_value",
        "0.005": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark,
            rules.value_violation_expr(Field("value", "decimal(10,2)", positive=True)),
            expected,
        )
        == expected
    )


def test_allowed_values_match_exactly_and_support_special_characters(spark):
    expected = {"it's": None, "a\\b": None, "web": None, "Web": "invalid_value"}
    assert (
        evaluate_expression(
            spark,
            rules.value_violation_expr(Field("value", allowed=("it's", "a\\b", "web"))),
            expected,
        )
        == expected
    )


def test_to_utc_date_handles_midnight_boundary(spark):
    expected = {
        "2025-01-01T23:59:59.999999Z": date(2025, 1, 1),
        "2025-01-02T00:00:00Z": date(2025, 1, 2),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    timestamps_df = frame(
        spark, [(text,) for text in expected], "text string"
    ).selectExpr("*", "timestamp(text) AS moment")
    assert (
        dict(timestamps_df.select("text", to_utc_date("moment")).collect()) == expected
    )
