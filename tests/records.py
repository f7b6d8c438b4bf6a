"""Builders for synthetic test records. Each returns a valid record unless a value is overridden."""

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.rulebook import RETAIL, Dataset


def make_customer(key: str | None, **values: str | None) -> dict:
    defaults = {
        "first_name": "Ada",
        "last_name": "Moss",
        "email": "ada@example.com",
        "city": "Bern",
        "country": "CH",
    }
    return {
        "customer_id": key,
        **defaults,
        "signup_date": "2025-01-01",
        "updated_at": "2025-01-01T08:00:00",
        **values,
    }


def make_product(key: str | None, **values: str | None) -> dict:
    defaults = {
        "product_name": "Kettle",
        "category": "Kitchen",
        "unit_price": "20.00",
        "is_active": "true",
    }
    return {"product_id": key, **defaults, **values}


def make_order(
    key: str | None, customer_id: str | None = "C1", **values: str | None
) -> dict:
    defaults = {"order_date": "2025-02-01", "status": "completed", "channel": "web"}
    return {"order_id": key, "customer_id": customer_id, **defaults, **values}


def item(
    key: str | None,
    order_id: str | None = "O1",
    product_id: str | None = "P1",
    **values: str | None,
) -> dict:
    defaults = {"quantity": "1", "unit_price": "10.00"}
    return {
        "order_item_id": key,
        "order_id": order_id,
        "product_id": product_id,
        **defaults,
        **values,
    }


SINGLE_SALE_RECORDS = {
    "customers": [make_customer("C1")],
    "products": [make_product("P1")],
    "orders": [make_order("O1")],
    "order_items": [item("I1")],
}


def frame(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_raw_df(
    spark: SparkSession,
    dataset: Dataset,
    records: Iterable[dict],
    extra_columns_ddl: str = "",
) -> DataFrame:
    rows = [{"source_file": "a.csv", **record} for record in records]
    return frame(
        spark, rows, f"{dataset.text_schema}, source_file string{extra_columns_ddl}"
    )


def extract(spark: SparkSession, **records: list[dict]) -> dict[str, DataFrame]:
    """Build the four raw tables. Omitted datasets default to their record in `SINGLE_SALE_RECORDS`."""
    return {
        dataset.name: make_raw_df(
            spark, dataset, (SINGLE_SALE_RECORDS | records)[dataset.name]
        )
        for dataset in RETAIL
    }


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, as a tuple of the given columns (all columns by default)."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def values(df: DataFrame, column: str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[column] for row in df.collect()]
