"""Fact tables underlying all sales metrics: qualifying orders, their line items and their totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import amount, line_revenue
from tillworks.operators.combining import coalesce_partitions
from tillworks.operators.frames import Tables
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import (
    is_large,
    sparse_lookup,
    build_bloom_filter,
    find_unmatched_values,
)
from tillworks.plans.cleaning import accepted, validate_keys
from tillworks.rulebook import RETAIL

# Order statuses that count as sales.
QUALIFYING_STATUSES = ("completed", "shipped")


def _sales_total_aggs(revenue: Column) -> list[Column]:
    counts = ["coalesce(items, 0) AS item_count", "coalesce(units, 0) AS units"]
    return [*map(F.expr, counts), amount(revenue).alias("revenue")]


@dataclass(frozen=True)
class Sales:
    """The four cleaned tables and the joins between them.

    If `references_hold` is false, the tables are deduplicated and valid but may contain orphan rows.
    The methods then drop orphans in the same join that fetches the parent's columns. This saves one
    shuffle of the largest tables compared with checking referential integrity in a separate join.
    """

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    references_hold: bool

    @classmethod
    def of_silver(cls, silver: Tables) -> Sales:
        return cls(
            **{d.name: silver[d.name].select(*d.columns) for d in RETAIL},
            references_hold=True,
        )

    @classmethod
    def of_extract(cls, extract: Tables) -> Sales:
        """Build from a raw extract, cleaning rows on the fly without persisting Silver tables."""
        return cls(
            **{d.name: accepted(validate_keys(extract[d.name], d, {})) for d in RETAIL},
            references_hold=False,
        )

    def all_orders(self, *customer_columns: str) -> DataFrame:
        """Return Silver orders of any status, plus the given SQL expressions over customer columns."""
        return self._with_parent(
            self.orders, self.customers, "customer_id", customer_columns
        )

    def qualifying_orders(self, *customer_columns: str) -> DataFrame:
        return (
            self.all_orders(*customer_columns)
            .filter(F.col("status").isin(*QUALIFYING_STATUSES))
            .drop("status")
        )

    def items(self, *product_columns: str) -> DataFrame:
        """Return items of Silver products, plus SQL expressions over product columns. Join to orders before use."""
        return self._with_parent(
            self.order_items, self.products, "product_id", product_columns
        )

    def sold(self, items: DataFrame) -> DataFrame:
        """Inner join `items` to qualifying orders, adding the order columns."""
        return lookup(items, self.qualifying_orders(), "order_id")

    def sold_items(self) -> DataFrame:
        """Return items of qualifying orders. Most items qualify, so large stored tables anti-join the unsold order IDs."""
        items = self.order_items
        if not (self.references_hold and is_large(items)):
            return self.sold(items).select(*items.columns)
        unsold_ids = find_unmatched_values(
            items, "order_id", self.qualifying_orders().select("order_id")
        )
        return sparse_lookup(items, unsold_ids, "order_id", "left_anti", null_safe=True)

    def items_outside(self, unsold_ids: DataFrame) -> DataFrame:
        """Return `sold_items`, given the materialized IDs of all non-qualifying orders referenced by items.

        A Bloom filter on those IDs isolates their items, and only its false positives (qualifying orders) are joined.
        """
        unsold_filter = build_bloom_filter(unsold_ids)
        possibly_unsold, sold_items = unsold_filter.split(
            coalesce_partitions(self.order_items), "order_id"
        )
        false_positives, _ = unsold_filter.split(
            self.qualifying_orders().select("order_id"), "order_id"
        )
        return sold_items.union(
            sparse_lookup(possibly_unsold, false_positives, "order_id", "left_semi")
        )

    def lines(self, *product_columns: str) -> DataFrame:
        """Return the Silver items of qualifying orders, with the order columns."""
        return self.sold(self.items(*product_columns))

    def order_totals(self) -> DataFrame:
        """Return one row of totals per qualifying order, with zeros for orders that have no Silver items.

        Items are aggregated before the join, so each order contributes one row regardless of its size.
        """
        orders = self.qualifying_orders()
        return orders.join(self._item_sums(), "order_id", "left").select(
            *orders.columns, *_sales_total_aggs(F.col("revenue"))
        )

    def order_ledger(self) -> DataFrame:
        """Return the `order_totals` rows flagged `is_sold`, plus a row for every other order ID referenced by items.

        `is_plain` flags sold orders guaranteed to have no duplicate products. Each product hashes to one bit in each
        half of a 64-bit mask, so an order has no duplicates if either half's set bit count equals its item count.
        """
        bit_exprs = (
            f"shiftleft(1L, {offset} + int(xxhash64({offset}, product_id) & 31))"
            for offset in (0, 32)
        )
        item_totals = self._item_sums(
            F.expr(f"bit_or({' | '.join(bit_exprs)}) AS word")
        )
        has_unique_products = "items IS NULL OR items IN (bit_count(word & 4294967295), bit_count(word >>> 32))"
        orders = self.qualifying_orders()
        joined = (
            orders.withColumn("is_sold", F.lit(True))
            .join(item_totals, "order_id", "full")
            .fillna(False, "is_sold")
        )
        return joined.select(
            *orders.columns,
            *_sales_total_aggs(F.expr("if(is_sold, revenue, NULL)")),
            "is_sold",
            F.expr(f"is_sold AND ({has_unique_products}) AS is_plain"),
        )

    def _item_sums(self, *extra_aggs: Column) -> DataFrame:
        aggs = [
            F.count("*").alias("items"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        ]
        return self.items().groupBy("order_id").agg(*aggs, *extra_aggs)

    def _with_parent(
        self,
        rows: DataFrame,
        parent: DataFrame,
        join_key: str,
        columns: tuple[str, ...],
    ) -> DataFrame:
        if columns:
            return lookup(rows, parent.selectExpr(join_key, *columns), join_key)
        return (
            rows
            if self.references_hold
            else lookup(rows, parent.select(join_key), join_key, "left_semi")
        )
