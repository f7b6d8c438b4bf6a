"""Recommend products based on a customer's category affinity and product popularity within each category.

A product's score is the customer's purchase count in its category times its share of that category, plus a
popularity prior of a few pseudo-purchases spread over all products. The highest-scoring products must rank
near the top of either the overall bestseller list or the list for a category the customer buys from.
Each customer is therefore joined to the top entries of a few lists, avoiding a cross join with all products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.ranking import top_n_per_group, with_row_number
from tillworks.storage.scratch import materialize

_PRIOR_PURCHASES = 5
_SCORE_EXPR = f"affinity * category_share + {_PRIOR_PURCHASES} * overall_share"

# Sentinel key for the overall list. It cannot collide with a category, since Silver contains no empty strings.
_OVERALL_LIST_KEY = "''"
_EXPLODE_LISTS_EXPR = f"explode(array({_OVERALL_LIST_KEY}, category)) AS list"


def _rank_bestsellers(interactions_df: DataFrame) -> DataFrame:
    """Return each purchased product's purchase shares and its `position` in both its category and overall `list`."""
    product_buyers_df = materialize(
        interactions_df.groupBy("product_id", "category").agg(
            F.count("*").alias("buyers")
        )
    )
    category_buyers_df = product_buyers_df.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    shares_df = lookup(product_buyers_df, category_buyers_df, "category").selectExpr(
        "product_id",
        "buyers",
        "buyers / category_buyers AS category_share",
        f"buyers / {interactions_df.count()} AS overall_share",
        _EXPLODE_LISTS_EXPR,
    )
    return with_row_number(
        shares_df, "position", [F.desc("buyers"), "product_id"], ["list"]
    )


def recommend(purchases_df: DataFrame, size: int) -> DataFrame:
    """Return each customer's top `size` products among those bought only by other customers, ranked by `list_rank`.

    `purchases_df` must have the columns `customer_id`, `product_id` and `category`.
    """

    def page_expr(position_col: str) -> str:
        """Bucket positions into pages that double in size, turning a range join into an equi-join on a few pages."""
        return f"int(log2(1 + ({position_col} - 1) div {2 * size}))"

    interactions_df = materialize(
        purchases_df.select("customer_id", "product_id", "category").distinct()
    )
    bestsellers_df = materialize(
        _rank_bestsellers(interactions_df).withColumn(
            "page", F.expr(page_expr("position"))
        )
    )

    # Scan each list deep enough to find `size` products the customer has not purchased.
    scans_df = (
        interactions_df.selectExpr("customer_id", _EXPLODE_LISTS_EXPR)
        .groupBy("customer_id", "list")
        .agg(
            F.expr(f"if(list = {_OVERALL_LIST_KEY}, 0, count(*)) AS affinity"),
            F.expr(f"count(*) + {size} AS depth"),
        )
    )
    # The last scanned entry's score is a lower bound for those products, so lower scores can be pruned from every list.
    last_scanned_df = lookup(
        scans_df, bestsellers_df, {"list": "list", "depth": "position"}
    )
    thresholds_df = last_scanned_df.groupBy("customer_id").agg(
        F.expr(f"max({_SCORE_EXPR}) AS least_score")
    )
    scan_pages_df = lookup(scans_df, thresholds_df, "customer_id", "left").withColumn(
        "page", F.expr(f"explode(sequence(0, {page_expr('depth')}))")
    )
    candidates_df = (
        lookup(scan_pages_df, bestsellers_df, ["list", "page"])
        .filter(f"position <= depth AND {_SCORE_EXPR} >= coalesce(least_score, 0)")
        .groupBy("customer_id", "product_id")
        .agg(F.expr(f"max({_SCORE_EXPR}) AS score"))
        .join(interactions_df, ["customer_id", "product_id"], "left_anti")
    )
    top_n_df = top_n_per_group(
        candidates_df,
        "list_rank",
        [F.desc("score"), "product_id"],
        ["customer_id"],
        size,
    )
    return top_n_df.select("customer_id", "list_rank", "product_id")
