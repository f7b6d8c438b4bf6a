"""Predict a product's category from its name using a decision list (Yarowsky, ACL 1994).

Each word maps to the category in which it is most frequent, and the highest-confidence word in a name determines
the prediction, so uninformative brands and adjectives cannot outweigh one discriminative noun. The model is a
table with one row per word, so training and scoring use joins and scale to any vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.plans.cleaning import trim_columns
from tillworks.rulebook import PRODUCTS

# Smoothing pseudocount: a word's reliability assumes this many extra occurrences in other categories.
_DOUBT = 2

# Add an empty token to every name, so names with only unseen words fall back to the most frequent category.
_EXPLODE_WORDS_EXPR = r"explode(array_union(split(lower(product_name), r'[^\p{L}\p{M}]+'), array(''))) AS word"


def get_uncategorized_products(raw_products_df: DataFrame) -> DataFrame:
    """Return raw products that have a name but no category, keeping the minimum name per product."""
    return (
        trim_columns(raw_products_df, PRODUCTS)
        .filter(
            "product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NULL"
        )
        .groupBy("product_id")
        .agg(F.min("product_name").alias("product_name"))
    )


def predict_category(train_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Replace `product_name` with `predicted_category` in distinct rows. It is null only if `train_df` is empty."""
    word_rules_df = (
        train_df.selectExpr("category", _EXPLODE_WORDS_EXPR)
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            F.expr("max(struct(count, category)).category AS suggests"),
            F.expr(f"max(count) / (sum(count) + {_DOUBT}) AS reliability"),
        )
    )
    group_cols = [name for name in products_df.columns if name != "product_name"]
    return (
        lookup(
            products_df.selectExpr(*group_cols, _EXPLODE_WORDS_EXPR),
            word_rules_df,
            "word",
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(struct(reliability, suggests)).suggests AS predicted_category")
        )
    )
