"""URL classification using explicit rules, with logistic regression on hashed character n-grams as the fallback.

The model is trained on a small labelled table. Its weights are then inlined as a literal in one Spark expression,
so classifying any number of URLs is a single projection with no join or shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.columns import bind_once, url_host, url_path
from tillworks.operators.frames import union_all
from tillworks.operators.ranking import top_n_per_group
from tillworks.storage.scratch import staged

# Keywords for gambling, adult, pharmacy, advertising and piracy sites, used to bootstrap training labels.
SPAM_WORDS = tuple(
    """bet bets betting casino jackpot lottery poker slots adult escort porn xxx cialis pills viagra
    ads adserver payday spam tracker keygen torrent warez""".split()
)

_NGRAM_LENGTHS = (3, 4, 5)
# Logit magnitude used when the training data contains only one class.
_MAX_LOGIT = 30.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    intercept: float

    def probability(self, url: Column | str) -> Column:
        """Return the predicted probability that a URL should be blocked."""

        def compute_logit(weights: Column) -> Column:
            # Reproduce the bucket that HashingTF assigned to each n-gram during training.
            buckets = F.transform(
                _ngrams(url),
                lambda ngram: F.pmod(F.hash(ngram), F.lit(len(self.weights))),
            )
            return F.aggregate(
                buckets,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )

        # A JSON string is constant-folded into one array literal; a list would create one expression per weight.
        weights_json = F.lit(json.dumps([round(weight, 6) for weight in self.weights]))
        return 1 / (
            1
            + F.exp(
                -bind_once(F.from_json(weights_json, "array<double>"), compute_logit)
            )
        )


def label_by_keywords(
    pages: DataFrame,
    keywords: Sequence[str] = SPAM_WORDS,
    *,
    per_host: int = 20,
    per_label: int = 2000,
) -> DataFrame:
    """Build a small training set with `url` and `blocked` columns from an unlabelled crawl.

    A URL is labelled as blocked if its host or path contains a keyword. For each label, at most `per_label` distinct
    URLs are sampled by hash, with at most `per_host` from any host. URLs without a host are excluded.
    """
    url_text = F.lower(F.concat_ws(" ", url_host("url"), url_path("url")))
    is_blocked = F.arrays_overlap(F.split(url_text, "[^a-z]+"), F.lit(list(keywords)))
    urls = (
        pages.select("url", url_host("url").alias("host"), is_blocked.alias("blocked"))
        .filter("host != ''")
        .distinct()
    )
    order_by = [F.xxhash64("url"), F.col("url")]
    sampled_urls = top_n_per_group(
        urls, "turn", order_by, ["host", "blocked"], per_host
    )
    label_samples = (
        sampled_urls.filter(condition).orderBy("turn", *order_by).limit(per_label)
        for condition in ("blocked", "NOT blocked")
    )
    return union_all(label_samples).select("url", "blocked")


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 20_000,
    num_features: int = 1 << 16,
    reg_param: float = 0.01,
) -> UrlModel:
    """Train on at most `max_examples` distinct rows of `url` and boolean `blocked`, sampled by hash.

    Class weights are balanced and rows with nulls are dropped. If only one class is present, the model always
    predicts it. With no training rows, the model allows every URL.
    """
    examples = (
        labelled_df.select("url", F.col("blocked").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    with staged(
        examples.orderBy(F.xxhash64("url"), "url", "label").limit(max_examples)
    ) as sample:
        counts = dict(sample.coalesce(1).groupBy("label").count().collect())
        if len(counts) < 2:
            return UrlModel([0.0], _MAX_LOGIT if 1 in counts else -_MAX_LOGIT)
        class_weight = (
            sum(counts.values())
            / 2
            / F.when(F.col("label") == 1, counts[1]).otherwise(counts[0])
        )
        terms = sample.select(
            "label", class_weight.alias("weight"), _ngrams("url").alias("ngrams")
        )
        features = HashingTF(
            numFeatures=num_features, inputCol="ngrams", outputCol="features"
        ).transform(terms)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = estimator.fit(features)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_probability` and `verdict` columns.

    The longest matching rule takes precedence, with ties going to the first listed. If none matches, `rule` is null
    and the URL is blocked when its probability exceeds `threshold`. A `url` that is null or lacks `://` has an empty
    host and path, so it is scored on the intercept alone. URLs are never truncated and no rows are dropped.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))

    def get_matching_rule_attr(attribute: str) -> Column:
        matches = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, attribute))
            for rule in sorted_rules
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.drop("host", "path", "rule", "block_probability", "verdict")
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns(
            {
                "rule": get_matching_rule_attr("name"),
                "block_probability": model.probability("url"),
            }
        )
        .withColumn(
            "verdict", F.coalesce(get_matching_rule_attr("verdict"), model_verdict)
        )
    )


def _ngrams(url: Column | str) -> Column:
    """Return the distinct character n-gram hashes of the host and path, each wrapped in boundary markers."""

    def hash_ngrams(part_name: str, text: Column, length: int) -> Column:
        # A lookahead extracts overlapping n-grams in one pass; substring calls would each rescan from the start.
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{length}}}))")
        )
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(part_name), ngram))

    parts = {"host": url_host(url), "path": url_path(url)}
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(*part, length)
                for part in parts.items()
                for length in _NGRAM_LENGTHS
            )
        )
    )
