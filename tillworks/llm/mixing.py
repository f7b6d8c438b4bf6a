"""Sample a corpus so its tokens match target proportions in several dimensions at once.

Iterative proportional fitting (Deming and Stephan, 1940) runs on *cells*, the combinations of source, language and
so on. Each step scales the cells to match one dimension's target marginals, and the steps repeat until the
probabilities converge. Sampling is without replacement, so probabilities are capped at 1 and later steps redistribute
the shortfall to cells with spare tokens. The documents themselves are only counted and filtered, never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.columns import WORD_PATTERN, bind_once, null_to_empty
from tillworks.operators.joins import broadcast_if_small, lookup
from tillworks.storage.scratch import Workspace, materialize

# Keywords used to infer a topic for corpora without topic labels.
TOPIC_WORDS = {
    "commerce": ("checkout", "discount", "invoice", "price", "shipping"),
    "legal": (
        "copyright",
        "liability",
        "licence",
        "license",
        "licensed",
        "rights",
        "warranty",
    ),
    "science": ("experiment", "hypothesis", "molecule", "theorem"),
    "software": (
        "api",
        "compiler",
        "database",
        "password",
        "secret",
        "server",
        "token",
    ),
    "web": ("com", "email", "http", "https", "mail", "www"),
}

_SWEEPS_PER_JOB = 6
_FEW_CELLS = 100_000
# Cap the scaling factor, which would otherwise grow without bound for a cell with an unreachable target.
_MAX_FACTOR = 1e9


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling: weight each value by its token count to a power. 1 keeps the proportions and 0 is uniform."""

    exponent: float


MixTarget = Mapping[str | None, float] | Tempered


def word_count(text: Column | str) -> Column:
    """Count words as a cheap approximation of the token count. Null counts as 0."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def keyword_topic(
    text: Column | str, topics: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """Return the topic with the most distinct keyword matches, or `general` if none match. Ties go to the first topic."""

    def select_topic(matched_words: Column) -> Column:
        match_counts = F.array(
            F.lit(0),
            *(
                F.size(F.array_intersect(matched_words, F.lit(list(words))))
                for words in topics.values()
            ),
        )
        return F.lit(["general", *topics])[
            F.array_position(match_counts, F.array_max(match_counts)) - 1
        ]

    vocabulary = F.lit([word for words in topics.values() for word in words])
    return bind_once(
        F.array_intersect(F.split(F.lower(null_to_empty(text)), r"\P{L}+"), vocabulary),
        select_topic,
    )


def compute_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, MixTarget],
    keep_share: float,
    tokens_col: str = "n_tokens",
    *,
    tolerance: float = 1e-5,
    max_sweeps: int = 120,
) -> DataFrame:
    """Return `tokens` and the sampling `probability` for each `cell`, an array with one value per column in `targets`.

    In expectation, the sample keeps `keep_share` of all tokens, split in each dimension according to its target.
    Weights need not sum to 1 and are normalized over the values that have tokens. Null is a regular value, and values
    missing from a mapping get weight 0. Null and negative token counts are treated as 0, and cells with no tokens are
    never sampled. A value with too few tokens is kept in full. If targets conflict, the first dimension takes priority.
    """
    weights = [
        weight
        for target in targets.values()
        if isinstance(target, Mapping)
        for weight in target.values()
    ]
    if not targets or not 0 < keep_share <= 1 or min(weights, default=0) < 0:
        raise ValueError(
            "Mixing needs a target, weights of 0 or more, and a share above 0 and up to 1"
        )
    doc_tokens = docs.select(
        _cell_key(targets).alias("cell"),
        F.greatest(F.col(tokens_col), F.lit(0)).alias("tokens"),
    )

    with Workspace() as workspace:
        cells = (
            doc_tokens.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        cells = workspace.store("cells", cells)
        marginals = _Marginals(workspace, few=cells.count() <= _FEW_CELLS)
        cells = _add_target_tokens(
            marginals.arranged(cells), list(targets.values()), marginals, keep_share
        )
        cells = cells.withColumn("factor", F.lit(float(keep_share)))
        probability = F.least("factor", F.lit(1.0))

        for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
            for _ in range(_SWEEPS_PER_JOB):
                cells = cells.withColumn("before", probability)
                for dim in reversed(range(len(targets))):
                    cells = marginals.add(
                        cells, "drawn", F.col("tokens") * probability, dim
                    )
                    scaled_factor = F.col("factor") * F.zeroifnull(
                        F.try_divide(F.col("goals")[dim], "drawn")
                    )
                    cells = cells.withColumn(
                        "factor", F.least(scaled_factor, F.lit(_MAX_FACTOR))
                    )
            cells = marginals.arranged(workspace.store("cells", cells))
            if cells.filter(F.abs(probability - F.col("before")) > tolerance).isEmpty():
                break
        return materialize(
            cells.select("cell", "tokens", probability.alias("probability"))
        )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, MixTarget],
    keep_share: float,
    tokens_col: str = "n_tokens",
    *,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each row's `probability`, from `compute_sampling_probabilities`, and its `selected` flag.

    Sampling uses a hash of `doc_id` and the seed, so retries and reruns select the same rows. Rows with the same
    `doc_id`, including null, get the same random value.
    """
    cells = broadcast_if_small(
        compute_sampling_probabilities(docs, targets, keep_share, tokens_col),
        F.octet_length(F.to_json("cell")) + 64,
    )
    rows = docs.select(
        F.struct("*").dropFields("probability", "selected").alias("row"),
        _cell_key(targets).alias("cell"),
    )
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id"), 11
    ) / float(1 << 53)
    probability = F.coalesce("probability", F.lit(0.0))
    return lookup(rows, cells, "cell", "left").select(
        "row.*",
        probability.alias("probability"),
        (random_value < probability).alias("selected"),
    )


@dataclass(frozen=True)
class _Marginals:
    """Computes marginal sums over the cells that share a value in one dimension.

    If `few` is set, cells are coalesced to one partition, so windows need no shuffle and many steps run in one job.
    With many cells, such as when every website is a source, sums are aggregated map-side and joined back. This avoids
    the skew of sending all cells of the most common language to one task.
    """

    work: Workspace
    few: bool

    def arranged(self, cells: DataFrame) -> DataFrame:
        return cells.coalesce(1) if self.few else cells

    def add(
        self, cells: DataFrame, output_col: str, amount: Column, dim: int
    ) -> DataFrame:
        """Set `output_col` to the sum of `amount` over all cells with the same value in dimension `dim`."""
        key_expr = f"cell[{dim}]"
        if self.few:
            return cells.withColumn(
                output_col, F.sum(amount).over(Window.partitionBy(F.expr(key_expr)))
            )
        sums = self.work.store(
            "sums",
            cells.groupBy(F.expr(f"{key_expr} AS value")).agg(
                F.sum(amount).alias(output_col)
            ),
        )
        return self.work.store(
            "cells",
            lookup(cells.drop(output_col), sums, {key_expr: "value"}, null_safe=True),
        )


def _cell_key(targets: Mapping[str, MixTarget]) -> Column:
    return F.array(*(F.col(name).cast("string") for name in targets))


def _target_weight(
    target: MixTarget, value: Column, available_tokens: Column
) -> Column:
    if isinstance(target, Tempered):
        return F.pow(available_tokens, target.exponent)
    return F.coalesce(
        *(
            F.when(value.eqNullSafe(name), float(weight))
            for name, weight in target.items()
        ),
        F.lit(0.0),
    )


def _add_target_tokens(
    cells: DataFrame,
    targets: Sequence[MixTarget],
    marginals: _Marginals,
    keep_share: float,
) -> DataFrame:
    """Add `goals`, an array with the target token count for the cell's value in each dimension."""
    for dim in range(len(targets)):
        cells = marginals.add(cells, f"available_{dim}", F.col("tokens"), dim)
    available_tokens = [F.col(f"available_{dim}") for dim in range(len(targets))]
    weights = [
        _target_weight(target, F.col("cell")[i], available_tokens[i])
        for i, target in enumerate(targets)
    ]
    # Prorate each value's weight across its cells, so summing over cells counts every value once.
    weight_aggs = [
        F.sum(weight * F.col("tokens") / total)
        for weight, total in zip(weights, available_tokens, strict=True)
    ]
    corpus_tokens, *weight_sums = cells.agg(F.sum("tokens"), *weight_aggs).first()
    target_tokens = [
        weight * (keep_share * corpus_tokens / total if total else 0.0)
        for weight, total in zip(weights, weight_sums)
    ]
    return cells.select("cell", "tokens", F.array(*target_tokens).alias("goals"))
