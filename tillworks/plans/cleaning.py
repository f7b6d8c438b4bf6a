"""Clean raw string data into Silver rows and quarantine rows.

Each dataset goes through these steps, parent datasets first:

1. Trim the data columns and convert empty strings to null.
2. Remove exact duplicates.
3. Reject conflicting rows for the same key, unless a single latest version supersedes the others. This
   runs before the row rules, so an older valid version never replaces an invalid latest one.
4. Apply the row rules to each column.
5. Reject rows whose parent is missing from the source or was not accepted into Silver.

`validate_keys` performs all five steps in one aggregation, which is enough to build Silver. The more expensive
details (which duplicate is retained, the source record, the rejection reasons) are computed afterwards, and only
for the few rows with a rejected or duplicate key.

For large tables, only the keys and distinct foreign key values are shuffled in full. A row with a unique key and
accepted parents is validated without a shuffle. Jobs that materialize their results start with `prefilter_rows`,
after which only rows with duplicate keys are shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import background_jobs, run_concurrently
from tillworks.functions import rules
from tillworks.operators.combining import coalesce_partitions
from tillworks.operators.duplicates import settle_keys
from tillworks.operators.frames import Tables, union_with_label, union_all
from tillworks.operators.joins import lookup
from tillworks.operators.sieve import (
    is_large,
    split_by_bloom_filter,
    sparse_lookup,
    build_bloom_filter,
    find_unmatched_values,
)
from tillworks.rulebook import RETAIL, Dataset, Field, RuleSet
from tillworks.storage.scratch import materialize, materialize_densely

# Possible outcomes for a distinct row.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
SUPERSEDED = "superseded"
# Placeholder outcome: the key has no conflicting rows, so the outcome depends on the row's own values.
_NO_CONFLICT = "undisputed"

# Flags added by `prefilter_rows`. _SOUND: known to be accepted and unique. _SHARED: key is null or possibly duplicated.
_SOUND, _SHARED = "_sound", "_shared"


def trim_columns(raw: DataFrame, dataset: Dataset, *keep: str) -> DataFrame:
    """Select the trimmed data columns, followed by the expressions in `keep`."""
    return raw.selectExpr(*rules.trimmed_columns(dataset), *keep)


def valid_rows(text: DataFrame, dataset: Dataset, *keep: str) -> DataFrame:
    """Filter trimmed rows by the row rules and cast their columns. Duplicates and foreign keys are not checked."""
    return text.filter(rules.passes_row_rules(dataset)).selectExpr(
        *rules.typed_columns(dataset), *keep
    )


def _parent_accepted_column(reference: Field) -> str:
    return f"_{reference.name}_accepted"


def _reference_valid_sql(reference: Field) -> str:
    """Build the SQL predicate for a valid foreign key. This form lets Spark optimize the join into an inner join."""
    accepted_column = _parent_accepted_column(reference)
    parent_accepted = f"({accepted_column} IS NOT NULL AND {accepted_column})"
    return (
        parent_accepted
        if reference.required
        else f"({reference.name} IS NULL OR {parent_accepted})"
    )


def _reference_violation_sql(reference: Field) -> str:
    accepted_column = _parent_accepted_column(reference)
    return (
        f"CASE WHEN {reference.name} IS NULL OR {accepted_column} THEN NULL "
        f"WHEN {accepted_column} IS NULL THEN '{rules.ORPHAN_REFERENCE}' ELSE '{rules.PARENT_REJECTED}' END"
    )


def _checked_references(dataset: Dataset, parents: Tables) -> list[Field]:
    return [field for field in dataset.references if field.refers_to in parents]


def _existing_parent_columns(rows: DataFrame, dataset: Dataset) -> list[str]:
    """Return the `_with_parent_status` columns already present in `rows`."""
    return [
        name
        for name in map(_parent_accepted_column, dataset.references)
        if name in rows.columns
    ]


def _with_parent_status(
    rows: DataFrame, dataset: Dataset, parents: Tables
) -> tuple[DataFrame, list[Field]]:
    """Add each parent's `accepted` flag (null if the parent is missing). Also return the references checked."""
    references = _checked_references(dataset, parents)
    for reference in references:
        if _parent_accepted_column(reference) in rows.columns:
            continue
        parent = parents[reference.refers_to]
        key = parent.columns[0]
        parent_status = parent.selectExpr(
            key, f"accepted AS {_parent_accepted_column(reference)}"
        )
        rows = lookup(rows, parent_status, {reference.name: key}, "left")
    return rows, references


def _passes_all_rules_sql(dataset: Dataset, references: Sequence[Field]) -> str:
    return " AND ".join(
        [rules.passes_row_rules(dataset), *map(_reference_valid_sql, references)]
    )


def _rejection_reasons_sql(dataset: Dataset, references: Sequence[Field]) -> str:
    return rules.reasons_array_expr(
        [
            (dataset.key, f"if(contested, '{rules.CONFLICTING_DUPLICATE}', NULL)"),
            *rules.row_violation_exprs(dataset),
            *(
                (reference.name, _reference_violation_sql(reference))
                for reference in references
            ),
        ]
    )


def _find_duplicate_keys(text: DataFrame, dataset: Dataset) -> DataFrame:
    return (
        text.groupBy(dataset.key)
        .agg(F.expr("count(*) AS _rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


class _ParentStatusLookup:
    """Resolves parent status for one foreign key of a large table, using Bloom filters to avoid joining most rows.

    The first filter holds foreign keys with no accepted parent. The second holds the exceptions among its matches:
    missing parents and false positives (accepted parents). Matching only the first means the parent was rejected.
    If `distinguish_missing` is false, missing parents are left out of the second filter and may be treated as rejected.
    """

    def __init__(
        self,
        text: DataFrame,
        reference: Field,
        parent: DataFrame,
        distinguish_missing: bool,
    ) -> None:
        self._column = column = reference.name
        self.accepted = _parent_accepted_column(reference)
        self.unclear = f"_{column}_unclear"
        parent_status = parent.selectExpr(
            f"{parent.columns[0]} AS {column}", "accepted"
        )
        foreign_keys = coalesce_partitions(text).select(column).dropna().distinct()
        invalid_keys = foreign_keys.join(parent_status, column, "left").filter(
            "accepted IS NOT TRUE"
        )
        self._broken = materialize_densely(
            invalid_keys.selectExpr(column, "accepted IS NULL AS _absent")
        )
        self._doubts = build_bloom_filter(self._broken.select(column))
        false_positives, _ = self._doubts.split(
            parent_status.filter("accepted").select(column), column
        )
        orphan_keys = self._broken.filter("_absent").select(column)
        self._exceptions = build_bloom_filter(
            false_positives.union(orphan_keys)
            if distinguish_missing
            else false_positives
        )

    def guess(self, text: DataFrame) -> DataFrame:
        """Add the estimated parent status (`self.accepted`) to trimmed rows. It is exact unless `self.unclear` is set."""
        text = self._exceptions.flag(
            self._doubts.flag(text, self._column, "_doubtful"),
            self._column,
            self.unclear,
        )
        return text.withColumn(self.accepted, ~F.col("_doubtful")).drop("_doubtful")

    def correct(self, rows: DataFrame) -> DataFrame:
        """Look up the exact parent status for raw rows flagged by the `self.unclear` column."""
        joined = lookup(
            rows.filter(self.unclear),
            self._broken,
            {rules.trim_to_null(self._column): self._column},
            "left",
        )
        status = F.expr(
            "CASE WHEN _absent IS NULL THEN true WHEN NOT _absent THEN false END"
        )
        return (
            joined.withColumn(self.accepted, status)
            .drop("_absent")
            .union(rows.filter(f"NOT {self.unclear}"))
        )


def flag_duplicate_candidates(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Flag null or possibly duplicate keys in a large table. This step of `prefilter_rows` is reusable across rule sets."""
    if _SHARED in raw.columns or not is_large(raw):
        return raw
    key = rules.trim_to_null(dataset.key)
    duplicate_filter = build_bloom_filter(
        materialize_densely(_find_duplicate_keys(trim_columns(raw, dataset), dataset))
    )
    return duplicate_filter.flag(raw, key, _SHARED).withColumn(
        _SHARED, F.expr(f"{_SHARED} OR {key} IS NULL")
    )


def prefilter_rows(
    raw: DataFrame, dataset: Dataset, parents: Tables, keep_rejected: bool = True
) -> DataFrame:
    """Prepare raw rows for `validate_keys`, `classify_rejected_or_duplicate_rows` and `get_rejected_rows`.

    Those functions must be called with the same `parents`, and their results are unaffected. For a large table, rows
    that may be rejected or duplicated are identified once and materialized with their parent statuses; the rest are
    read from `raw` without a shuffle. A small table is returned unchanged.
    If `keep_rejected` is false, only the results for `accepted` keys are preserved: rows that cannot affect them may
    be dropped.
    """
    if not is_large(raw):
        return raw
    text, references = trim_columns(raw, dataset), _checked_references(dataset, parents)
    with background_jobs(raw.sparkSession) as submit:
        futures = [
            submit(
                _ParentStatusLookup,
                text,
                field,
                parents[field.refers_to],
                keep_rejected,
            )
            for field in references
        ]
        text = trim_columns(
            flag_duplicate_candidates(raw, dataset),
            dataset,
            _SHARED,
            "struct(*) AS _delivered",
        )
    parent_lookups = [future.result() for future in futures]
    for parent_lookup in parent_lookups:
        text = parent_lookup.guess(text)

    status_columns = [p.accepted for p in parent_lookups]
    ambiguous_flags = [p.unclear for p in parent_lookups]
    conditions = [
        *(f"NOT {flag}" for flag in (_SHARED, *ambiguous_flags)),
        *status_columns,
        rules.passes_row_rules(dataset),
    ]
    is_known_valid = F.expr(" AND ".join(conditions))
    is_suspect = (
        ~is_known_valid
        if keep_rejected
        else F.expr(" OR ".join([_SHARED, *ambiguous_flags]))
    )
    suspect_rows = materialize_densely(
        text.filter(is_suspect).select(
            "_delivered.*", *status_columns, *ambiguous_flags
        )
    )
    if parent_lookups:
        is_ambiguous = F.expr(" OR ".join(ambiguous_flags))
        corrected = suspect_rows.filter(is_ambiguous)
        for parent_lookup in parent_lookups:
            corrected = parent_lookup.correct(corrected)
        suspect_rows = (
            suspect_rows.filter(~is_ambiguous)
            .union(materialize_densely(corrected))
            .drop(*ambiguous_flags)
        )
    known_valid_rows = text.filter(is_known_valid).selectExpr(
        "_delivered.*", *(f"true AS {name}" for name in status_columns)
    )
    return union_with_label(
        {False: suspect_rows, True: known_valid_rows.withColumn(_SHARED, F.lit(False))},
        _SOUND,
    )


def validate_keys(raw: DataFrame, dataset: Dataset, parents: Tables) -> DataFrame:
    """Return one row per source key, with the typed `settle_keys` columns and whether it is `accepted` into Silver.

    `parents` maps dataset names to their validation results, or just the key and `accepted` columns. Foreign keys
    to datasets not in `parents` are not checked.
    """

    def trim_and_drop_null_keys(rows: DataFrame, *keep: str) -> DataFrame:
        return trim_columns(
            rows, dataset, *_existing_parent_columns(rows, dataset), *keep
        ).filter(f"{dataset.key} IS NOT NULL")

    if _SHARED in raw.columns:
        suspect_rows = trim_and_drop_null_keys(raw.filter(_SHARED))
        unique_rows = trim_and_drop_null_keys(raw.filter(f"NOT {_SHARED}"), _SOUND)
        is_accepted = f"{_SOUND} OR ({_passes_all_rules_sql(dataset, _checked_references(dataset, parents))})"
    elif is_large(raw):
        suspect_rows, unique_rows = split_by_bloom_filter(
            trim_and_drop_null_keys(raw),
            _find_suspect_values(trim_and_drop_null_keys(raw), dataset, parents),
        )
        is_accepted = rules.passes_row_rules(dataset)
    else:
        return _deduplicate_and_validate(trim_and_drop_null_keys(raw), dataset, parents)
    result_exprs = [
        "1L AS row_count",
        "false AS contested",
        f"{is_accepted} AS accepted",
    ]
    unique_key_results = unique_rows.selectExpr(
        *rules.typed_columns(dataset), *result_exprs
    )
    return _deduplicate_and_validate(suspect_rows, dataset, parents).union(
        unique_key_results
    )


def _find_suspect_values(
    keyed_rows: DataFrame, dataset: Dataset, parents: Tables
) -> dict[str, DataFrame]:
    """Return the duplicate keys and the foreign keys with no accepted parent, by column name."""
    values = {dataset.key: _find_duplicate_keys(keyed_rows, dataset)}
    for field in dataset.references:
        if field.refers_to in parents:
            parent = parents[field.refers_to]
            unmatched = find_unmatched_values(
                keyed_rows,
                field.name,
                parent.filter("accepted").select(parent.columns[0]),
            )
            values[field.name] = (
                unmatched.union(values[field.name])
                if field.name in values
                else unmatched
            )
    return values


def _deduplicate_and_validate(
    keyed_rows: DataFrame, dataset: Dataset, parents: Tables
) -> DataFrame:
    version = dataset.version and f"unix_seconds({rules.parse_field(dataset.version)})"
    rows, references = _with_parent_status(
        settle_keys(keyed_rows, [dataset.key], version), dataset, parents
    )
    is_accepted = (
        f"NOT contested AND {_passes_all_rules_sql(dataset, references)} AS accepted"
    )
    return rows.selectExpr(
        *rules.typed_columns(dataset), "row_count", "contested", is_accepted
    )


def validate_datasets(
    extract: Tables, rule_set: RuleSet = RETAIL
) -> dict[str, DataFrame]:
    """Run `validate_keys` on every dataset, cascading rejections from parents to children."""
    validation_results: dict[str, DataFrame] = {}
    for dataset in rule_set:
        validation_results[dataset.name] = validate_keys(
            extract[dataset.name], dataset, validation_results
        )
    return validation_results


def materialize_validation_results(
    extract: Tables, rule_set: RuleSet = RETAIL, keys_only: bool = False
) -> dict[str, DataFrame]:
    """Like `validate_datasets`, but materialize the results for large tables so they can be read repeatedly.

    With `keys_only`, all rules still apply, but the results contain only the key and `accepted` columns.
    """
    validation_results: dict[str, DataFrame] = {}
    for dataset in rule_set:
        validated = validate_keys(
            prefilter_rows(extract[dataset.name], dataset, validation_results),
            dataset,
            validation_results,
        )
        if keys_only:
            validated = validated.select(dataset.key, "accepted")
        validation_results[dataset.name] = (
            materialize_densely(validated)
            if is_large(extract[dataset.name])
            else validated
        )
    return validation_results


def accepted(validation_results: DataFrame) -> DataFrame:
    """Return the rows accepted into Silver, without the validation columns."""
    return validation_results.filter("accepted").drop(
        "row_count", "contested", "accepted"
    )


def filter_rejected_or_duplicate_keys(validation_results: DataFrame) -> DataFrame:
    """Return the validation results for keys that were rejected or appear more than once in the source."""
    return validation_results.filter("row_count > 1 OR NOT accepted")


def build_silver_tables(
    extract: Tables, rule_set: RuleSet = RETAIL
) -> dict[str, DataFrame]:
    """Build the typed Silver tables, with unique keys and referential integrity."""
    return {
        name: accepted(results)
        for name, results in materialize_validation_results(extract, rule_set).items()
    }


def with_outcome(
    raw: DataFrame, dataset: Dataset, validation_results: DataFrame
) -> DataFrame:
    """Add `outcome` and the key's `contested` flag to raw rows. Both are null for keys not in `validation_results`."""
    key = rules.trim_to_null(dataset.key)
    version = dataset.version
    latest = [f"{version.name} AS _latest"] if version else []
    is_older = (
        f"{rules.parse_field(version, rules.trim_to_null(version.name))} < _latest"
        if version
        else "false"
    )
    outcome = f"""
        CASE WHEN NOT contested AND {is_older} THEN '{SUPERSEDED}'
             WHEN accepted THEN '{ACCEPTED}'
             WHEN NOT accepted OR {key} IS NULL THEN '{QUARANTINED}' END AS outcome"""
    key_status = validation_results.selectExpr(
        dataset.key, "contested", "accepted", *latest
    )
    return sparse_lookup(raw, key_status, {key: dataset.key}, "left").selectExpr(
        *raw.columns, "contested", outcome
    )


def deduplicate_rows(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Trim and deduplicate the `with_outcome` rows that have an outcome, counting occurrences in `copies`.

    `source_record` and `source_file` come from the duplicate whose untrimmed values sort first as JSON,
    with ties broken by the smallest file name. For rows unchanged by trimming, only the file name is
    shuffled alongside the trimmed values.
    """
    source_struct = f"struct(to_json({rules.record_map_expr(dataset)}), source_file, {', '.join(dataset.columns)})"
    is_trimmed = " AND ".join(
        f"{name} <=> {rules.trim_to_null(name)}" for name in dataset.columns
    )
    source_exprs = [
        f"if({is_trimmed}, struct(source_file), NULL) AS _bare",
        f"if({is_trimmed}, NULL, {source_struct}) AS _padded",
    ]
    status_columns = [*_existing_parent_columns(rows, dataset), "contested", "outcome"]
    group_columns = [*dataset.columns, *status_columns]
    return (
        trim_columns(
            rows.filter("outcome IS NOT NULL"), dataset, *status_columns, *source_exprs
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(_bare) AS _bare"),
            F.expr("min(_padded) AS _padded"),
        )
        .select("*", "_bare.source_file")
        .withColumn(
            "kept", F.expr(f"least(_padded, if(_bare IS NULL, NULL, {source_struct}))")
        )
        .selectExpr(
            *group_columns,
            "copies",
            f"{rules.record_map_expr(dataset, 'kept')} AS source_record",
            "kept.source_file",
        )
    )


def classify_rows(
    raw: DataFrame, dataset: Dataset, validation_results: DataFrame, parents: Tables
) -> DataFrame:
    """Classify each distinct trimmed row whose key is null or appears in `validation_results`.

    The output has the typed values (null if malformed), the other `deduplicate_rows` columns, and all rule
    violations in `reasons`. `parents` must be the same tables used to compute `validation_results`.
    """
    return _classify_distinct_rows(
        with_outcome(raw, dataset, validation_results), dataset, parents
    )


def _classify_distinct_rows(
    rows_with_outcome: DataFrame,
    dataset: Dataset,
    parents: Tables,
    outcome: str = "outcome",
) -> DataFrame:
    rows, references = _with_parent_status(
        deduplicate_rows(rows_with_outcome, dataset), dataset, parents
    )
    reasons = f"{_rejection_reasons_sql(dataset, references)} AS reasons"
    return rows.selectExpr(
        *rules.typed_columns(dataset),
        outcome,
        "copies",
        reasons,
        "source_record",
        "source_file",
    )


def classify_rows_independently(
    raw: DataFrame, dataset: Dataset, parents: Tables
) -> DataFrame:
    """Like `classify_rows`, but classify every raw row independently, as if it had no duplicates."""
    source_struct = f"struct({', '.join(dataset.columns)}) AS delivered"
    text = trim_columns(
        raw,
        dataset,
        source_struct,
        "source_file",
        "false AS contested",
        *_existing_parent_columns(raw, dataset),
    )
    rows, references = _with_parent_status(text, dataset, parents)
    return rows.withColumn(
        "accepted", F.expr(_passes_all_rules_sql(dataset, references))
    ).selectExpr(
        *rules.typed_columns(dataset),
        f"if(accepted, '{ACCEPTED}', '{QUARANTINED}') AS outcome",
        f"if(accepted, NULL, {_rejection_reasons_sql(dataset, references)}) AS reasons",
        f"if(accepted, NULL, {rules.record_map_expr(dataset, 'delivered')}) AS source_record",
        "source_file",
    )


def _get_unique_key_rejects(
    prefiltered: DataFrame, dataset: Dataset, parents: Tables
) -> DataFrame:
    classified = classify_rows_independently(
        prefiltered.filter(f"NOT ({_SOUND} OR {_SHARED})"), dataset, parents
    )
    return classified.filter(f"outcome = '{QUARANTINED}'").selectExpr(
        "*", "1L AS copies"
    )


def classify_rejected_or_duplicate_rows(
    raw: DataFrame, dataset: Dataset, validation_results: DataFrame, parents: Tables
) -> DataFrame:
    """Return the `classify_rows` output for rejected or duplicate keys.

    After `prefilter_rows`, rows with a unique key are classified without a shuffle, and validation results are only
    joined for keys whose rows may differ.
    """
    if _SHARED not in raw.columns:
        return classify_rows(
            raw, dataset, filter_rejected_or_duplicate_keys(validation_results), parents
        )
    possible_conflicts = validation_results.filter(
        "row_count > 1" if dataset.version else "contested"
    )
    rows_with_outcome = with_outcome(
        raw.filter(_SHARED), dataset, possible_conflicts
    ).fillna(_NO_CONFLICT, "outcome")
    outcome = f"""
        CASE WHEN outcome != '{_NO_CONFLICT}' THEN outcome
             WHEN NOT ({_passes_all_rules_sql(dataset, _checked_references(dataset, parents))}) THEN '{QUARANTINED}'
             WHEN copies > 1 THEN '{ACCEPTED}' END AS outcome"""
    classified = _classify_distinct_rows(
        rows_with_outcome, dataset, parents, outcome
    ).filter("outcome IS NOT NULL")
    return classified.unionByName(_get_unique_key_rejects(raw, dataset, parents))


def get_rejected_rows(
    raw: DataFrame, dataset: Dataset, validation_results: DataFrame, parents: Tables
) -> DataFrame:
    """Return the rows quarantined by `classify_rows`. After `prefilter_rows`, only duplicate candidates need a join."""
    if _SHARED in raw.columns:
        duplicate_key_rejects = get_rejected_rows(
            raw.filter(_SHARED).drop(_SHARED), dataset, validation_results, parents
        )
        return duplicate_key_rejects.unionByName(
            _get_unique_key_rejects(raw, dataset, parents)
        )
    return classify_rows(
        raw, dataset, validation_results.filter("NOT accepted"), parents
    ).filter(f"outcome = '{QUARANTINED}'")


def to_quarantine_schema(
    classified: DataFrame, dataset: Dataset, *keep: str
) -> DataFrame:
    """Project classified rows to the quarantine schema shared by all datasets, followed by the columns in `keep`."""
    id_exprs = [f"'{dataset.name}' AS dataset", f"{dataset.key} AS record_key"]
    return classified.selectExpr(
        *id_exprs, "reasons", "source_record", "source_file", *keep
    )


def build_quarantine(
    extract: Tables, rule_set: RuleSet = RETAIL, keep: Sequence[str] = ()
) -> DataFrame:
    """Union the rejected rows of all datasets, including the typed data columns in `keep` where present.

    Validation results are materialized with the rejected keys stored separately, so Spark knows how few there are.
    If they are small enough to broadcast, it filters the raw rows during the scan instead of shuffling them all again.
    In a large table, a unique key only needs a validation result if another dataset references it.
    """
    prefiltered: dict[str, DataFrame] = {}
    validation_results: dict[str, DataFrame] = {}
    parents: dict[str, DataFrame] = {}
    parent_names = {
        field.refers_to for dataset in rule_set for field in dataset.references
    }

    def validate_dataset(dataset: Dataset) -> None:
        name = dataset.name
        prefiltered[name] = rows = prefilter_rows(extract[name], dataset, parents)
        columns = filter(
            None,
            [dataset.key, dataset.versioned_by, "row_count", "contested", "accepted"],
        )
        if _SHARED not in rows.columns:
            key_results = validate_keys(rows, dataset, parents).select(*columns)
            validation_results[name] = parents[name] = materialize(
                key_results, "accepted"
            )
            return
        duplicate_key_results = validate_keys(
            rows.filter(_SHARED), dataset, parents
        ).select(*columns)
        validation_results[name] = materialize_densely(
            duplicate_key_results, "accepted"
        )
        if name in parent_names:
            unique_key_results = validate_keys(
                rows.filter(f"NOT {_SHARED}"), dataset, parents
            ).select(dataset.key, "accepted")
            parents[name] = materialize_densely(unique_key_results).union(
                validation_results[name].select(*unique_key_results.columns)
            )

    def get_quarantine_rows(dataset: Dataset) -> DataFrame:
        rows = get_rejected_rows(
            prefiltered[dataset.name],
            dataset,
            validation_results[dataset.name],
            parents,
        )
        return to_quarantine_schema(
            rows, dataset, *(name for name in dataset.columns if name in keep)
        )

    for generation in rule_set.generations:
        run_concurrently(
            extract[generation[0].name].sparkSession, validate_dataset, generation
        )
    return union_all(map(get_quarantine_rows, rule_set))
