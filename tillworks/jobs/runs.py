"""Shared job utilities: run metadata and validated, pinned snapshots of the upstream layer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.quality.lineage import mixed_runs, run_ids_by_table
from tillworks.storage.layer import Layer, Snapshot

MAX_RUN_ID_LENGTH = 64


@dataclass(frozen=True)
class Run:
    """A single job execution. Every row it writes is tagged with its id and start time."""

    id: str
    started_at: datetime

    @classmethod
    def start(cls, run_id: str | None = None) -> Run:
        """Start a run with the scheduler-provided id, or a random id if it is missing or blank."""
        if (
            not isinstance(run_id, str | None)
            or len(trimmed_id := (run_id or "").strip()) > MAX_RUN_ID_LENGTH
        ):
            raise ValueError(
                f"A run id must be text of at most {MAX_RUN_ID_LENGTH} characters, not {run_id!r}"
            )
        return cls(trimmed_id or uuid4().hex, datetime.now(UTC))

    def lineage(
        self, upstream_layer: str, upstream_run_id: str | None
    ) -> dict[str, Column]:
        """Return the lineage columns for rows that this run derives from an upstream run."""
        return {
            "_run_id": F.lit(self.id),
            "_processed_at": F.lit(self.started_at),
            f"_{upstream_layer}_run_id": F.lit(upstream_run_id).cast("string"),
        }


class JobResult(NamedTuple):
    run_id: str
    report: DataFrame


class PinnedRun(NamedTuple):
    """Tables that passed the single-run check, pinned to the versions that were validated."""

    run_id: str
    tables: dict[str, DataFrame]
    snapshot: Snapshot


def pin_single_run(
    layer: Layer, table_names: list[str], allow_empty: bool = False
) -> PinnedRun:
    """Pin the current versions of a layer's tables, raising if any is missing or they are inconsistent.

    Tables are consistent if the same full refresh and merges produced them all, and every row's run id is recorded
    in its table's metadata. The result has the id of the latest of those runs.
    """
    snapshot = layer.snapshot()
    versions = {
        name: snapshot.version(name) for name in table_names if name in snapshot
    }
    tables = {name: layer.rows_of(version) for name, version in versions.items()}
    run_ids = run_ids_by_table(tables, table_names, allow_empty)
    if len({version.basis for version in versions.values()}) > 1:
        commits = ", ".join(
            f"{name} {version.basis}" for name, version in versions.items()
        )
        raise mixed_runs(run_ids, f"They stem from different commits: {commits}")
    if invalid_tables := [
        name
        for name in table_names
        if not set(run_ids[name]) <= set(versions[name].runs)
    ]:
        raise mixed_runs(
            run_ids,
            f"Rows of a run that did not write the table are in: {', '.join(invalid_tables)}",
        )
    return PinnedRun(
        max((version.runs for version in versions.values()), key=len)[-1],
        tables,
        snapshot,
    )
