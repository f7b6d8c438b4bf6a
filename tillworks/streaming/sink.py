"""Streaming sink that writes to a layer with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillworks.jobs.runs import Run
from tillworks.operators.frames import empty_frame
from tillworks.storage.layer import Layer, Snapshot, Transaction


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a layer's tables.

    The batch ID is committed in the same transaction as the batch's changes. If Spark replays a committed batch
    after a failure, it is skipped, so no data is lost or duplicated. The checkpoint is stored under the
    job's `name` inside the layer's directory, so it always stays with the corresponding tables.

    Each batch gets its own run ID, unless `one_run` is set, in which case all batches use the job's name. Set it for
    streams that merge: a table tracks every run merged into it, and that list would otherwise grow with each batch.
    """

    name: str
    main_table: str
    stream: DataFrame
    apply: Callable[[DataFrame, Transaction, Run], None]
    output_mode: str = "append"
    one_run: bool = False

    def start(self, layer: Layer, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a trigger interval such as "5 minutes"."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(self._commit, layer))
            .option("checkpointLocation", f"{layer.path}/progress/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, layer: Layer) -> Snapshot:
        """Process the available data and return a layer snapshot. Tables are created even if there is no input."""
        self.start(layer).awaitTermination()
        if self.main_table not in layer.snapshot():
            self._commit(
                layer, empty_frame(layer.spark, self.stream.schema.toDDL()), batch_id=-1
            )
        return layer.snapshot()

    def _commit(self, layer: Layer, batch_df: DataFrame, batch_id: int) -> None:
        run = Run.start(self.name if self.one_run else f"{self.name}:{batch_id}")
        last_batch_key = f"last_batch_of_{self.name}"
        with layer.transaction(run.id) as txn:
            if (
                last_batch_key in txn.properties
                and batch_id <= txn.properties[last_batch_key]
            ):
                # Spark only updates its state store when the batch is evaluated, so force a no-op write.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(batch_df, txn, run)
                txn.properties[last_batch_key] = batch_id
