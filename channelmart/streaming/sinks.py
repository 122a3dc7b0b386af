"""Exactly-once delivery of micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmart.operators.ordering import top_per_group
from channelmart.session import configure
from channelmart.sources.warehouse import Step, Warehouse
from channelmart.tables import Table

BatchHandler = Callable[[Warehouse, Step, DataFrame, int], object]

_BATCHES_PER_FOLD = 32


def start_stream(
    stream: DataFrame,
    warehouse_root: str,
    name: str,
    handler: BatchHandler,
    *,
    output_mode: str = "append",
    every: str | None = None,
    after: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a query that commits ``handler``'s writes for each micro-batch as one warehouse step.

    The checkpoint is stored in the warehouse under ``name``, and a batch replayed after a restart
    is not committed twice. The query processes the available data and stops, unless ``every`` sets
    a trigger interval such as ``"5 minutes"``. ``after`` is called once a batch is committed and
    will not be read again.
    """
    configure(stream.sparkSession)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(batch_df.sparkSession, warehouse_root)
        # The query id is tied to the checkpoint, so it changes whenever batch ids are reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        step_prefix = f"{name} {query_id} batch "
        if warehouse.is_done(f"{step_prefix}{batch_id}"):
            # A replayed batch must still be consumed to update the query's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with warehouse.step(f"{step_prefix}{batch_id}", forget=step_prefix) as step:
                handler(warehouse, step, batch_df, batch_id)
        after()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{warehouse_root}/streams/{name}")


def is_compaction_batch(batch_id: int) -> bool:
    """Return whether a job should compact its working table in this batch to drop stale rows."""
    return (batch_id + 1) % _BATCHES_PER_FOLD == 0


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table that materializes a streaming aggregate.

    Each batch appends only its changed rows, and reads return the latest version of each key. The
    table is compacted periodically to remove superseded versions.
    """

    name: str
    columns: dict[str, str]
    keys: Sequence[str]

    @property
    def _versions(self) -> Table:
        return Table(self.name, {**self.columns, "version": "bigint"})

    def read(
        self, warehouse: Warehouse, *, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally including ``update``'s uncommitted result."""
        stored_df = warehouse.read(self._versions)
        versions_df = stored_df if pending is None else stored_df.unionByName(pending)
        return self._newest(versions_df).drop("version")

    def update(
        self, warehouse: Warehouse, step: Step, updates_df: DataFrame, version: int
    ) -> DataFrame:
        """Upsert the changed rows as part of ``step``. Usable as a batch handler."""
        updates_df = updates_df.withColumn("version", F.lit(version))
        if not is_compaction_batch(version):
            return step.append(self._versions, updates_df)
        stored_df = warehouse.read(self._versions)
        return step.replace(
            self._versions, self._newest(stored_df.unionByName(updates_df))
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return top_per_group(versions_df, self.keys, [F.desc("version")], 1)
