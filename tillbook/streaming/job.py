"""Write a stream to a store with exactly-once semantics."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.filesystem import Folder
from tillbook.sources.scratch import scratch_path
from tillbook.sources.store import Store

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table by merging each micro-batch into a store via ``fold``.

    Each batch's changes are committed together with its batch ID, so replays after a restart are
    idempotent. The stored data depends on ``parameters``, so a target cannot be resumed with
    different parameters or by a different job.
    """

    updates: DataFrame
    fold: Callable[[Store, DataFrame], None]
    table: str
    columns: tuple[str, ...]
    parameters: Mapping[str, int] = field(default_factory=dict)

    def start(self, target: str, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint in ``target``, and return the running query.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        the currently available rows and then stops.
        """
        folder = Folder(self.updates.sparkSession, target)
        folder.claim(table=self.table, columns=list(self.columns), **self.parameters)
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: self._apply(target, batch_df, batch_id)
            )
            .option("checkpointLocation", folder / "_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, target: str | None = None) -> DataFrame:
        """Process all available rows, and return the resulting table."""
        spark = self.updates.sparkSession
        target = target or scratch_path(spark, self.table)
        query = self.start(target)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        store = Store(spark, target)
        if self.table not in store:
            # No input files have arrived yet, so Spark has not run any batches.
            self.fold(store, spark.createDataFrame([], self.updates.schema))
            store.commit()
        return store.read(self.table).select(*self.columns)

    def _apply(self, target: str, batch_df: DataFrame, batch_id: int) -> None:
        store = Store(self.updates.sparkSession, target)
        if batch_id > store.marks.get("batch_id", -1):
            self.fold(store, batch_df)
            store.commit(batch_id=batch_id)
        else:
            _log.info("batch %d has already taken effect in %s", batch_id, target)
            # The replayed batch must still be consumed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
