"""Streams that follow cases, such as rentals, and publish what is settled exactly once.

A case's state is a streaming aggregation kept in the checkpoint; every micro-batch hands
over only the cases that it changed. A run reads all that has arrived, then decides on the
changed cases and on those left pending before, so its work grows with what is new, not
with all cases ever seen. Deciding only after everything has been read makes the result
independent of how the input was split into files.

Micro-batches and runs count once they are marked as committed. Work that was cut short is
done again from the same input, so nothing is lost, published twice or half visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import committed, mark_committed

PENDING = "pending"


class CaseStream:
    """Cases and published tables in a folder. Runs on one folder take turns."""

    def __init__(self, spark: SparkSession, folder: str, key: str = "agreement_id"):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), key

    def table(self, name: str) -> DataFrame | None:
        """Rows that all runs published in a table; of `pending` only those still pending."""
        runs = sorted(committed(self.spark, f"{self.folder}/runs"))
        paths = [f"{self.folder}/runs/{run}/{name}" for run in (runs[-1:] if name == PENDING else runs)]
        return reduce(DataFrame.unionByName, [self.spark.read.parquet(path) for path in paths]) if paths else None

    def _store_changes(self, batch: DataFrame, batch_id: int) -> None:
        folder, number = f"{self.folder}/changes", f"{batch_id:012d}"
        if any(name.startswith(number) for name in committed(self.spark, folder)):
            return  # replayed after a stop
        name = f"{number}-{uuid.uuid4().hex}"
        batch.withColumn("_batch", F.lit(batch_id)).write.parquet(f"{folder}/{name}")
        mark_committed(self.spark, folder, name)

    def _open_cases(self, schema) -> tuple[DataFrame, str]:
        """Changed and pending cases in their newest state, and the last micro-batch among them."""
        runs = sorted(committed(self.spark, f"{self.folder}/runs"))
        done = runs[-1].split("-")[1] if runs else ""
        names = [name for name in sorted(committed(self.spark, f"{self.folder}/changes")) if name.split("-")[0] > done]
        pending = self.table(PENDING) if runs else self.spark.createDataFrame([], schema)
        if not names:
            return pending, done or "0"
        changed = self.spark.read.parquet(*[f"{self.folder}/changes/{name}" for name in names])
        newest = changed.groupBy(self.key).agg(F.max_by(F.struct(*schema.names), "_batch").alias("case")).select("case.*")
        if runs:
            # The changed cases may be all there are: they are never broadcast, however well their files compress.
            newest = newest.unionByName(pending.join(newest.select(self.key).hint("merge"), self.key, "left_anti"))
        return materialize(newest, "cases"), names[-1].split("-")[0]

    def run(self, states: DataFrame, checkpoint: str, decide: Callable[[DataFrame], dict[str, DataFrame]]) -> None:
        """Read all that has arrived of the streaming aggregation `states`, then publish
        the tables that `decide` makes of the open cases. Its table `pending` holds the cases
        to decide on again in the next run, with the columns of `states`."""
        (states.writeStream.outputMode("update").foreachBatch(self._store_changes)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
        cases, last = self._open_cases(states.schema)
        folder = f"{self.folder}/runs"
        name = f"{len(committed(self.spark, folder)):012d}-{last}-{uuid.uuid4().hex}"
        for table, rows in decide(cases).items():
            rows.write.parquet(f"{folder}/{name}/{table}")
        mark_committed(self.spark, folder, name)
