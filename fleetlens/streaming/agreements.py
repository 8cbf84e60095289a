"""Structured Streaming jobs over agreement exports.

Each job reads the export files as a stream, in micro-batches of bounded size, and
keeps its progress and state in a checkpoint folder. A restart resumes from there; a
micro-batch replayed after a failure is not added again, so nothing is lost or counted
twice.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.store import merge_current, read_current
from fleetlens.session import storage_root
from fleetlens.sources.storage import filesystem
from fleetlens.sources.tables import table_path
from fleetlens.streaming.cases import PENDING, CaseStream


#: Bytes of files that one micro-batch reads, at most, if not told otherwise.
BATCH_BYTES = 1 << 30


def export_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over agreement export files.

    ``source`` is a folder of Parquet files or a single Parquet file (then its
    folder is watched for files of that name). A micro-batch opens and saves the state of
    all partitions, however little it reads. So it takes files up to a number of bytes, and
    many small files that wait make few micro-batches; ``max_files_per_trigger`` limits
    their number instead.
    """
    schema = spark.read.parquet(source).schema
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    fs, path = filesystem(spark, source)
    if not fs.getFileStatus(path).isDirectory():
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(writer, checkpoint: str, until_done: bool = True):
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if until_done:
        query.awaitTermination()
    return query


def ingest_exports(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Stream export rows into the current-state table (latest version per agreement)."""
    stream = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_current(batch.sparkSession, table, batch, batch=f"{stream}-{batch_id}")

    _run(export_stream(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(merge_batch), checkpoint)


CURRENT_STATE_COLUMNS = ["agreement_id", "renter_id", "vehicle_id", "pickup_at", "returned_at",
                         "daily_rate", "discount_rate", "status", "updated_at"]


def stream_agreement_exports(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the agreement export as a stream and return the current-state table."""
    work_dir = work_dir or f"{storage_root(spark)}/agreement_stream/{uuid.uuid4().hex}"
    ingest_exports(spark, table_path(base_dir, "agreements"), f"{work_dir}/current",
                   f"{work_dir}/checkpoint", max_files_per_trigger)
    return read_current(spark, f"{work_dir}/current").select(*CURRENT_STATE_COLUMNS)


# --- live open rentals per branch ---------------------------------------------------

def track_open_rentals(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Bring the open rentals in ``output`` up to date with the exports that have arrived.

    The stream keeps the latest version of every agreement. Only agreements with new
    rows and those open so far are looked at.
    """
    latest = (export_stream(spark, source, max_files_per_trigger)
              .groupBy("agreement_id")
              .agg(F.max(F.struct("updated_at", "exported_at", "status", "pickup_branch_id",
                                  "pickup_at")).alias("v")))
    CaseStream(spark, output).run(latest, checkpoint, lambda cases: {PENDING: cases.filter(F.col("v.status") == "OPEN")})


def open_rentals(spark: SparkSession, output: str) -> DataFrame:
    """Open rentals per pickup branch, as of the last run."""
    return (CaseStream(spark, output).table(PENDING).groupBy(F.col("v.pickup_branch_id").alias("pickup_branch_id"))
            .agg(F.count(F.lit(1)).alias("open_rentals"), F.min("v.pickup_at").alias("oldest_pickup_at")))


def stream_open_rentals_by_branch(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Live count of open rentals per pickup branch from the agreement stream."""
    work_dir = work_dir or f"{storage_root(spark)}/open_rentals/{uuid.uuid4().hex}"
    track_open_rentals(spark, table_path(base_dir, "agreements"), f"{work_dir}/rentals",
                       f"{work_dir}/checkpoint", max_files_per_trigger)
    return open_rentals(spark, f"{work_dir}/rentals")


# --- hourly pickups with a lateness limit -----------------------------------------------

def _windows(cases: DataFrame) -> DataFrame:
    return (cases.groupBy(F.col("f.pickup_branch_id").alias("pickup_branch_id"), F.date_trunc("hour", "f.pickup_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("pickups")))


def count_hourly_pickups(spark: SparkSession, source: str, output: str, checkpoint: str,
                         allowed_lateness: str = "7 days", max_files_per_trigger: int | None = None) -> None:
    """Count each agreement once in the pickup hour of its first-exported row.

    The first export per agreement (smallest exported_at, then updated_at) is a
    streaming minimum. It counts only if it was exported before its window's end plus
    ``allowed_lateness``. Once exports of a later time have arrived, a window is final: it
    is published once, and its agreements are not looked at again. Exports must arrive in
    the order in which they were made from one run to the next, not within a run.
    """
    stream = CaseStream(spark, output)
    firsts = (export_stream(spark, source, max_files_per_trigger)
              .groupBy("agreement_id")
              .agg(F.min(F.struct("exported_at", "updated_at", "pickup_at", "pickup_branch_id")).alias("f"),
                   F.max("exported_at").alias("last_export")))
    closes = F.date_trunc("hour", "f.pickup_at") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowed_lateness}")

    def decide(cases: DataFrame) -> dict[str, DataFrame]:
        clocks = stream.table("clock")
        before = clocks.agg(F.max("read_until")).first()[0] if clocks is not None else None
        clock = cases.agg(F.max("last_export").alias("read_until"))
        until = max((t for t in (before, clock.first()[0]) if t is not None), default=None)
        counted = cases.filter(F.col("f.exported_at") < closes)
        if before is not None:
            counted = counted.filter(closes > F.lit(before))
        final = closes <= F.lit(until).cast("timestamp_ntz")
        return {PENDING: counted.filter(~final), "windows": _windows(counted.filter(final)), "clock": clock}

    stream.run(firsts, checkpoint, decide)


def hourly_pickups(spark: SparkSession, output: str) -> DataFrame:
    """Pickups per branch and hour: the final windows, and those that may still grow."""
    stream = CaseStream(spark, output)
    return stream.table("windows").unionByName(_windows(stream.table(PENDING)))


def stream_hourly_pickups(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly pickups per branch from the agreement stream, up to seven days late."""
    work_dir = work_dir or f"{storage_root(spark)}/hourly_pickups/{uuid.uuid4().hex}"
    output = f"{work_dir}/pickups"
    count_hourly_pickups(spark, table_path(base_dir, "agreements"), output,
                         f"{work_dir}/checkpoint", max_files_per_trigger=max_files_per_trigger)
    return hourly_pickups(spark, output)


# --- returned rentals without a payment ---------------------------------------------------

def alert_unpaid_returns(spark: SparkSession, agreements: str, payments: str, output: str, checkpoint: str,
                         as_of: str, max_files_per_trigger: int | None = None) -> None:
    """Raise an alert for each rental without a successful capture a day after its return.

    Returns and captures meet in one streaming aggregation per agreement, in any order and
    however late. Whatever is due by ``as_of`` is decided after both streams have been read;
    other returns wait for a later run. The first exported return counts, and an alert
    stays as it is.
    """
    stream = CaseStream(spark, output)
    returned = (export_stream(spark, agreements, max_files_per_trigger).filter("status = 'CLOSED' and returned_at is not null")
                .select("agreement_id", F.struct("exported_at", "updated_at", "pickup_at", "returned_at", "renter_id", "pickup_branch_id").alias("rental")))
    paid = (export_stream(spark, payments, max_files_per_trigger)
            .filter("kind = 'CAPTURE' and status = 'SUCCEEDED' and agreement_id is not null").select("agreement_id", "paid_at"))
    cases = (returned.unionByName(paid, allowMissingColumns=True).groupBy("agreement_id")
             .agg(F.min("rental").alias("rental"), F.collect_set("paid_at").alias("paid_at")))
    deadline = F.col("rental.returned_at") + F.expr("INTERVAL 24 HOURS")
    in_time = F.exists("paid_at", lambda at: (at >= F.col("rental.pickup_at")) & (at <= deadline))

    def decide(cases: DataFrame) -> dict[str, DataFrame]:
        due = deadline <= F.lit(as_of).cast("timestamp_ntz")
        alerts = cases.filter(due & ~in_time).select("agreement_id", "rental.renter_id", "rental.pickup_branch_id", deadline.alias("deadline"))
        raised = stream.table("alerts")
        if raised is not None:
            alerts = alerts.join(raised.select("agreement_id").hint("merge"), "agreement_id", "left_anti")
        return {PENDING: cases.filter(~due), "alerts": alerts}

    stream.run(cases, checkpoint, decide)


def stream_unpaid_returns(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                          as_of: str = "2026-01-01 00:00:00", max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for returned rentals that were not paid within a day, from both live streams."""
    work_dir = work_dir or f"{storage_root(spark)}/unpaid_returns/{uuid.uuid4().hex}"
    alert_unpaid_returns(spark, table_path(base_dir, "agreements"), table_path(base_dir, "payments"), f"{work_dir}/alerts",
                         f"{work_dir}/checkpoint", as_of, max_files_per_trigger)
    return CaseStream(spark, f"{work_dir}/alerts").table("alerts")


STREAM_UNPAID_RETURNS_SQL = """
WITH r AS (SELECT *, returned_at + INTERVAL 24 HOUR AS deadline FROM agreements WHERE status = 'CLOSED' AND returned_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY agreement_id ORDER BY exported_at, updated_at) = 1)
SELECT agreement_id, renter_id, pickup_branch_id, deadline FROM r
WHERE deadline <= TIMESTAMP '2026-01-01' AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.agreement_id = r.agreement_id
  AND p.kind = 'CAPTURE' AND p.status = 'SUCCEEDED' AND p.paid_at BETWEEN r.pickup_at AND r.deadline)"""

STREAM_AGREEMENT_EXPORTS_SQL = """
SELECT agreement_id, renter_id, vehicle_id, pickup_at, returned_at, daily_rate, discount_rate, status, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY updated_at DESC, exported_at DESC) AS _rn FROM agreements) WHERE _rn = 1"""

STREAM_OPEN_RENTALS_BY_BRANCH_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY updated_at DESC, exported_at DESC) AS _rn FROM agreements) WHERE _rn = 1)
SELECT pickup_branch_id, count(*) AS open_rentals, min(pickup_at) AS oldest_pickup_at
FROM l WHERE status = 'OPEN' GROUP BY pickup_branch_id"""

STREAM_HOURLY_PICKUPS_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY exported_at, updated_at) AS _rn FROM agreements) WHERE _rn = 1)
SELECT pickup_branch_id, date_trunc('hour', pickup_at) AS window_start, count(*) AS pickups
FROM f WHERE exported_at < date_trunc('hour', pickup_at) + INTERVAL 1 HOUR + INTERVAL 7 DAY
GROUP BY ALL"""
