"""Validated appends, the current-state merge and the streaming jobs."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.versions import latest_versions
from fleetlens.plans import store
from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import committed
from fleetlens.sources.tables import Tables
from fleetlens.streaming import agreements as streams
from fleetlens.streaming import cases
from fleetlens.streaming.cases import PENDING, CaseStream
from tests.conftest import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_populate_rejects_a_batch_with_repeated_keys(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="store-") + "/agreements"
    report = {r.constraint_name: r.violating_rows
              for r in store.populate_agreements(spark, sf_dir, path).collect()}
    assert report["unique_agreements"] > 0
    assert len(report) == 8 + 1 + 1 + 4
    assert not os.path.exists(path) or not any(n.startswith("batch=") for n in os.listdir(path))


def test_populate_appends_a_clean_batch_once(spark, sf_dir):
    t = Tables(spark, sf_dir)
    clean = latest_versions(t.agreements).filter(F.col("returned_at") > F.col("pickup_at"))
    path = tempfile.mkdtemp(prefix="store-") + "/agreements"
    first = store.append_if_valid(spark, clean, path, t).collect()
    assert all(r.violating_rows == 0 for r in first)
    assert spark.read.parquet(path).count() == clean.count()
    again = {r.constraint_name: r.violating_rows
             for r in store.append_if_valid(spark, clean, path, t).collect()}
    assert again["unique_agreements"] == clean.count()
    assert spark.read.parquet(path).count() == clean.count()


def test_merge_is_idempotent_and_order_independent(spark, odd_dir):
    rows = Tables(spark, odd_dir).agreements
    expected = _rows(latest_versions(rows))
    a, b = rows.randomSplit([0.5, 0.5], seed=7)
    path1 = tempfile.mkdtemp(prefix="merge-") + "/t"
    for part in (b, a, a):
        store.merge_current(spark, path1, part)
    assert _rows(store.read_current(spark, path1)) == expected
    assert store.read_current(spark, path1).count() == rows.select("agreement_id").distinct().count()


def _split_source(spark, odd_dir, parts=4):
    # Splits the odd agreements into several files so the stream sees several batches.
    folder = tempfile.mkdtemp(prefix="exports-")
    rows = Tables(spark, odd_dir).agreements.orderBy("exported_at")
    rows.repartitionByRange(parts, "exported_at").write.parquet(f"{folder}/data")
    return f"{folder}/data"


def test_stream_exports_survive_restart(spark, odd_dir):
    source = _split_source(spark, odd_dir)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    assert len(files) >= 2
    live = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="stream-")
    half = len(files) // 2
    for name in files[:half]:
        shutil.copy(os.path.join(source, name), live)
    streams.ingest_exports(spark, live, f"{work}/current", f"{work}/cp", 1)
    for name in files[half:]:
        shutil.copy(os.path.join(source, name), live)
    streams.ingest_exports(spark, live, f"{work}/current", f"{work}/cp", 1)
    streams.ingest_exports(spark, live, f"{work}/current", f"{work}/cp", 1)
    got = store.read_current(spark, f"{work}/current")
    expected = latest_versions(spark.read.parquet(source))
    assert _rows(got) == _rows(expected)


def test_stream_open_rentals_matches_batch(spark, odd_dir):
    source = _split_source(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="open-")
    streams.track_open_rentals(spark, source, f"{work}/out", f"{work}/cp", 1)
    got = _rows(streams.open_rentals(spark, f"{work}/out"))
    latest = latest_versions(spark.read.parquet(source)).filter(F.col("status") == "OPEN")
    expected = _rows(latest.groupBy("pickup_branch_id").agg(
        F.count(F.lit(1)).alias("open_rentals"), F.min("pickup_at").alias("oldest_pickup_at")))
    assert got == expected


def test_stream_hourly_pickups_matches_batch_definition(spark, odd_dir):
    source = _split_source(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="hourly-")
    streams.count_hourly_pickups(spark, source, f"{work}/w", f"{work}/cp", max_files_per_trigger=1)
    got = streams.hourly_pickups(spark, f"{work}/w").select("pickup_branch_id", "window_start", "pickups")
    assert got.count() == got.select("pickup_branch_id", "window_start").distinct().count()
    rows = spark.read.parquet(source)
    firsts = rows.groupBy("agreement_id").agg(F.min(F.struct(
        "exported_at", "updated_at", "pickup_at", "pickup_branch_id")).alias("f"))
    hour = F.date_trunc("hour", F.col("f.pickup_at"))
    expected = (firsts.filter(F.col("f.exported_at") < hour + F.expr("INTERVAL 1 HOUR")
                              + F.expr("INTERVAL 7 DAYS"))
                .groupBy(F.col("f.pickup_branch_id").alias("pickup_branch_id"),
                         hour.alias("window_start")).agg(F.count(F.lit(1)).alias("pickups")))
    assert _rows(got) == _rows(expected)


def _two_phase(spark, odd_dir, run):
    """Run a stream on half the export files, add the rest, run it again from
    the same checkpoint; return the source folder and the work folder."""
    source = _split_source(spark, odd_dir)
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    live = tempfile.mkdtemp(prefix="live-")
    work = tempfile.mkdtemp(prefix="restart-")
    for name in files[: len(files) // 2]:
        shutil.copy(os.path.join(source, name), live)
    run(live, work, False)
    for name in files[len(files) // 2:]:
        shutil.copy(os.path.join(source, name), live)
    run(live, work, True)
    return source, work


def test_open_rentals_resume_after_restart(spark, odd_dir):
    source, work = _two_phase(spark, odd_dir, lambda live, w, last: streams.track_open_rentals(
        spark, live, f"{w}/out", f"{w}/cp", 1))
    latest = latest_versions(spark.read.parquet(source)).filter(F.col("status") == "OPEN")
    expected = latest.groupBy("pickup_branch_id").agg(
        F.count(F.lit(1)).alias("open_rentals"), F.min("pickup_at").alias("oldest_pickup_at"))
    assert _rows(streams.open_rentals(spark, f"{work}/out")) == _rows(expected)


def test_hourly_pickups_resume_after_restart_without_double_counting(spark, odd_dir):
    source, work = _two_phase(spark, odd_dir, lambda live, w, last: streams.count_hourly_pickups(
        spark, live, f"{w}/w", f"{w}/cp", max_files_per_trigger=1))
    got = streams.hourly_pickups(spark, f"{work}/w").select("pickup_branch_id", "window_start", "pickups")
    assert got.count() == got.select("pickup_branch_id", "window_start").distinct().count()
    rows = spark.read.parquet(source)
    firsts = rows.groupBy("agreement_id").agg(F.min(F.struct(
        "exported_at", "updated_at", "pickup_at", "pickup_branch_id")).alias("f"))
    hour = F.date_trunc("hour", F.col("f.pickup_at"))
    expected = (firsts.filter(F.col("f.exported_at") < hour + F.expr("INTERVAL 1 HOUR")
                              + F.expr("INTERVAL 7 DAYS"))
                .groupBy(F.col("f.pickup_branch_id").alias("pickup_branch_id"),
                         hour.alias("window_start")).agg(F.count(F.lit(1)).alias("pickups")))
    assert _rows(got) == _rows(expected)


def test_streams_into_one_table_keep_each_others_agreements(spark, odd_dir):
    source = _split_source(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="shared-")
    rows = spark.read.parquet(source)
    store.merge_current(spark, f"{work}/current", rows.filter("agreement_id % 2 = 0"))
    streams.ingest_exports(spark, f"file://{source}", f"{work}/current", f"{work}/cp", 1)
    assert _rows(store.read_current(spark, f"{work}/current")) == _rows(latest_versions(rows))


def test_each_hourly_window_is_published_once(spark, odd_dir):
    source, work = _two_phase(spark, odd_dir, lambda live, w, last: streams.count_hourly_pickups(
        spark, live, f"{w}/w", f"{w}/cp", max_files_per_trigger=1))
    stream = CaseStream(spark, f"{work}/w")
    windows, clocks = stream.table("windows"), [r.read_until for r in stream.table("clock").collect()]
    assert windows.count() == windows.select("pickup_branch_id", "window_start").distinct().count() > 0
    assert len(clocks) == 2 and clocks[0] < clocks[1]
    open_windows = stream.table(PENDING).select(F.date_trunc("hour", "f.pickup_at").alias("h")).filter(
        F.col("h") + F.expr("INTERVAL 169 HOURS") <= F.lit(max(clocks)))
    assert open_windows.count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_unpaid_returns_are_alerted_once_across_restarts(spark, odd_dir, parts):
    work = tempfile.mkdtemp(prefix="unpaid-")
    t = Tables(spark, odd_dir)
    for name, time in (("agreements", "exported_at"), ("payments", "paid_at")):
        getattr(t, name).repartitionByRange(parts, time).write.parquet(f"{work}/all/{name}")
        os.makedirs(f"{work}/live/{name}")
    alerts = CaseStream(spark, f"{work}/alerts")
    seen = []
    for part in range(parts + 1):
        for name in ("agreements", "payments"):
            for file in sorted(f for f in os.listdir(f"{work}/all/{name}") if f.endswith(".parquet"))[part : part + 1]:
                shutil.copy(f"{work}/all/{name}/{file}", f"{work}/live/{name}")
        # Until all files have arrived, hardly any return is due.
        day = "2022-01-02" if part < parts - 1 else "2026-01-01"
        streams.alert_unpaid_returns(spark, f"{work}/live/agreements", f"{work}/live/payments", f"{work}/alerts", f"{work}/cp", day)
        seen.append(alerts.table("alerts").count())
    assert seen[-1] == seen[-2] > 0
    assert_same_rows(alerts.table("alerts"), streams.STREAM_UNPAID_RETURNS_SQL, odd_dir)


@pytest.mark.parametrize("run", [streams.count_hourly_pickups, streams.track_open_rentals])
def test_small_files_that_wait_make_one_micro_batch(spark, odd_dir, run):
    source, work = _split_source(spark, odd_dir), tempfile.mkdtemp(prefix="waiting-")
    assert len([f for f in os.listdir(source) if f.endswith(".parquet")]) > 1
    run(spark, source, f"{work}/out", f"{work}/cp")
    assert len(committed(spark, f"{work}/out/changes")) == 1


def test_changed_cases_are_never_broadcast(spark, odd_dir, monkeypatch, capsys):
    plans = []

    def written(df, name):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return materialize(df, name)

    monkeypatch.setattr(cases, "materialize", written, raising=False)
    _two_phase(spark, odd_dir, lambda live, w, last: streams.track_open_rentals(spark, live, f"{w}/out", f"{w}/cp"))
    assert len(plans) == 2 and "Join" not in plans[0]
    assert "SortMergeJoin" in plans[1] and "Broadcast" not in plans[1]
