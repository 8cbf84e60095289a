"""Data-quality jobs against their reference SQL, on the regular and the odd tables."""

import datetime
import tempfile

import pytest

from fleetlens.plans import quality
from tests.conftest import assert_same_rows

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_business_rules, quality.CHECK_BUSINESS_RULES_SQL),
    (quality.rate_card_overlaps, quality.RATE_CARD_OVERLAPS_SQL),
    (quality.renter_overlapping_rentals, quality.RENTER_OVERLAPPING_RENTALS_SQL),
    (quality.agreement_change_log, quality.AGREEMENT_CHANGE_LOG_SQL),
    (quality.late_export_audit, quality.LATE_EXPORT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_rentals_are_compared_by_week(spark):
    day = lambda d, hour=0: datetime.datetime(2024, 1, d, hour)
    # 1 January 2024 is a Monday.
    periods = spark.createDataFrame([(1, day(2), day(7, 9)), (2, day(2), day(8)), (3, day(7), day(8, 1)), (4, day(1), day(29))],
                                    "id int, pickup_at timestamp_ntz, end timestamp_ntz")
    weeks = {i: [] for i in range(1, 5)}
    for r in quality.by_week(periods).collect():
        weeks[r.id].append(r._week.day)
    assert {i: sorted(days) for i, days in weeks.items()} == {1: [1], 2: [1], 3: [1, 8], 4: [1, 8, 15, 22]}


def test_overlaps_across_weeks_and_on_odd_agreements(spark):
    day = lambda d, hour=0: datetime.datetime(2024, 1, d, hour)
    later = datetime.timedelta(hours=1)
    rows = [(1, 7, day(3), day(20), day(30), "CLOSED", day(3)), (2, 7, day(19), day(25), None, "OPEN", day(3)),
            (3, 7, day(30), day(31), None, "OPEN", day(3)), (4, 7, day(5), day(4), None, "OPEN", day(3)),
            (5, 7, day(3), day(31), None, "VOID", day(3)), (6, None, day(3), day(31), None, "OPEN", day(3)),
            (7, 1, day(3), day(31), None, "OPEN", day(3)), (8, 1, day(3), day(31), None, "OPEN", day(3)),
            (9, 8, day(7), day(8), None, "OPEN", day(3)), (10, 8, day(8), day(9), None, "OPEN", day(3)),
            (11, 8, day(7, 23), day(8, 1), None, "OPEN", day(3)), (12, 8, None, day(31), None, "OPEN", day(3)),
            # The later version, exported twice, moves the rental to another renter.
            (13, 7, day(3), day(31), None, "OPEN", day(3)), *[(13, 8, day(3), day(7, 12), None, "OPEN", day(3) + later)] * 2]
    folder = tempfile.mkdtemp(prefix="overlaps-")
    spark.createDataFrame([(*r, r[-1]) for r in rows], """agreement_id bigint, renter_id bigint, pickup_at timestamp_ntz, due_back_at timestamp_ntz,
        returned_at timestamp_ntz, status string, updated_at timestamp_ntz, exported_at timestamp_ntz""").coalesce(1).write.parquet(f"{folder}/agreements.parquet")
    found = quality.renter_overlapping_rentals(spark, folder).collect()
    assert sorted(map(tuple, found)) == [(7, 1, 2, 8640), (8, 9, 11, 60), (8, 9, 13, 720), (8, 10, 11, 60)]


def test_constraint_report_totals_match_checks(spark, odd_dir):
    report = {(r.table_name, r.constraint_name): r.violating_rows
              for r in quality.constraint_report(spark, odd_dir).collect()}
    assert len(report) == 14 + 9 + 9 + len(quality.FOREIGN_KEYS) + 1
    unique_total = sum(v for (t, c), v in report.items() if c.startswith("unique_"))
    assert unique_total == sum(r.row_count for r in quality.check_unique_keys(spark, odd_dir).collect())
    fk_total = sum(v for (t, c), v in report.items() if c.startswith("fk_"))
    assert fk_total == sum(r.row_count for r in quality.check_foreign_keys(spark, odd_dir).collect())
    rule_total = sum(v for (t, c), v in report.items()
                     if c in {r.name for r in quality.business_rules()})
    assert rule_total == quality.check_business_rules(spark, odd_dir).count()
    from fleetlens.plans.fleet import vehicle_double_bookings
    assert report[("agreements", "no_overlap")] == vehicle_double_bookings(spark, odd_dir).count()


def test_generic_checks_on_built_rows(spark):
    from pyspark.sql import functions as F
    from fleetlens.operators.constraints import (check_foreign_key, check_not_null, check_rule,
                                                 check_unique)
    child = spark.createDataFrame([(1, 10, 5), (2, None, -1), (3, 99, None), (3, 10, 2)],
                                  "id int, parent_id int, qty int")
    parent = spark.createDataFrame([(10,), (11,)], "parent_id int")
    assert [r.id for r in check_not_null(child, ["parent_id"]).collect()] == [2]
    assert [(r.id, r.row_count) for r in check_unique(child, ["id"]).collect()] == [(3, 2)]
    assert [r.id for r in check_foreign_key(child, parent, ["parent_id"]).collect()] == [3]
    assert [r.id for r in check_rule(child, F.col("qty") > 0).collect()] == [2]


def test_lower_quantiles_match_sorting_on_skewed_groups(spark):
    import random
    from fleetlens.operators.quantiles import lower_quantiles
    rng = random.Random(3)
    # Made-up values: one group holds most rows and many ties; one group is tiny; a NULL group.
    rows = [("big", float(rng.randint(0, 50))) for _ in range(5000)]
    rows += [("small", v) for v in (3.0, 1.0, 2.0)] + [(None, 7.0), (None, 9.0), ("big", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.0001}
    got = {r.g: r for r in lower_quantiles(df, ["g"], "v", qs, accuracy=100).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        vals.sort()
        for name, q in qs.items():
            rank = max(1, -(-int(round(q * 10000)) * len(vals) // 10000))
            assert getattr(got[g], name) == vals[rank - 1], (g, name)


def test_left_join_nullable_key_keeps_every_left_row(spark):
    from fleetlens.operators.joins import left_join_nullable_key
    # Made-up rows: many NULL keys, one matching key, one unmatched key.
    left = spark.createDataFrame([(i, None) for i in range(50)] + [(100, 1), (101, 2)],
                                 "id int, ref int")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "ref int, label string")
    got = {r.id: r.label for r in left_join_nullable_key(left, right, "ref", "id").collect()}
    assert len(got) == 52 and got[100] == "x" and got[101] is None
    assert all(got[i] is None for i in range(50))


def test_left_join_nullable_key_never_broadcasts_a_well_compressed_table(spark, tmp_path, capsys):
    from fleetlens.operators.joins import left_join_nullable_key
    spark.range(200_000).selectExpr("id AS ref", "'web' AS channel").write.parquet(f"{tmp_path}/bookings")
    left = spark.range(1000).selectExpr("id", "id AS ref")
    joined = left_join_nullable_key(left, spark.read.parquet(f"{tmp_path}/bookings"), "ref", "id")
    assert joined.filter("channel = 'web'").count() == 1000
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_constraint_report_matches_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(quality.constraint_report(spark, folder), quality.CONSTRAINT_REPORT_SQL,
                         folder)


def test_rule_sql_lists_the_same_rules(spark):
    assert [(t, n) for t, n, _ in quality.RULE_SQL] == [(r.table, r.name) for r in quality.business_rules()]


def test_a_rate_card_that_ends_before_it_starts_overlaps_nothing(spark, tmp_path):
    cards = [(1, "2024-01-01", "2024-12-31"), (2, "2024-03-10", "2024-02-05"), (3, "2024-12-31", None), (4, "2025-06-01", "2025-05-31")]
    rows = spark.createDataFrame([(i, 7, "EDMR", a, b) for i, a, b in cards], "rate_card_id long, branch_id long, class_code string, a string, b string")
    rows.selectExpr("rate_card_id", "branch_id", "class_code", "cast(a as date) valid_from", "cast(b as date) valid_to").write.parquet(f"{tmp_path}/rate_cards.parquet")
    found = quality.rate_card_overlaps(spark, str(tmp_path)).collect()
    assert [(r.first_card_id, r.second_card_id, r.overlap_days) for r in found] == [(1, 3, 1)]


def test_each_table_is_read_once_for_all_its_references(spark, sf_dir):
    plan = quality.check_foreign_keys(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    tables = {fk.child_table for fk in quality.FOREIGN_KEYS} | {fk.parent_table for fk in quality.FOREIGN_KEYS}
    assert plan.count("FileScan parquet") <= len(tables) + len({fk.parent_table for fk in quality.FOREIGN_KEYS})
