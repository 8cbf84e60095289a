"""Payment jobs: reconciliation of rentals with collected money, double
charges, receivables aging and failed-payment recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.dates import MICROS_PER_DAY, epoch_micros, micros_between, month_start, to_ts
from fleetlens.functions.money import MONEY, ratio
from fleetlens.operators.intervals import prior_max
from fleetlens.operators.joins import left_join_nullable_key
from fleetlens.operators.pricing import priced_rentals
from fleetlens.plans.sql_fragments import CURRENT_AGREEMENTS_CTE
from fleetlens.sources.tables import Tables

COLLECTED_KINDS = ["PREPAYMENT", "CAPTURE", "REFUND"]


def reconcile(agreements: DataFrame, payments: DataFrame) -> DataFrame:
    """Priced rentals with gross, collected money, balance and balance state.

    A payment belongs to a rental through its agreement_id, or through its
    reservation_id when it carries no agreement_id. The two matches are two
    equi-joins on disjoint payment sets, so no payment is counted twice.
    """
    rentals = priced_rentals(agreements).select(
        "agreement_id", "reservation_id", "renter_id", "pickup_branch_id", "returned_at", "gross")
    money = (payments.distinct()
             .filter((F.col("status") == "SUCCEEDED") & F.col("kind").isin(COLLECTED_KINDS))
             .select("agreement_id", "reservation_id", "amount"))
    by_agreement = (money.filter(F.col("agreement_id").isNotNull())
                    .groupBy("agreement_id").agg(F.sum("amount").alias("_a")))
    by_reservation = (money.filter(F.col("agreement_id").isNull()
                                   & F.col("reservation_id").isNotNull())
                      .groupBy("reservation_id").agg(F.sum("amount").alias("_r")))
    joined = left_join_nullable_key(rentals.join(by_agreement, "agreement_id", "left"),
                                    by_reservation, "reservation_id", "agreement_id")
    collected = (F.coalesce("_a", F.lit(0)) + F.coalesce("_r", F.lit(0))).cast(MONEY)
    balance = (F.col("gross") - F.col("collected")).cast(MONEY)
    state = (F.when(F.abs("balance") <= F.lit(0.01).cast("decimal(3,2)"), "BALANCED")
             .when(F.col("balance") > F.lit(0.01).cast("decimal(3,2)"), "UNDERPAID")
             .otherwise("OVERPAID"))
    return (joined.withColumn("collected", collected).withColumn("balance", balance)
            .withColumn("state", state))


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced rental's gross against the money collected for it."""
    t = Tables(spark, base_dir)
    return reconcile(t.agreements, t.payments).select(
        "agreement_id", "gross", "collected", "balance", "state")


PAYMENT_RECONCILIATION_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
m AS (SELECT DISTINCT * FROM payments WHERE status = 'SUCCEEDED' AND kind IN ('PREPAYMENT', 'CAPTURE', 'REFUND')),
c AS (SELECT p.agreement_id, sum(m.amount) AS s FROM priced p JOIN m
        ON m.agreement_id = p.agreement_id OR (m.agreement_id IS NULL AND m.reservation_id = p.reservation_id)
      GROUP BY p.agreement_id),
b AS (SELECT p.agreement_id, p.gross, CAST(coalesce(c.s, 0) AS DECIMAL(18,2)) AS collected
      FROM priced p LEFT JOIN c ON c.agreement_id = p.agreement_id)
SELECT *, CAST(gross - collected AS DECIMAL(18,2)) AS balance,
  CASE WHEN abs(gross - collected) <= 0.01 THEN 'BALANCED'
       WHEN gross - collected > 0.01 THEN 'UNDERPAID' ELSE 'OVERPAID' END AS state
FROM b"""


def duplicate_captures(spark: SparkSession, base_dir: str, window_seconds: int = 120) -> DataFrame:
    """Successful captures repeating an earlier capture of the same amount for the
    same rental within ``window_seconds``, with the first payment of their run.

    A rental has a handful of captures, so one window per agreement and amount holds them.
    """
    pays = (Tables(spark, base_dir).payments
            .filter((F.col("kind") == "CAPTURE") & (F.col("status") == "SUCCEEDED")
                    & F.col("agreement_id").isNotNull())
            .select("payment_id", "agreement_id", "amount", "paid_at"))
    in_order = Window.partitionBy("agreement_id", "amount").orderBy("paid_at", "payment_id")
    gap = micros_between(F.lag("paid_at").over(in_order), F.col("paid_at"))
    repeats = pays.withColumn("_dup", F.coalesce(gap <= window_seconds * 1_000_000, F.lit(False)))
    run_start = F.when(~F.col("_dup"), F.struct("paid_at", "payment_id"))
    return (repeats.withColumn("_first", F.last(run_start, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .filter("_dup")
            .select("payment_id", "agreement_id", "amount",
                    F.col("_first.payment_id").alias("original_payment_id"),
                    F.floor(micros_between("_first.paid_at", "paid_at")
                            / F.lit(1_000_000)).cast("bigint").alias("seconds_after")))


DUPLICATE_CAPTURES_SQL = """
WITH p AS (SELECT payment_id, agreement_id, amount, paid_at FROM payments
           WHERE kind = 'CAPTURE' AND status = 'SUCCEEDED' AND agreement_id IS NOT NULL),
g AS (SELECT *, coalesce(date_diff('microsecond', lag(paid_at) OVER w, paid_at) <= 120000000, false) AS dup
      FROM p WINDOW w AS (PARTITION BY agreement_id, amount ORDER BY paid_at, payment_id)),
r AS (SELECT *, sum(CASE WHEN dup THEN 0 ELSE 1 END) OVER (PARTITION BY agreement_id, amount
        ORDER BY paid_at, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g),
f AS (SELECT *, first_value(payment_id) OVER v AS original_payment_id, first_value(paid_at) OVER v AS first_at
      FROM r WINDOW v AS (PARTITION BY agreement_id, amount, run ORDER BY paid_at, payment_id))
SELECT payment_id, agreement_id, amount, original_payment_id,
  CAST(date_diff('microsecond', first_at, paid_at) // 1000000 AS BIGINT) AS seconds_after
FROM f WHERE dup"""


def receivables_aging(spark: SparkSession, base_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """Underpaid rental balances by age since return, per pickup branch."""
    t = Tables(spark, base_dir)
    owed = reconcile(t.agreements, t.payments).filter(F.col("state") == "UNDERPAID")
    age = F.floor(micros_between(F.col("returned_at"), to_ts(as_of)) / F.lit(MICROS_PER_DAY))
    bucket = (F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
              .otherwise("91+"))
    return (owed.groupBy("pickup_branch_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.sum("balance").cast(MONEY).alias("outstanding")))


def payment_failures(spark: SparkSession, base_dir: str, within_hours: int = 24) -> DataFrame:
    """Failed payments per method and month, and how many were followed within
    ``within_hours`` by a successful payment of the same kind and reference.

    The first success strictly after each failure is a running maximum over the
    (reference, kind) history read backwards in time (successes sort after
    failures at the same instant, so they do not count), computed with the
    two-level scan.
    """
    pays = Tables(spark, base_dir).payments
    by_agreement = F.concat_ws("|", F.lit("a"), F.col("agreement_id").cast("string"), "kind")
    by_reservation = F.concat_ws("|", F.lit("r"), F.col("reservation_id").cast("string"), "kind")
    # A failure is followed up under its agreement, or under its reservation when it
    # has no agreement; a success counts under every reference it carries.
    failure_ref = F.array(F.when(F.col("agreement_id").isNotNull(), by_agreement)
                          .when(F.col("reservation_id").isNotNull(), by_reservation))
    success_refs = F.array(F.when(F.col("agreement_id").isNotNull(), by_agreement),
                           F.when(F.col("reservation_id").isNotNull(), by_reservation))
    ok = F.col("status") == "SUCCEEDED"
    rows = (pays.filter(F.col("status").isin("FAILED", "SUCCEEDED"))
            .select("method", "paid_at", ok.alias("_ok"), epoch_micros("paid_at").alias("_t"),
                    F.explode(F.when(ok, success_refs).otherwise(failure_ref)).alias("_ref"))
            .filter(~(F.col("_ok") & F.col("_ref").isNull())))
    # Few payments fail, so the scan gets only the successes that share a reference with a
    # failure. Failed references grow with the business and are never broadcast; each
    # partition of the join holds its own, once.
    failures = rows.filter(~F.col("_ok"))
    failed_refs = failures.select("_ref").distinct().hint("shuffle_hash")
    successes = rows.filter("_ok").select("_ref", "_t").join(failed_refs, "_ref", "left_semi")
    related = failures.unionByName(successes.withColumn("_ok", F.lit(True)), allowMissingColumns=True)
    later_success = F.when(F.col("_ok"), -F.col("_t"))
    scanned = prior_max(related, "_ref", [F.col("_t").desc(), F.col("_ok").asc()],
                        later_success, "_neg_next", -F.floor(F.col("_t") / F.lit(86_400_000_000)))
    recovered = (F.col("_ref").isNotNull() & F.col("_neg_next").isNotNull()
                 & (-F.col("_neg_next") <= F.col("_t") + F.lit(within_hours * 3_600_000_000)))
    failed = scanned.filter(~F.col("_ok")).withColumn("_recovered", F.coalesce(recovered, F.lit(False)))
    agg = (failed.groupBy("method", month_start("paid_at").alias("month"))
           .agg(F.count(F.lit(1)).alias("failed"), F.count_if("_recovered").alias("recovered")))
    return agg.withColumn("recovery_rate", ratio(F.col("recovered"), F.col("failed")))


PAYMENT_FAILURES_SQL = """
WITH f AS (SELECT * FROM payments WHERE status = 'FAILED'),
r AS (SELECT f.payment_id, f.method, f.paid_at, EXISTS (
        SELECT 1 FROM payments s WHERE s.status = 'SUCCEEDED' AND s.kind = f.kind
          AND s.paid_at > f.paid_at AND s.paid_at <= f.paid_at + INTERVAL 24 HOUR
          AND ((f.agreement_id IS NOT NULL AND s.agreement_id = f.agreement_id)
               OR (f.agreement_id IS NULL AND s.reservation_id = f.reservation_id))
      ) AS recovered FROM f)
SELECT method, CAST(date_trunc('month', paid_at) AS DATE) AS month, count(*) AS failed,
  count(*) FILTER (WHERE recovered) AS recovered, count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate
FROM r GROUP BY ALL"""



RECEIVABLES_AGING_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
m AS (SELECT DISTINCT * FROM payments WHERE status = 'SUCCEEDED' AND kind IN ('PREPAYMENT', 'CAPTURE', 'REFUND')),
c AS (SELECT p.agreement_id, sum(m.amount) AS s FROM priced p JOIN m
        ON m.agreement_id = p.agreement_id OR (m.agreement_id IS NULL AND m.reservation_id = p.reservation_id)
      GROUP BY p.agreement_id),
b AS (SELECT p.pickup_branch_id, p.returned_at,
        CAST(p.gross - CAST(coalesce(c.s, 0) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS balance
      FROM priced p LEFT JOIN c ON c.agreement_id = p.agreement_id),
u AS (SELECT *, date_diff('microsecond', returned_at, TIMESTAMP '2026-01-01') // 86400000000 AS age FROM b
      WHERE balance > 0.01)
SELECT pickup_branch_id, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                              WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
  count(*) AS rentals, CAST(sum(balance) AS DECIMAL(18,2)) AS outstanding
FROM u GROUP BY ALL"""
