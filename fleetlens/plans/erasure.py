"""Erasing the personal data of people who stopped renting long ago.

A person may have several renter records. Their data is erased only if none of them was
active or signed up lately. Amounts, dates and ids stay, so business figures don't change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.dates import to_ts
from fleetlens.operators.joins import left_join_nullable_key
from fleetlens.plans.customers import RENTER_DEDUP_CTES, inactive_renters, renter_dedup
from fleetlens.session import storage_root
from fleetlens.sources.scratch import materialize
from fleetlens.sources.storage import mark_committed
from fleetlens.sources.tables import Tables, table_path

PERSONAL_COLUMNS = ("first_name", "last_name", "email", "phone", "birth_date", "license_no", "license_issued_on", "address")


def _address(email: str) -> Column:
    """An email as it is compared: in lower case without outer spaces; null if blank."""
    return F.nullif(F.lower(F.trim(email)), F.lit(""))


def people_to_erase(spark: SparkSession, base_dir: str, since: str) -> DataFrame:
    """Renter records, with their person, of everybody inactive and signed up before `since`."""
    signed_up = Tables(spark, base_dir).renters.groupBy("renter_id").agg(
        F.min(F.coalesce(F.col("signed_up_at") < to_ts(since), F.lit(False))).alias("_before"))
    inactive = inactive_renters(spark, base_dir, since).select("renter_id", F.lit(True).alias("_inactive")).distinct()
    people = materialize(renter_dedup(spark, base_dir).select("renter_id", "person_id")
                         .join(signed_up, "renter_id").join(inactive, "renter_id", "left")
                         .select("renter_id", "person_id", (F.col("_before") & F.col("_inactive").isNotNull()).alias("_gone")), "people")
    gone = people.groupBy("person_id").agg(F.min("_gone").alias("_all_gone")).filter("_all_gone").select("person_id")
    return people.join(gone, "person_id", "left_semi").select("renter_id", "person_id")


def _without(rows: DataFrame, erased: DataFrame, key: str, columns: tuple[str, ...], row_id: str) -> DataFrame:
    """All rows, with null `columns` where the row's key is among the `erased` ones."""
    marked = left_join_nullable_key(rows, erased.select(key, F.lit(True).alias("_erased")), key, row_id)
    return marked.withColumns({c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns}).drop("_erased")


def erase_inactive_renters(spark: SparkSession, base_dir: str, since: str = "2023-01-01", out_dir: str | None = None) -> DataFrame:
    """Write copies of renters, payments and sheet rows without the personal data of people
    inactive since `since`, and count per erased renter record what was erased.

    The copies go to `out_dir`, a new folder by default, as `<table>.parquet`, and keep every
    row. They are complete once `_committed/erasure` is there. The given tables stay as they
    are; replace them with the copies to finish the erasure. An email shared by records of
    one person counts for each of them.
    """
    t = Tables(spark, base_dir)
    out_dir = (out_dir or f"{storage_root(spark)}/erased/{uuid.uuid4().hex}").rstrip("/")
    erased = materialize(people_to_erase(spark, base_dir, since), "erased_renters")
    emails = materialize(t.renters.select("renter_id", _address("email").alias("_email")).filter("_email is not null")
                         .join(erased, "renter_id", "left_semi").distinct(), "erased_emails")

    sheet_rows = t.sheet_rows.withColumn("_email", _address("renter_email"))
    _without(t.renters, erased, "renter_id", PERSONAL_COLUMNS, "renter_id").write.parquet(table_path(out_dir, "renters"))
    _without(t.payments, erased, "renter_id", ("card_last4",), "payment_id").write.parquet(table_path(out_dir, "payments"))
    (_without(sheet_rows, emails.select("_email").distinct(), "_email", ("renter_email",), "row_no").drop("_email")
     .write.parquet(table_path(out_dir, "sheet_rows")))
    mark_committed(spark, out_dir, "erasure")

    cards = t.payments.filter("card_last4 is not null").groupBy("renter_id").agg(F.count(F.lit(1)).alias("payments"))
    mentions = sheet_rows.filter("_email is not null").groupBy("_email").agg(F.count(F.lit(1)).alias("_rows"))
    found = emails.join(mentions, "_email").groupBy("renter_id").agg(F.sum("_rows").alias("sheet_rows"))
    return (erased.join(cards, "renter_id", "left").join(found, "renter_id", "left")
            .select("renter_id", "person_id", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("sheet_rows", F.lit(0)).cast("bigint").alias("sheet_rows")))


ERASE_INACTIVE_RENTERS_SQL = "WITH RECURSIVE " + RENTER_DEDUP_CTES + """,
recent AS (SELECT renter_id FROM reservations WHERE pickup_due_at >= TIMESTAMP '2023-01-01'
           UNION SELECT renter_id FROM agreements WHERE pickup_at >= TIMESTAMP '2023-01-01'
           UNION SELECT renter_id FROM renters WHERE signed_up_at >= TIMESTAMP '2023-01-01'),
gone AS (SELECT renter_id, person_id FROM p WHERE person_id NOT IN
           (SELECT person_id FROM p JOIN recent ON recent.renter_id = p.renter_id)),
mails AS (SELECT DISTINCT renter_id, lower(trim(email)) AS email FROM renters WHERE trim(email) <> '')
SELECT gone.renter_id, gone.person_id,
  (SELECT count(*) FROM payments WHERE payments.renter_id = gone.renter_id AND card_last4 IS NOT NULL) AS payments,
  (SELECT count(*) FROM sheet_rows s JOIN mails ON lower(trim(s.renter_email)) = mails.email
   WHERE mails.renter_id = gone.renter_id) AS sheet_rows
FROM gone"""
