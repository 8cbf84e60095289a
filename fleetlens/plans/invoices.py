"""Invoices for completed rentals, and corrections when an agreement changes later."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.money import MONEY, cents
from fleetlens.operators.pricing import add_prices, late_fee, late_hours
from fleetlens.plans.charges import over_allowance
from fleetlens.session import storage_root
from fleetlens.sources.storage import has_children, rename_into
from fleetlens.sources.tables import Tables

VERSION = ["agreement_id", "updated_at"]


def version_charges(t: Tables) -> DataFrame:
    """Net and tax that each version of an agreement charges: rental, late fee and extra
    kilometres. A version that is not a completed rental charges nothing."""
    versions = t.agreements.dropDuplicates(VERSION)
    rentals = add_prices(versions.filter("status = 'CLOSED' and returned_at is not null"))
    extra_km = over_allowance(rentals, t).select(*VERSION, F.col("fee").alias("_km_fee"))
    net = F.col("net") + F.coalesce(late_fee(late_hours()), F.lit(0)) + F.coalesce("_km_fee", F.lit(0))
    charged = (rentals.join(extra_km, VERSION, "left").select(*VERSION, "tax_rate", net.cast(MONEY).alias("net"))
               .select(*VERSION, "net", cents(F.col("net") * F.col("tax_rate")).alias("tax")))
    other = versions.filter("not (status <=> 'CLOSED' and returned_at is not null)")
    nothing = F.lit(0).cast(MONEY)
    return charged.unionByName(other.select(*VERSION, nothing.alias("net"), nothing.alias("tax")))


def invoice_ledger(spark: SparkSession, base_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Issue the documents that the ledger lacks and return the whole ledger.

    A document holds the change in net and tax from one version of an agreement to the
    next, so an agreement's documents add up to what its latest version charges. Issued
    documents never change: only versions after an agreement's last document are looked
    at, and the first of them is compared with all that was issued. Running again on the
    same tables adds nothing. Runs on the same ledger take turns. Without `ledger_path`
    each input folder has its own ledger in the shared storage folder.
    """
    path = (ledger_path or f"{storage_root(spark)}/invoice_ledger/{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}").rstrip("/")
    charges = version_charges(Tables(spark, base_dir))
    started = has_children(spark, path, "batch=")
    if started:
        issued = spark.read.parquet(path).groupBy("agreement_id").agg(
            F.sum("net").cast(MONEY).alias("_net"), F.sum("tax").cast(MONEY).alias("_tax"),
            F.max("updated_at").alias("_last"), F.max("document_no").alias("_documents"))
        charges = charges.join(issued, "agreement_id", "left").filter("_last is null or updated_at > _last")
    else:
        charges = charges.selectExpr("*", f"cast(0 as {MONEY}) as _net", f"cast(0 as {MONEY}) as _tax", "0 as _documents")
    # An agreement has a handful of versions.
    by_time = Window.partitionBy("agreement_id").orderBy("updated_at")
    change = lambda name: (F.col(name) - F.coalesce(F.lag(name).over(by_time), F.col(f"_{name}"), F.lit(0))).cast(MONEY)
    number = (F.row_number().over(by_time) + F.coalesce("_documents", F.lit(0))).cast("int")
    documents = (charges.select(*VERSION, "_documents", change("net").alias("net"), change("tax").alias("tax"))
                 .filter("net != 0 or tax != 0").withColumn("document_no", number)
                 .select("agreement_id", "document_no", F.when(F.col("document_no") == 1, "INVOICE").otherwise("CORRECTION").alias("kind"),
                         "updated_at", "net", "tax", (F.col("net") + F.col("tax")).cast(MONEY).alias("gross")))
    batch = uuid.uuid4().hex
    documents.write.parquet(f"{path}/_staging/{batch}")
    if not started or not spark.read.parquet(f"{path}/_staging/{batch}").isEmpty():
        if not rename_into(spark, f"{path}/_staging/{batch}", f"{path}/batch={batch}"):
            raise RuntimeError(f"could not publish batch {batch} of {path}")
    return spark.read.parquet(path).drop("batch")
