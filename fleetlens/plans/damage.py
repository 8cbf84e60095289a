"""Damage jobs: rates per exposure, free-text search, repeat offenders and
repair cost per damaged part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.money import MONEY, money_sum
from fleetlens.functions.text import fold_text, folded, whole_word_pattern
from fleetlens.operators.pricing import priced_rentals
from fleetlens.operators.versions import latest_versions
from fleetlens.plans.sql_fragments import CURRENT_AGREEMENTS_CTE
from fleetlens.sources.tables import Tables


def damage_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Damage reports per thousand rental days, by vehicle class and severity."""
    t = Tables(spark, base_dir)
    classes = t.fleet.select("vehicle_id", "class_code")
    reports = (t.damage_reports.distinct().join(classes, "vehicle_id", "left")
               .groupBy("class_code", F.coalesce("severity", F.lit("UNKNOWN")).alias("severity"))
               .agg(F.count(F.lit(1)).alias("reports"),
                    money_sum("repair_estimate").alias("estimate")))
    exposure = (priced_rentals(t.agreements).join(classes, "vehicle_id", "left")
                .groupBy("class_code").agg(F.sum("rental_days").alias("_exposure")))
    return (reports.join(exposure, reports["class_code"].eqNullSafe(exposure["class_code"]), "left")
            .select(reports["class_code"], "severity", "reports", "estimate",
                    F.when(F.col("_exposure") > 0,
                           F.col("reports") * F.lit(1000.0) / F.col("_exposure"))
                    .alias("per_1000_days")))


DAMAGE_RATES_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
d AS (SELECT DISTINCT * FROM damage_reports),
r AS (SELECT f.class_code, coalesce(d.severity, 'UNKNOWN') AS severity, count(*) AS reports,
        CAST(coalesce(sum(d.repair_estimate), 0) AS DECIMAL(18,2)) AS estimate
      FROM d LEFT JOIN fleet f ON f.vehicle_id = d.vehicle_id GROUP BY ALL),
e AS (SELECT f.class_code, sum(p.rental_days) AS exposure FROM priced p
      LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id GROUP BY ALL)
SELECT r.*, CASE WHEN e.exposure > 0 THEN r.reports * 1000.0 / e.exposure END AS per_1000_days
FROM r LEFT JOIN e ON e.class_code IS NOT DISTINCT FROM r.class_code"""


SEARCH_TERMS = ("windscreen", "glass", "kratzer", "rayure")


def damage_text_search(spark: SparkSession, base_dir: str,
                       terms: tuple[str, ...] = SEARCH_TERMS) -> DataFrame:
    """Reports whose description mentions a term as a whole word, ignoring case
    and accents.

    Descriptions are folded once by an Arrow-batched pandas UDF (Unicode
    decomposition has no JVM built-in); the per-term whole-word tests then run
    as JVM regular expressions.
    """
    reports = (Tables(spark, base_dir).damage_reports.select("report_id", "description")
               .distinct().withColumn("_text", folded("description")))
    hits = [F.when(F.col("_text").rlike(whole_word_pattern(fold_text(term))), F.lit(term))
            for term in terms]
    return (reports.select("report_id", F.explode(F.array_compact(F.array(*hits))).alias("term"))
            .distinct())


def repeat_damage_renters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Renters linked to damage reports on at least two different rentals."""
    t = Tables(spark, base_dir)
    reports = (t.damage_reports.filter(F.col("agreement_id").isNotNull())
               .select("report_id", "agreement_id", "repair_estimate").distinct())
    renters = t.agreements.select("agreement_id", "renter_id").distinct()
    linked = reports.join(renters, "agreement_id")
    return (linked.groupBy("renter_id")
            .agg(F.count_distinct("agreement_id").alias("agreements"),
                 F.count_distinct("report_id").alias("reports"),
                 F.sum("repair_estimate").cast(MONEY).alias("estimate"))
            .filter(F.col("agreements") >= 2))


REPEAT_DAMAGE_RENTERS_SQL = """
WITH d AS (SELECT DISTINCT report_id, agreement_id, repair_estimate FROM damage_reports WHERE agreement_id IS NOT NULL),
a AS (SELECT DISTINCT agreement_id, renter_id FROM agreements),
j AS (SELECT a.renter_id, d.* FROM d JOIN a USING (agreement_id))
SELECT renter_id, count(DISTINCT agreement_id) AS agreements, count(DISTINCT report_id) AS reports,
  CAST(sum(repair_estimate) AS DECIMAL(18,2)) AS estimate
FROM j GROUP BY renter_id HAVING count(DISTINCT agreement_id) >= 2"""


def damage_cost_by_part(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports and summed repair estimate per damaged part name."""
    reports = Tables(spark, base_dir).damage_reports.distinct()
    parts = F.array_distinct(F.transform("damaged_parts", lambda p: F.lower(F.trim(p))))
    return (reports.select("report_id", "repair_estimate", F.explode(parts).alias("part"))
            .filter(F.col("part").isNotNull())
            .groupBy("part").agg(F.count(F.lit(1)).alias("reports"),
                                 F.sum("repair_estimate").cast(MONEY).alias("estimate")))


DAMAGE_COST_BY_PART_SQL = """
WITH d AS (SELECT DISTINCT * FROM damage_reports),
p AS (SELECT report_id, repair_estimate, unnest(list_distinct(list_transform(damaged_parts, lambda x: lower(trim(x))))) AS part FROM d)
SELECT part, count(*) AS reports, CAST(sum(repair_estimate) AS DECIMAL(18,2)) AS estimate
FROM p WHERE part IS NOT NULL GROUP BY part"""


DAMAGE_TEXT_SEARCH_SQL = r"""
WITH d AS (SELECT DISTINCT report_id,
             replace(lower(strip_accents(replace(replace(description, 'ß', 'ss'), 'ẞ', 'SS'))), 'ß', 'ss') AS t
           FROM damage_reports),
terms(term) AS (VALUES ('windscreen'), ('glass'), ('kratzer'), ('rayure'))
SELECT DISTINCT d.report_id, terms.term FROM d CROSS JOIN terms
WHERE regexp_matches(d.t, '(^|[^\p{L}])' || terms.term || '([^\p{L}]|$)')"""


def damage_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each renter owes for reported damage.

    The workshop's bill counts once all visits for the report are completed and
    priced, until then the estimate. With a damage waiver the renter owes nothing.
    Reports whose agreement is unknown are not listed.
    """
    t = Tables(spark, base_dir)
    billed = (t.maintenance.filter("report_id is not null").distinct().groupBy("report_id")
              .agg(F.sum("cost").cast(MONEY).alias("_billed"),
                   (F.count_if(F.col("completed_at").isNull() | F.col("cost").isNull()) == 0).alias("_final")))
    renters = latest_versions(t.agreements).select(
        "agreement_id", "renter_id", F.coalesce(F.array_contains("extras", "CDW"), F.lit(False)).alias("covered"))
    final = F.coalesce("_final", F.lit(False))
    return (t.damage_reports.distinct().join(renters, "agreement_id").join(billed, "report_id", "left")
            .withColumn("cost", F.when(final, F.col("_billed")).otherwise(F.col("repair_estimate").cast(MONEY)))
            .select("report_id", "agreement_id", "renter_id", "covered",
                    F.when(final, "INVOICED").when(F.col("cost").isNotNull(), "ESTIMATED").otherwise("PENDING").alias("basis"),
                    "cost", F.when(F.col("covered"), F.lit(0)).otherwise(F.col("cost")).cast(MONEY).alias("claim")))


DAMAGE_CLAIMS_SQL = """
WITH a AS (SELECT agreement_id, arg_max(renter_id, updated_at) AS renter_id,
             coalesce(list_contains(arg_max({'e': extras}, updated_at).e, 'CDW'), false) AS covered
           FROM agreements GROUP BY agreement_id),
m AS (SELECT report_id, sum(cost) AS billed, count(*) = count(completed_at) AND count(*) = count(cost) AS final
      FROM (SELECT DISTINCT * FROM maintenance) GROUP BY report_id),
c AS (SELECT report_id, agreement_id, renter_id, covered, coalesce(final, false) AS final,
        CAST(CASE WHEN final THEN billed ELSE repair_estimate END AS DECIMAL(18,2)) AS cost
      FROM (SELECT DISTINCT * FROM damage_reports) JOIN a USING (agreement_id) LEFT JOIN m USING (report_id))
SELECT report_id, agreement_id, renter_id, covered,
  CASE WHEN final THEN 'INVOICED' WHEN cost IS NULL THEN 'PENDING' ELSE 'ESTIMATED' END AS basis,
  cost, CASE WHEN covered THEN 0 ELSE cost END AS claim FROM c"""
