"""Revenue jobs: pricing, the fact table and the dashboard aggregates.

Every aggregate here starts from the rental fact table and groups on low- or
bounded-cardinality dimensions (region, class, branch, month), so Spark's
partial aggregation collapses the rows inside each map task before the shuffle;
hot keys such as a busy airport branch cost nothing extra. Windows run only on
these pre-aggregated rows, never on raw rentals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.money import MONEY, money_sum, ratio
from fleetlens.operators.facts import filter_facts
from fleetlens.operators.facts import rental_facts as build_facts
from fleetlens.operators.pricing import price_agreements as price
from fleetlens.operators.pricing import priced_rentals
from fleetlens.plans.sql_fragments import CURRENT_AGREEMENTS_CTE, RENTAL_FACTS_CTE
from fleetlens.sources.tables import Tables


def facts_of(spark: SparkSession, base_dir: str, needs: set[str] | None = None) -> DataFrame:
    """The rental fact table, joining only the dimensions named in ``needs``."""
    t = Tables(spark, base_dir)
    return build_facts(t.agreements, t.fleet, t.rental_branches, t.reservations, needs=needs)


def _totals(rows_alias: str = "rentals"):
    return [F.count(F.lit(1)).alias(rows_alias),
            F.coalesce(F.sum("rental_days"), F.lit(0)).cast("bigint").alias("rental_days"),
            money_sum("net").alias("revenue")]


# --- pricing and facts ------------------------------------------------------

def price_agreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billable days, net, tax and gross for every completed rental."""
    return price(Tables(spark, base_dir).agreements)


PRICE_AGREEMENTS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """
SELECT agreement_id, rental_days, net, tax, gross FROM priced"""


def rental_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One priced row per completed rental with class, branch geography and channel."""
    return facts_of(spark, base_dir)


RENTAL_FACTS_SQL = "WITH" + RENTAL_FACTS_CTE + "\nSELECT * FROM facts"


def filter_rentals(spark: SparkSession, base_dir: str, start: str = "2024-01-01",
                   end: str = "2024-04-01", class_code=("EDMR", "EDAR"),
                   region_name=("NORTH",)) -> DataFrame:
    """Priced rentals picked up in [start, end) with the given class and region."""
    facts = facts_of(spark, base_dir, {"class_code", "region_name"})
    return (filter_facts(facts, start, end, class_code=class_code, region_name=region_name)
            .select("agreement_id", "class_code", "region_name", "pickup_date", "net"))


FILTER_RENTALS_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT agreement_id, class_code, region_name, pickup_date, net FROM facts
WHERE pickup_date >= DATE '2024-01-01' AND pickup_date < DATE '2024-04-01'
  AND class_code IN ('EDMR', 'EDAR') AND region_name IN ('NORTH')"""


# --- the flagship and its siblings -------------------------------------------

def summarize_revenue(facts: DataFrame, dims: list[str]) -> DataFrame:
    """Rental count, rental days and revenue per group of ``dims``."""
    return facts.groupBy(*dims).agg(*_totals())


def revenue_by_of(facts: DataFrame) -> DataFrame:
    """Rentals, rental days and revenue per region and vehicle class."""
    return summarize_revenue(facts, ["region_name", "class_code"])


def revenue_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rentals, rental days and revenue per region and vehicle class."""
    return revenue_by_of(facts_of(spark, base_dir, {"region_name", "class_code"}))

REVENUE_BY_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT region_name, class_code, count(*) AS rentals,
       CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days,
       CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS revenue
FROM facts GROUP BY region_name, class_code"""


def kpi_summary_of(facts: DataFrame) -> DataFrame:
    """One row of headline figures over all priced rentals."""
    totals = facts.agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_distinct("renter_id").alias("renters"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.coalesce(F.sum("rental_days"), F.lit(0)).cast("bigint").alias("rental_days"),
        money_sum("net").alias("revenue"),
        money_sum("tax").alias("tax"))
    return totals.select(
        "rentals", "renters", "vehicles", "rental_days", "revenue", "tax",
        ratio(F.col("rental_days"), F.col("rentals")).alias("mean_days"),
        ratio(F.col("revenue"), F.col("rental_days")).alias("revenue_per_day"))


def kpi_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of headline figures over all priced rentals."""
    return kpi_summary_of(facts_of(spark, base_dir, set()))

KPI_SUMMARY_SQL = "WITH" + RENTAL_FACTS_CTE + """,
t AS (SELECT count(*) AS rentals, count(DISTINCT renter_id) AS renters,
             count(DISTINCT vehicle_id) AS vehicles,
             CAST(coalesce(sum(rental_days), 0) AS BIGINT) AS rental_days,
             CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS revenue,
             CAST(coalesce(sum(tax), 0) AS DECIMAL(18,2)) AS tax FROM facts)
SELECT *, CASE WHEN rentals = 0 THEN NULL ELSE rental_days / rentals END AS mean_days,
       CASE WHEN rental_days = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / rental_days END AS revenue_per_day
FROM t"""


def revenue_rollup_of(facts: DataFrame) -> DataFrame:
    """Revenue by region, country and branch with subtotals and a grand total.

    ``level`` counts the rolled-up columns, so a NULL attribute in the data is
    told apart from a subtotal's NULL by its level.
    """
    rolled = (facts.rollup("region_name", "country_code", "branch_code")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("rentals"), money_sum("net").alias("revenue")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select("region_name", "country_code", "branch_code",
                         level.cast("int").alias("level"), "rentals", "revenue")


def revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue by region, country and branch with subtotals and a grand total."""
    return revenue_rollup_of(facts_of(spark, base_dir, {"region_name", "country_code", "branch_code"}))

REVENUE_ROLLUP_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT region_name, country_code, branch_code,
       CAST(grouping(region_name) + grouping(country_code) + grouping(branch_code) AS INTEGER) AS level,
       count(*) AS rentals, CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS revenue
FROM facts GROUP BY ROLLUP (region_name, country_code, branch_code)"""


def revenue_matrix_of(facts: DataFrame,
                      years=(2022, 2023, 2024, 2025)) -> DataFrame:
    """Revenue cross-tab: regions as rows, pickup years as columns.

    The pivot is written as conditional sums so it runs as one aggregation
    (no second pass to discover or arrange the pivot values).
    """
    facts = facts.withColumn("_year", F.year("pickup_date"))
    cells = [money_sum(F.when(F.col("_year") == y, F.col("net"))).alias(f"y{y}")
             for y in years]
    return facts.groupBy("region_name").agg(*cells)


def revenue_matrix(spark: SparkSession, base_dir: str,
                   years=(2022, 2023, 2024, 2025)) -> DataFrame:
    """Revenue cross-tab: regions as rows, pickup years as columns."""
    return revenue_matrix_of(facts_of(spark, base_dir, {"region_name"}), years=years)

REVENUE_MATRIX_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT region_name,
  CAST(coalesce(sum(net) FILTER (WHERE year(pickup_date) = 2022), 0) AS DECIMAL(18,2)) AS y2022,
  CAST(coalesce(sum(net) FILTER (WHERE year(pickup_date) = 2023), 0) AS DECIMAL(18,2)) AS y2023,
  CAST(coalesce(sum(net) FILTER (WHERE year(pickup_date) = 2024), 0) AS DECIMAL(18,2)) AS y2024,
  CAST(coalesce(sum(net) FILTER (WHERE year(pickup_date) = 2025), 0) AS DECIMAL(18,2)) AS y2025
FROM facts GROUP BY region_name"""


def band_label(edges: list[int], i: int) -> str:
    if i + 1 < len(edges):
        return f"{edges[i]}-{edges[i + 1] - 1}"
    return f"{edges[i]}+"


def duration_bands(spark: SparkSession, base_dir: str, edges=(1, 4, 8, 29)) -> DataFrame:
    """Rental count and revenue per rental-length band, empty bands included.

    Edges are inclusive lower bounds. All bands are counted in a single global
    aggregation (one row), then unpacked, so empty bands appear with zeros.
    """
    edges = sorted(edges)
    priced = price(Tables(spark, base_dir).agreements)
    days = F.col("rental_days")
    aggs = []
    for i, lo in enumerate(edges):
        inside = days >= lo
        if i + 1 < len(edges):
            inside = inside & (days < edges[i + 1])
        aggs.append(F.struct(F.lit(band_label(edges, i)).alias("band"),
                             F.count_if(inside).alias("rentals"),
                             money_sum(F.when(inside, F.col("net"))).alias("revenue")))
    one_row = priced.agg(F.array(*aggs).alias("_bands"))
    return one_row.select(F.inline("_bands"))


DURATION_BANDS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
bands(band, lo, hi) AS (VALUES ('1-3', 1, 4), ('4-7', 4, 8), ('8-28', 8, 29), ('29+', 29, NULL))
SELECT b.band, count(p.agreement_id) AS rentals,
       CAST(coalesce(sum(p.net), 0) AS DECIMAL(18,2)) AS revenue
FROM bands b LEFT JOIN priced p
  ON p.rental_days >= b.lo AND (b.hi IS NULL OR p.rental_days < b.hi)
GROUP BY b.band"""


def revenue_trend_of(facts: DataFrame) -> DataFrame:
    """Monthly revenue per region, change on the previous month and year-to-date.

    Months missing for a region within the data's overall month range are
    filled with 0.00: the bounds come from a window over the small monthly
    aggregate, and each region expands its own month sequence (no cross join).
    """
    facts = facts.withColumn("month", F.trunc("pickup_date", "month"))
    monthly = facts.groupBy("region_name", "month").agg(money_sum("net").alias("revenue"))
    everything = Window.partitionBy()
    regions = (monthly
               .withColumn("_lo", F.min("month").over(everything))
               .withColumn("_hi", F.max("month").over(everything))
               .groupBy("region_name").agg(F.first("_lo").alias("_lo"),
                                           F.first("_hi").alias("_hi")))
    grid = regions.select(
        "region_name",
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    # Rentals of branches without a region are a group of their own.
    same = (F.col("g.region_name").eqNullSafe(F.col("m.region_name"))
            & (F.col("g.month") == F.col("m.month")))
    filled = (grid.alias("g").join(monthly.alias("m"), same, "left")
              .select("g.region_name", "g.month", "m.revenue")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)))
    by_region = Window.partitionBy("region_name").orderBy("month")
    by_year = (Window.partitionBy("region_name", F.year("month")).orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.select(
        "region_name", "month", "revenue",
        (F.col("revenue") - F.lag("revenue").over(by_region)).cast(MONEY).alias("change"),
        F.sum("revenue").over(by_year).cast(MONEY).alias("ytd"))


def revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue per region, change on the previous month and year-to-date."""
    return revenue_trend_of(facts_of(spark, base_dir, {"region_name"}))

REVENUE_TREND_SQL = "WITH" + RENTAL_FACTS_CTE + """,
m AS (SELECT region_name, CAST(date_trunc('month', pickup_date) AS DATE) AS month, net FROM facts),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM m),
regions AS (SELECT DISTINCT region_name FROM m),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
agg AS (SELECT region_name, month, sum(net) AS revenue FROM m GROUP BY ALL),
filled AS (
  SELECT r.region_name, mo.month, CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM regions r CROSS JOIN months mo
  LEFT JOIN agg a ON a.region_name IS NOT DISTINCT FROM r.region_name AND a.month = mo.month)
SELECT region_name, month, revenue,
  CAST(revenue - lag(revenue) OVER (PARTITION BY region_name ORDER BY month) AS DECIMAL(18,2)) AS change,
  CAST(sum(revenue) OVER (PARTITION BY region_name, year(month) ORDER BY month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS ytd
FROM filled"""


def rank_branches_of(facts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` pickup branches by revenue within each region, keeping ties."""
    per_branch = facts.groupBy("region_name", "pickup_branch_id").agg(
        money_sum("net").alias("revenue"))
    w = Window.partitionBy("region_name").orderBy(F.col("revenue").desc())
    return (per_branch.withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def rank_branches(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` pickup branches by revenue within each region, keeping ties."""
    return rank_branches_of(facts_of(spark, base_dir, {"region_name"}), k=k)

RANK_BRANCHES_SQL = "WITH" + RENTAL_FACTS_CTE + """,
b AS (SELECT region_name, pickup_branch_id, CAST(sum(net) AS DECIMAL(18,2)) AS revenue
      FROM facts GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY region_name ORDER BY revenue DESC) AS INTEGER) AS rank FROM b)
SELECT * FROM r WHERE rank <= 3"""


def top_renters_of(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` renters with the highest revenue; ties go to the lower renter_id.

    Spark runs ``orderBy().limit()`` as TakeOrderedAndProject: each task keeps its
    own top ``k`` and only those candidates reach the final merge.
    """
    per_renter = facts.groupBy("renter_id").agg(
        F.count(F.lit(1)).alias("rentals"), money_sum("net").alias("revenue"))
    return per_renter.orderBy(F.col("revenue").desc(), F.col("renter_id").asc()).limit(k)


def top_renters(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` renters with the highest revenue; ties go to the lower renter_id."""
    return top_renters_of(facts_of(spark, base_dir, set()), k=k)

TOP_RENTERS_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT renter_id, count(*) AS rentals, CAST(sum(net) AS DECIMAL(18,2)) AS revenue
FROM facts GROUP BY renter_id ORDER BY revenue DESC, renter_id LIMIT 10"""


def revenue_cube_of(facts: DataFrame) -> DataFrame:
    """Revenue over every subset of (region, class, channel), with a grouping mask."""
    return (facts.cube("region_name", "class_code", "channel")
            .agg(F.grouping_id().cast("int").alias("grouping_mask"),
                 F.count(F.lit(1)).alias("rentals"), money_sum("net").alias("revenue")))


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue over every subset of (region, class, channel), with a grouping mask."""
    return revenue_cube_of(facts_of(spark, base_dir, {"region_name", "class_code", "channel"}))

REVENUE_CUBE_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT region_name, class_code, channel,
       CAST(grouping(region_name) * 4 + grouping(class_code) * 2 + grouping(channel) AS INTEGER) AS grouping_mask,
       count(*) AS rentals, CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS revenue
FROM facts GROUP BY CUBE (region_name, class_code, channel)"""


def branch_revenue_share_of(facts: DataFrame) -> DataFrame:
    """Each branch's share of its region's revenue."""
    per_branch = facts.groupBy("region_name", "pickup_branch_id").agg(
        money_sum("net").alias("revenue"))
    region_total = F.sum("revenue").over(Window.partitionBy("region_name")).cast(MONEY)
    return (per_branch.withColumn("region_revenue", region_total)
            .withColumn("share", F.when(F.col("region_revenue") != 0,
                                        ratio(F.col("revenue"), F.col("region_revenue")))))


def branch_revenue_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's share of its region's revenue."""
    return branch_revenue_share_of(facts_of(spark, base_dir, {"region_name"}))

BRANCH_REVENUE_SHARE_SQL = "WITH" + RENTAL_FACTS_CTE + """,
b AS (SELECT region_name, pickup_branch_id, CAST(sum(net) AS DECIMAL(18,2)) AS revenue FROM facts GROUP BY ALL),
r AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY region_name) AS DECIMAL(18,2)) AS region_revenue FROM b)
SELECT *, CASE WHEN region_revenue = 0 THEN NULL
               ELSE CAST(revenue AS DOUBLE) / CAST(region_revenue AS DOUBLE) END AS share FROM r"""


def revenue_yoy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per branch and month against the same month a year earlier.

    prior_revenue is 0.00 when that month had no revenue and NULL when it lies
    before the first month in the data. The prior month comes from a self-join of
    the monthly aggregate (branches x months rows), not from the rental rows.
    """
    facts = facts_of(spark, base_dir, set()).withColumn("month", F.trunc("pickup_date", "month"))
    monthly = facts.groupBy("pickup_branch_id", "month").agg(money_sum("net").alias("revenue"))
    first_month = F.min("month").over(Window.partitionBy())
    monthly = monthly.withColumn("_first", first_month)
    prior = monthly.select("pickup_branch_id",
                           F.add_months("month", 12).alias("month"),
                           F.col("revenue").alias("_prior"))
    joined = monthly.join(prior, ["pickup_branch_id", "month"], "left")
    prior_month = F.add_months("month", -12)
    prior_revenue = (F.when(prior_month < F.col("_first"), F.lit(None))
                     .otherwise(F.coalesce("_prior", F.lit(0))).cast(MONEY))
    return (joined.withColumn("prior_revenue", prior_revenue)
            .select("pickup_branch_id", "month", "revenue", "prior_revenue",
                    F.when(F.col("prior_revenue") != 0,
                           ratio(F.col("revenue") - F.col("prior_revenue"),
                                 F.col("prior_revenue"))).alias("growth")))


REVENUE_YOY_SQL = "WITH" + RENTAL_FACTS_CTE + """,
m AS (SELECT pickup_branch_id, CAST(date_trunc('month', pickup_date) AS DATE) AS month,
             CAST(sum(net) AS DECIMAL(18,2)) AS revenue FROM facts GROUP BY ALL),
f AS (SELECT min(month) AS first_month FROM m),
j AS (
  SELECT m.pickup_branch_id, m.month, m.revenue,
    CASE WHEN CAST(m.month - INTERVAL 12 MONTH AS DATE) < (SELECT first_month FROM f) THEN NULL
         ELSE CAST(coalesce(p.revenue, 0) AS DECIMAL(18,2)) END AS prior_revenue
  FROM m LEFT JOIN m p ON p.pickup_branch_id IS NOT DISTINCT FROM m.pickup_branch_id
                      AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE))
SELECT *, CASE WHEN prior_revenue IS NULL OR prior_revenue = 0 THEN NULL
               ELSE CAST(revenue - prior_revenue AS DOUBLE) / CAST(prior_revenue AS DOUBLE) END AS growth
FROM j"""


def tax_summary_of(facts: DataFrame) -> DataFrame:
    """Tax collected per pickup-branch country and month."""
    facts = facts.withColumn("month", F.trunc("pickup_date", "month"))
    return facts.groupBy("country_code", "month").agg(
        F.count(F.lit(1)).alias("rentals"),
        money_sum("net").alias("net"), money_sum("tax").alias("tax"))


def tax_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tax collected per pickup-branch country and month."""
    return tax_summary_of(facts_of(spark, base_dir, {"country_code"}))

TAX_SUMMARY_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT country_code, CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) AS rentals,
       CAST(sum(net) AS DECIMAL(18,2)) AS net, CAST(sum(tax) AS DECIMAL(18,2)) AS tax
FROM facts GROUP BY ALL"""


def renter_lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per renter: first and last pickup, rentals, rental days and revenue."""
    facts = facts_of(spark, base_dir, set())
    per = facts.groupBy("renter_id").agg(
        F.min("pickup_date").alias("first_pickup"), F.max("pickup_date").alias("last_pickup"),
        *_totals())
    return per.withColumn("mean_revenue", ratio(F.col("revenue"), F.col("rentals")))


RENTER_LIFETIME_VALUE_SQL = "WITH" + RENTAL_FACTS_CTE + """
SELECT renter_id, min(pickup_date) AS first_pickup, max(pickup_date) AS last_pickup,
       count(*) AS rentals, CAST(sum(rental_days) AS BIGINT) AS rental_days,
       CAST(sum(net) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(net) AS DOUBLE) / count(*) AS mean_revenue
FROM facts GROUP BY renter_id"""


def renter_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cohort retention by month offset from each renter's first rental.

    (renter, month) pairs are de-duplicated first; the cohort is a window minimum
    over the same renter partitioning, so no join back is needed.
    """
    facts = facts_of(spark, base_dir, set())
    active = facts.select("renter_id", F.trunc("pickup_date", "month").alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("renter_id")))
    offset = (F.months_between("month", "cohort")).cast("int")
    counts = (active.groupBy("cohort", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_renters")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_renters"))).over(
        Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .select("cohort", "month_offset", "cohort_size", "active_renters",
                    ratio(F.col("active_renters"), F.col("cohort_size")).alias("retention")))


RENTER_COHORTS_SQL = "WITH" + RENTAL_FACTS_CTE + """,
a AS (SELECT DISTINCT renter_id, CAST(date_trunc('month', pickup_date) AS DATE) AS month FROM facts),
c AS (SELECT renter_id, min(month) AS cohort FROM a GROUP BY renter_id),
j AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS month_offset, a.renter_id
      FROM a JOIN c USING (renter_id)),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT j.cohort, j.month_offset, s.cohort_size, count(DISTINCT j.renter_id) AS active_renters,
       count(DISTINCT j.renter_id) / s.cohort_size AS retention
FROM j JOIN s USING (cohort) GROUP BY j.cohort, j.month_offset, s.cohort_size"""


# --- rate leakage ---------------------------------------------------------------

def rentals_with_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced rentals with the rate card in force at pickup (``_card``, NULL if none).

    The card in force is the latest valid_from on or before the pickup date for
    the rental's branch and class (larger rate_card_id on ties). The as-of match
    is an equi-join on (branch, class) restricted to cards already valid, then a
    per-rental maximum. The rate-card list is a fixed-size price list, so Spark
    broadcasts it and the rental side is never shuffled for the join; the
    per-rental maximum reuses the rentals' existing partitioning by agreement.
    """
    t = Tables(spark, base_dir)
    rentals = (priced_rentals(t.agreements)
               .select("agreement_id", "pickup_branch_id", "vehicle_id", "daily_rate",
                       "rental_days", "net", F.to_date("pickup_at").alias("_day"))
               .join(t.fleet.select("vehicle_id", "class_code"), "vehicle_id", "left"))
    cards = t.rate_cards.select(F.col("branch_id").alias("_branch"),
                                F.col("class_code").alias("_class"), "valid_from",
                                "rate_card_id", F.col("daily_rate").alias("_card_rate"))
    in_force = ((rentals["pickup_branch_id"] == cards["_branch"])
                & (rentals["class_code"] == cards["_class"])
                & (cards["valid_from"] <= rentals["_day"]))
    return (rentals.join(cards, in_force, "left")
            .groupBy("agreement_id", "pickup_branch_id", "class_code", "_day", "daily_rate",
                     "rental_days", "net")
            .agg(F.max(F.when(F.col("rate_card_id").isNotNull(),
                              F.struct("valid_from", "rate_card_id", "_card_rate")))
                 .alias("_card")))


def rate_card_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced rental's charged daily rate against the rate card in force at
    pickup, with the leakage when the rental was charged less."""
    best = rentals_with_cards(spark, base_dir)
    card_rate = F.col("_card._card_rate")
    leakage = (F.when(card_rate.isNull(), F.lit(None))
               .when(F.col("daily_rate") < card_rate,
                     F.col("rental_days").cast("decimal(10,0)") * (card_rate - F.col("daily_rate")))
               .otherwise(F.lit(0)))
    return best.select("agreement_id", F.col("_card.rate_card_id").alias("rate_card_id"),
                       "daily_rate", card_rate.alias("card_rate"),
                       (F.col("daily_rate") - card_rate).cast("decimal(11,2)").alias("difference"),
                       leakage.cast(MONEY).alias("leakage"))


def rate_card_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch and class pairs whose rentals had no rate card in force at pickup:
    how many, over which pickup dates, and the revenue priced without a card."""
    uncovered = rentals_with_cards(spark, base_dir).filter(F.col("_card").isNull())
    return (uncovered.groupBy("pickup_branch_id", "class_code")
            .agg(F.count(F.lit(1)).alias("rentals"), F.min("_day").alias("first_pickup"),
                 F.max("_day").alias("last_pickup"), money_sum("net").alias("revenue")))


RATE_CARD_ASOF_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
r AS (SELECT p.agreement_id, p.pickup_branch_id, f.class_code, CAST(p.pickup_at AS DATE) AS d,
        p.daily_rate, p.rental_days FROM priced p LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id),
c AS (SELECT r.agreement_id, rc.rate_card_id, rc.daily_rate AS card_rate,
        row_number() OVER (PARTITION BY r.agreement_id ORDER BY rc.valid_from DESC, rc.rate_card_id DESC) AS rn
      FROM r JOIN rate_cards rc ON rc.branch_id = r.pickup_branch_id AND rc.class_code = r.class_code
        AND rc.valid_from <= r.d)
SELECT r.agreement_id, c.rate_card_id, r.daily_rate, c.card_rate,
  CAST(r.daily_rate - c.card_rate AS DECIMAL(11,2)) AS difference,
  CAST(CASE WHEN c.card_rate IS NULL THEN NULL WHEN r.daily_rate < c.card_rate
            THEN r.rental_days * (c.card_rate - r.daily_rate) ELSE 0 END AS DECIMAL(18,2)) AS leakage
FROM r LEFT JOIN c ON c.agreement_id = r.agreement_id AND c.rn = 1"""


RATE_CARD_GAPS_SQL = "WITH" + CURRENT_AGREEMENTS_CTE + """,
r AS (SELECT p.agreement_id, p.pickup_branch_id, f.class_code, CAST(p.pickup_at AS DATE) AS d, p.net
      FROM priced p LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id)
SELECT pickup_branch_id, class_code, count(*) AS rentals, min(d) AS first_pickup, max(d) AS last_pickup,
       CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS revenue
FROM r WHERE NOT EXISTS (SELECT 1 FROM rate_cards rc WHERE rc.branch_id = r.pickup_branch_id
                         AND rc.class_code = r.class_code AND rc.valid_from <= r.d)
GROUP BY ALL"""
