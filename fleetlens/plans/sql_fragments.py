"""Reference SQL building blocks (DuckDB dialect) shared by the job modules.

They define the current agreement versions, priced rentals and the rental fact
table exactly as the Spark operators do, so each job's reference SQL can start
from them.
"""

# Latest version per agreement, current (non-VOID) rentals and priced rentals.
CURRENT_AGREEMENTS_CTE = """
latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY agreement_id
        ORDER BY updated_at DESC NULLS LAST, exported_at DESC NULLS LAST) AS _rn
    FROM agreements) WHERE _rn = 1),
current_agreements AS (SELECT * FROM latest WHERE status <> 'VOID'),
closed_days AS (
  SELECT *, CAST(greatest(1, (date_diff('microsecond', pickup_at, returned_at)
                              + 86399999999) // 86400000000) AS INTEGER) AS rental_days
  FROM latest WHERE status = 'CLOSED' AND returned_at IS NOT NULL),
closed_net AS (
  SELECT *, CAST(round(CAST(rental_days AS DECIMAL(10,0)) * daily_rate
                       * (1 - discount_rate), 2) AS DECIMAL(18,2)) AS net
  FROM closed_days),
priced AS (
  SELECT *, CAST(round(net * tax_rate, 2) AS DECIMAL(18,2)) AS tax,
         CAST(net + CAST(round(net * tax_rate, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS gross
  FROM closed_net)"""

RENTAL_FACTS_CTE = CURRENT_AGREEMENTS_CTE + """,
facts AS (
  SELECT p.agreement_id, p.renter_id, p.vehicle_id, f.class_code, p.pickup_branch_id,
         b.branch_code, b.country_code, b.region_name, r.channel,
         CAST(p.pickup_at AS DATE) AS pickup_date, p.rental_days, p.net, p.tax, p.gross
  FROM priced p
  LEFT JOIN fleet f ON f.vehicle_id = p.vehicle_id
  LEFT JOIN rental_branches b ON b.branch_id = p.pickup_branch_id
  LEFT JOIN reservations r ON r.reservation_id = p.reservation_id)"""
