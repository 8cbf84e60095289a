"""Revenue jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from fleetlens.plans import revenue
from tests.conftest import assert_same_rows

CASES = [
    (revenue.price_agreements, revenue.PRICE_AGREEMENTS_SQL),
    (revenue.rental_facts, revenue.RENTAL_FACTS_SQL),
    (revenue.filter_rentals, revenue.FILTER_RENTALS_SQL),
    (revenue.revenue_by, revenue.REVENUE_BY_SQL),
    (revenue.kpi_summary, revenue.KPI_SUMMARY_SQL),
    (revenue.revenue_rollup, revenue.REVENUE_ROLLUP_SQL),
    (revenue.revenue_matrix, revenue.REVENUE_MATRIX_SQL),
    (revenue.duration_bands, revenue.DURATION_BANDS_SQL),
    (revenue.revenue_trend, revenue.REVENUE_TREND_SQL),
    (revenue.rank_branches, revenue.RANK_BRANCHES_SQL),
    (revenue.top_renters, revenue.TOP_RENTERS_SQL),
    (revenue.revenue_cube, revenue.REVENUE_CUBE_SQL),
    (revenue.branch_revenue_share, revenue.BRANCH_REVENUE_SHARE_SQL),
    (revenue.revenue_yoy, revenue.REVENUE_YOY_SQL),
    (revenue.tax_summary, revenue.TAX_SUMMARY_SQL),
    (revenue.renter_lifetime_value, revenue.RENTER_LIFETIME_VALUE_SQL),
    (revenue.renter_cohorts, revenue.RENTER_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
