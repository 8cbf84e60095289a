"""Charges after a rental, compared with SQL over the same tables."""
from fleetlens.plans import damage, elasticity
from tests.conftest import assert_same_rows


def test_damage_claims_match_reference_sql(spark, odd_dir, sf_dir):
    for base in (odd_dir, sf_dir):
        assert_same_rows(damage.damage_claims(spark, base), damage.DAMAGE_CLAIMS_SQL, base)


def test_price_elasticity_matches_reference_sql(spark, odd_dir, sf_dir):
    for base in (odd_dir, sf_dir):
        assert_same_rows(elasticity.class_price_elasticity(spark, base), elasticity.CLASS_PRICE_ELASTICITY_SQL, base)
