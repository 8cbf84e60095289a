"""Reservation, renter, payment and damage jobs against reference SQL or brute force."""

import re

import pytest

from fleetlens.functions.text import fold_text
from fleetlens.plans import damage, payments
from tests.conftest import assert_same_rows, duck_for


def test_damage_text_search_matches_brute_force(spark, odd_dir):
    rows = duck_for(odd_dir).execute("SELECT DISTINCT report_id, description FROM damage_reports").fetchall()
    expected = set()
    for rid, text in rows:
        folded = fold_text(text) or ""
        for term in damage.SEARCH_TERMS:
            for m in re.finditer(re.escape(term), folded):
                before = folded[m.start() - 1] if m.start() > 0 else ""
                after = folded[m.end()] if m.end() < len(folded) else ""
                if not before.isalpha() and not after.isalpha():
                    expected.add((rid, term))
                    break
    got = {(r.report_id, r.term) for r in damage.damage_text_search(spark, odd_dir).collect()}
    assert got == expected
    assert expected


def test_fold_text_strips_accents_and_sharp_s():
    assert fold_text("Éclat Straße RAYÛRE") == "eclat strasse rayure"


def test_damage_text_search_matches_reference_sql(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(damage.damage_text_search(spark, folder), damage.DAMAGE_TEXT_SEARCH_SQL,
                         folder)
