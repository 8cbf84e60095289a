"""Rentals of partner workbooks, against plain Python over the same cells."""

import datetime
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import partner_workbooks as partners
from fleetlens.sources.tables import Tables
from fleetlens.sources.workbooks import decode_workbook
from tests.conftest import duck_for


def _expected(base):
    con = duck_for(base)
    branches = {code.upper(): i for code, i in con.execute("SELECT branch_code, branch_id FROM rental_branches").fetchall()}
    kept, bad = {}, 0
    for number, partner, received, content in con.execute("SELECT workbook_id, partner, received_at, content FROM workbooks ORDER BY received_at, workbook_id").fetchall():
        try:
            rows = decode_workbook("", bytes(content))
        except Exception:
            bad += 1
            continue
        sheets = {}
        for _, sheet, row, cells in rows:
            sheets.setdefault(sheet, []).append((row, {k.strip().lower(): v.strip() for k, v in cells.items()}))
        customers = {c.get("customer no"): c for _, c in sheets.get("Customers", [])}
        vehicles = {c.get("plate"): c for _, c in sheets.get("Vehicles", [])}
        for _, c in sorted(sheets.get("Rentals", []), key=lambda r: r[0]):
            try:
                days = [datetime.date.fromisoformat(c[k][:10]) for k in ("pickup", "return")]
                rental, rate = int(c["rental no"]), decimal.Decimal(c["daily rate"]).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
                branch, customer, vehicle = branches[c["branch"].upper()], customers[c["customer no"]], vehicles[c["plate"]]
            except (KeyError, ValueError, decimal.InvalidOperation):
                continue
            if days[0] <= days[1]:
                kept[partner, rental] = (partner, rental, customer.get("email", "").lower() or None, c["plate"], vehicle.get("class"), branch, *days, rate)
    return kept, bad


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_imported_rentals(spark, sf_dir, tmp_path, folder):
    base, store = os.path.join(os.path.dirname(sf_dir), folder), str(tmp_path)
    rentals = partners.import_partner_workbooks(spark, base, store)
    expected, bad = _expected(base)
    assert sorted(map(tuple, rentals.collect()), key=str) == sorted(expected.values(), key=str)
    quarantine = partners.stored_table(spark, store, "quarantine")
    assert quarantine.filter("row_no is null").count() == bad
    assert quarantine.filter(F.size("reasons") == 0).count() == 0 and re.search("unknown|no_", str(quarantine.filter("row_no is not null").first().reasons))


def test_imports_in_parts_and_reruns(spark, sf_dir, tmp_path):
    base, store = os.path.join(os.path.dirname(sf_dir), "sf0.1"), str(tmp_path)
    t = Tables(spark, base)
    for part in ("workbook_id % 2 = 1", "workbook_id % 2 = 0", "true"):
        partners.import_workbooks(spark, t.workbooks.filter(part), t.rental_branches, store)
    assert len([name for name in os.listdir(store) if name.startswith("import=")]) == 2
    assert sorted(map(tuple, partners.partner_rentals(spark, store).collect()), key=str) == sorted(_expected(base)[0].values(), key=str)
