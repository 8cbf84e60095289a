"""The invoice ledger and car model figures, recomputed from their parts in plain Python."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from fleetlens.operators.versions import current_agreements
from fleetlens.plans import fleet, invoices, profitability, revenue
from fleetlens.sources.tables import Tables

CENT = Decimal("0.01")


def test_ledger_goes_on_from_an_earlier_export(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    earlier = str(tmp_path / "earlier")
    t.agreements.filter("updated_at < timestamp_ntz'2024-01-01'").write.parquet(f"{earlier}/agreements.parquet")
    t.fleet.write.parquet(f"{earlier}/fleet.parquet")
    t.rate_cards.write.parquet(f"{earlier}/rate_cards.parquet")
    first = invoices.invoice_ledger(spark, earlier, str(tmp_path / "grown")).collect()
    grown = invoices.invoice_ledger(spark, sf_dir, str(tmp_path / "grown")).collect()
    at_once = invoices.invoice_ledger(spark, sf_dir, str(tmp_path / "at_once")).collect()
    assert 0 < len(first) < len(grown) and set(first) <= set(grown)
    assert sorted(grown) == sorted(at_once) and any(d.kind == "CORRECTION" for d in grown)


def _hours(periods):
    total, reached = dt.timedelta(), None
    for a, b in sorted(p for p in periods if p[1] > p[0]):
        a = max(a, reached) if reached else a
        if b > a:
            total, reached = total + (b - a), b
    return total / dt.timedelta(hours=1)


def test_model_hours_and_margin(spark, odd_dir, sf_dir):
    for base in (odd_dir, sf_dir):
        t = Tables(spark, base)
        rented, visits, cost, net = defaultdict(list), defaultdict(list), defaultdict(Decimal), defaultdict(Decimal)
        vehicle = {}
        for r in current_agreements(t.agreements).collect():
            vehicle[r.agreement_id] = r.vehicle_id
            rented[r.vehicle_id].append((r.pickup_at, r.returned_at or r.due_back_at))
        for v in t.maintenance.distinct().collect():
            visits[v.vehicle_id].append((v.taken_out_at, v.completed_at or dt.datetime(2026, 1, 1)))
            cost[v.vehicle_id] += v.cost or 0
        for r in revenue.price_agreements(spark, base).collect():
            net[vehicle[r.agreement_id]] += r.net
        expected = defaultdict(lambda: [0, 0.0, 0.0, 0.0, Decimal(0), Decimal(0)])
        for f in t.fleet.collect():
            day = lambda d: dt.datetime.combine(d, dt.time())
            a = max(dt.datetime(2022, 1, 1), day(f.in_fleet_on))
            b = min(dt.datetime(2026, 1, 1), day(f.out_of_fleet_on) if f.out_of_fleet_on else dt.datetime.max)
            clip = lambda ps: [(max(a, x), min(b, y)) for x, y in ps]
            busy, on_rent = _hours(clip(rented[f.vehicle_id] + visits[f.vehicle_id])), _hours(clip(rented[f.vehicle_id]))
            for i, x in enumerate((1, on_rent, busy - on_rent, _hours([(a, b)]) - busy, net[f.vehicle_id], cost[f.vehicle_id])):
                expected[f.make, f.model][i] += x
        got = profitability.model_profitability(spark, base).collect()
        assert len(got) == len(expected)
        for r in got:
            n, *hours, earned, spent = expected[r.make, r.model]
            assert (r.vehicles, r.revenue, r.workshop_cost, r.margin) == (n, earned, spent, earned - spent)
            assert all(abs(x - y) < 1e-3 for x, y in zip((r.rented_hours, r.workshop_hours, r.idle_hours), hours))
            assert sum(hours) == 0 or abs(r.margin_per_day - float(r.margin) * 24 / sum(hours)) < 1e-6
