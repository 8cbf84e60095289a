"""Overbooking limits, against adding one booking at a time."""

import datetime
import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from fleetlens.plans import overbooking
from tests.conftest import duck_for


def _more_than(capacity, chances):
    """Chance that more than `capacity` turn up, one booking after another."""
    counts = [1.0]
    for p in chances:
        counts = [a * (1 - p) + b * p for a, b in zip([*counts, 0.0], [0.0, *counts])]
    return sum(counts[capacity + 1:])


def test_distribution_equals_all_outcomes():
    for capacity in range(4):
        for groups in ((), ((0.5, 2),), ((0.25, 1), (0.9, 3)), ((1.0, 2), (0.0, 1), (0.5, 1))):
            chances = [p for p, n in groups for _ in range(n)]
            for chance in (0.3, 0.9, 1.0):
                best = 0
                for more in range(1, 12):
                    every = [*chances, *[chance] * more]
                    risk = 0.0
                    for outcome in product((0, 1), repeat=len(every)):
                        weight = 1.0
                        for came, p in zip(outcome, every):
                            weight *= p if came else 1 - p
                        risk += weight * (sum(outcome) > capacity)
                    if risk <= 0.2 + 1e-12:
                        best = more
                if best < 11:
                    assert overbooking.further_bookings(capacity, groups, chance, 0.2) == best


def test_many_vehicles_do_not_widen_the_distribution_of_few_bookings(monkeypatch):
    sizes, convolve = [], np.convolve
    monkeypatch.setattr(np, "convolve", lambda a, b: sizes.append(max(len(a), len(b))) or convolve(a, b))
    more = overbooking.further_bookings(300, ((0.5, 2), (0.9, 3)), 0.83, 0.05)
    assert max(sizes) <= 6
    chances = [0.5] * 2 + [0.9] * 3
    assert _more_than(300, [*chances, *[0.83] * more]) <= 0.05 < _more_than(300, [*chances, *[0.83] * (more + 1)])


def test_full_and_overfull_branches_accept_none():
    assert overbooking.further_bookings(0, (), 0.9, 0.05) == 0
    assert overbooking.further_bookings(3, ((0.9, 12),), 0.9, 0.05) == 0
    assert overbooking.further_bookings(2, ((0.0, 4), (1.0, 2)), 0.9, 0.05) == 0
    assert overbooking.further_bookings(2, ((0.0, 4),), 1.0, 0.05) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_limits_equal_a_plain_loop(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    con = duck_for(base)
    past = defaultdict(lambda: [0, 0])
    for channel, prepaid, status in con.execute("SELECT channel, prepaid, status FROM reservations WHERE status IN ('COMPLETED', 'NO_SHOW')").fetchall():
        for key in ((channel, prepaid), None):
            past[key][0] += status == "COMPLETED"
            past[key][1] += 1
    q = past[None][0] / past[None][1]
    capacity = {(b, c): n for b, c, n in con.execute("SELECT home_branch_id, class_code, count(*) FROM fleet WHERE out_of_fleet_on IS NULL GROUP BY ALL").fetchall()}
    pairs, booked = set(capacity), defaultdict(list)
    for branch, kind, channel, prepaid, start, end in con.execute("""SELECT pickup_branch_id, class_code, channel, prepaid, CAST(pickup_due_at AS DATE),
            CAST(return_due_at AS DATE) FROM reservations WHERE status = 'CONFIRMED'""").fetchall():
        pairs.add((branch, kind))
        came, total = past.get((channel, prepaid), (0, 0))
        for i in range(max(0, (end - start).days) + 1):
            booked[branch, kind, start + datetime.timedelta(i)].append(came / total if total else q)
    found = overbooking.overbooking_limits(spark, base).collect()
    assert len(found) == len(pairs) * 120 and {(r.branch_id, r.class_code) for r in found} == pairs
    for r in found:
        chances = booked[r.branch_id, r.class_code, r.day]
        free = capacity.get((r.branch_id, r.class_code), 0)
        assert (r.bookings, r.capacity) == (len(chances), free) and r.expected == pytest.approx(sum(chances))
        if chances:
            assert r.further == 0 or _more_than(free, [*chances, *[q] * r.further]) <= 0.05 + 1e-9
            assert _more_than(free, [*chances, *[q] * (r.further + 1)]) > 0.05 - 1e-9
