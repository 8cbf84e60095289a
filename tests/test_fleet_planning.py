"""Vehicles for bookings and moves between branches, against plain loops and SQL."""

import os
import random

import pytest

from fleetlens.plans import fleet_planning as planning
from tests.conftest import assert_same_rows, duck_for


def _plan_by_loop(base):
    con = duck_for(base)
    rentals = con.execute("""SELECT vehicle_id, max({'e': coalesce(returned_at, due_back_at), 'a': agreement_id, 'b': coalesce(return_branch_id, pickup_branch_id)})
        FROM (SELECT * FROM agreements QUALIFY row_number() OVER (PARTITION BY agreement_id ORDER BY updated_at DESC, exported_at DESC) = 1)
        WHERE status <> 'VOID' GROUP BY 1""").fetchall()
    last = {v: (s["b"], s["e"]) for v, s in rentals}
    vehicles = {}
    for vehicle, rank, home in con.execute("""SELECT vehicle_id, class_rank, home_branch_id FROM fleet JOIN car_classes USING (class_code) WHERE out_of_fleet_on IS NULL
            AND vehicle_id NOT IN (SELECT vehicle_id FROM maintenance WHERE completed_at IS NULL)""").fetchall():
        branch, free = last.get(vehicle, (home, None))
        vehicles.setdefault(branch, []).append([rank, vehicle, free])
    plan = {}
    for res, branch, start, end, to, rank in con.execute("""SELECT reservation_id, pickup_branch_id, pickup_due_at, return_due_at, return_branch_id, class_rank
            FROM reservations LEFT JOIN car_classes USING (class_code) WHERE status = 'CONFIRMED' ORDER BY pickup_due_at, reservation_id""").fetchall():
        fits = [v for v in vehicles.get(branch, []) if rank is not None and v[0] >= rank and (v[2] is None or v[2] <= start)]
        plan[res] = (branch, None, None)
        if fits:
            best = min(fits, key=lambda v: v[:2])
            plan[res] = (branch, best[1], best[0] - rank)
            best[2] = end
            if to not in (None, branch):
                vehicles[branch].remove(best)
    return plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_assignment_equals_a_plain_loop(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    found = {r.reservation_id: (r.pickup_branch_id, r.vehicle_id, r.upgrade) for r in planning.vehicle_assignment_plan(spark, base).collect()}
    assert found == _plan_by_loop(base)
    assert sum(v is not None for _, v, _ in found.values()) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_moves_match_sql(spark, sf_dir, folder):
    base = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(planning.fleet_rebalancing_moves(spark, base), planning.FLEET_REBALANCING_MOVES_SQL, base)


def test_matching_equals_a_plain_loop(spark):
    rng = random.Random(2)
    rows = [(group, branch, rng.randint(-5, 5)) for group in range(80) for branch in range(rng.randint(1, 9))]
    expected = set()
    for group in range(80):
        sides = [sorted(([abs(s), b] for g, b, s in rows if g == group and s * sign > 0), key=lambda x: (-x[0], x[1])) for sign in (1, -1)]
        while all(sides):
            moved = min(sides[0][0][0], sides[1][0][0])
            expected.add((group, sides[0][0][1], sides[1][0][1], moved))
            for side in sides:
                side[0][0] -= moved
                if not side[0][0]:
                    side.pop(0)
    found = planning.matched_moves(spark.createDataFrame(rows, "g int, branch_id int, spare int"), ["g"]).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
