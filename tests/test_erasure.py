"""Erasure of people who stopped renting, on whole tables and their written copies."""

import os
from collections import Counter

import pytest

from fleetlens.plans import erasure
from fleetlens.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_only_personal_data_of_inactive_people_goes(spark, sf_dir, tmp_path, folder):
    base, out = os.path.join(os.path.dirname(sf_dir), folder), str(tmp_path / "copies")
    report = erasure.erase_inactive_renters(spark, base, out_dir=out)
    assert_same_rows(report, erasure.ERASE_INACTIVE_RENTERS_SQL, base)
    gone = {r.renter_id for r in report.collect()}
    assert gone or folder == "odd"
    given, kept = ({t: spark.read.parquet(f"{d}/{t}.parquet") for t in ("renters", "payments", "sheet_rows")} for d in (base, out))
    emails = {r.email.strip(" ").lower() for r in given["renters"].collect() if r.renter_id in gone and r.email} - {""}
    personal = {"renters": erasure.PERSONAL_COLUMNS, "payments": ("card_last4",), "sheet_rows": ("renter_email",)}
    for name, columns in personal.items():
        expected = Counter()
        for row in given[name].collect():
            values = row.asDict()
            if (values["renter_email"] or "").strip(" ").lower() in emails if name == "sheet_rows" else values["renter_id"] in gone:
                values |= dict.fromkeys(columns)
            expected[str(tuple(values.values()))] += 1
        assert Counter(str(tuple(row)) for row in kept[name].collect()) == expected
        assert kept[name].dtypes == given[name].dtypes


def test_one_recent_record_keeps_the_whole_person(spark, tmp_path):
    # People, addresses and bookings made up for this test.
    base = str(tmp_path)
    renters = [(1, " Ann@host.org", "2019-01-01"), (2, "ann@HOST.org ", "2020-01-01"), (3, "bo@host.org", "2019-01-01"),
               (4, "bo@host.org", "2024-01-01"), (5, " ", "2019-01-01"), (6, "cy@host.org", "2019-01-01")]
    tables = {
        "renters": [{"renter_id": i, "email": e, "signed_up_at": s} for i, e, s in renters],
        "reservations": [{"renter_id": 1, "pickup_due_at": "2022-12-31"}, {"renter_id": 6, "pickup_due_at": "2023-01-01"}],
        "agreements": [], "payments": [{"payment_id": 1, "renter_id": 1, "card_last4": "0000"}, {"payment_id": 2, "renter_id": None, "card_last4": "1111"}],
        "sheet_rows": [{"row_no": n, "renter_email": e} for n, e in enumerate(["ANN@host.org", "ann@host.org ", "bo@host.org", " ", None])]}
    for name, rows in tables.items():
        schema = spark.createDataFrame([], SCHEMAS[name]).schema
        frame = spark.createDataFrame([tuple(None if r.get(f.name) is None else str(r[f.name]) for f in schema) for r in rows],
                                      ", ".join(f"{f.name} string" for f in schema))
        frame.select(*(frame[f.name].cast(f.dataType) if "array" not in f.dataType.simpleString() else erasure.F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schema)).write.parquet(f"{base}/{name}.parquet")
    report = erasure.erase_inactive_renters(spark, base, out_dir=f"{base}/copies")
    assert sorted(map(tuple, report.collect())) == [(1, 1, 1, 2), (2, 1, 0, 2), (5, 5, 0, 0)]
    copies = spark.read.parquet(f"{base}/copies/sheet_rows.parquet").orderBy("row_no").collect()
    assert [r.renter_email for r in copies] == [None, None, "bo@host.org", " ", None]
