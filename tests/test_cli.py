"""The command-line runner finds every job and writes results."""

import tempfile

from fleetlens.cli import _parse_value, main


def test_parameters_are_typed():
    assert _parse_value("5") == 5 and _parse_value("0.5") == 0.5
    assert _parse_value("EDMR,EDAR") == ("EDMR", "EDAR") and _parse_value("NORTH") == "NORTH"


def test_main_writes_parquet(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="cli-") + "/top"
    main(["top_renters", sf_dir, "--param", "k=3", "--out", out])
    assert spark.read.parquet(out).count() == 3
