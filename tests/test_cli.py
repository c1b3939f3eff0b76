"""The command line runs the layer jobs."""

from shiftwise.__main__ import main
from shiftwise.sources.tables import TableStore


def test_stage_and_quarantine_commands(spark, sf0001, scratch):
    assert main(["stage", "--raw", sf0001, "--staging", f"{scratch}/stg"]) == 0
    assert TableStore(spark, f"{scratch}/stg").current("employees")["row_count"] > 0
    assert main(["quarantine", "--raw", sf0001, "--out", f"{scratch}/q"]) == 0
    assert TableStore(spark, f"{scratch}/q").current("quarantined_raw_rows") is not None
