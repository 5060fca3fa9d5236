"""The command line finds every job and runs one into a new Parquet folder."""

import os

import pytest

from martforge import cli
from martforge.sources.storage import MartExistsError
from tests.compare import data_dir


def test_jobs_are_discovered():
    names = cli.jobs()
    assert {"value_tier_summary", "sales_mart_build", "streaming_order_dedup", "order_number_gaps"} <= set(names)
    assert len(names) >= 80


def test_run_writes_output(spark, scratch, capsys):
    out = os.path.join(scratch, "cli-out")
    assert cli.main(["run", "members_per_gender", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    root = data_dir("sf0.001")
    assert cli.main(["run", "sales_mart_build", root, "--overwrite"]) == 0
    with pytest.raises(MartExistsError):
        cli.main(["run", "sales_mart_build", root])
    assert cli.main(["list"]) == 0
    assert "members_per_gender" in capsys.readouterr().out
