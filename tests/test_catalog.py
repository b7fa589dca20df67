"""Jobs are reachable by name, and the command line runs one end to end."""

from __future__ import annotations

from conftest import data_dir
from rainmill.__main__ import main


def test_command_line_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "usage")
    main(["run", "usage_totals", "--base", data_dir("sf0.001"), "--out", out,
          "--param", "as_of=2026-10-31 00:00:00", "--param", "days=30"])
    assert spark.read.parquet(out).columns == ["device_id", "lat", "lon", "sp_on_duration"]
