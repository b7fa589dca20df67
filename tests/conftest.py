"""Shared fixtures: one local Spark session and helpers to build small tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from rainmill.schemas import TABLES
from rainmill.session import build_session


def data_dir(name: str) -> str:
    """A folder of stored tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rainmill-tests-")
    session = build_session(
        "rainmill-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def make_tables(spark, tmp_path):
    """Write the given rows as stored tables; absent tables are written empty."""
    def build(rows_by_table: dict[str, list[tuple]]) -> str:
        base = tmp_path / "tables"
        for name, schema in TABLES.items():
            rows = rows_by_table.get(name, [])
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(base / f"{name}.parquet"))
        return str(base)
    return build
