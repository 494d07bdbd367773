"""Shared fixtures: one local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="millrace-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("millrace-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="millrace-run-")


def landing_rows(spark, lines, file_path="feed/run0/part-00000", landed_at="2025-06-01 00:00:00"):
    """A landing-table DataFrame holding ``lines`` as consecutive lines of one file."""
    import datetime as dt

    from millrace.sources.landing import LANDING_SCHEMA

    stamp = dt.datetime.fromisoformat(landed_at)
    rows = [(i + 1, file_path, i + 1, line, stamp) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def landing_files(spark, files, landed_at="2025-06-01 00:00:00"):
    """Landing rows from several files: ``files`` maps file path to its lines."""
    import datetime as dt

    from millrace.sources.landing import LANDING_SCHEMA

    stamp = dt.datetime.fromisoformat(landed_at)
    rows = []
    for path, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((len(rows) + 1, path, i + 1, line, stamp))
    return spark.createDataFrame(rows, LANDING_SCHEMA)
