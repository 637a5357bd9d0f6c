"""Shared fixtures: one local Spark session and the folders of source tables.

``TEST_DATA_DIR`` names the folder that holds the scale folders (``sf0.001``, ``sf0.01``, ``sf0.1``) and
``odd``, a small copy of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from starloom.plans import audits, dimensions, duplicates, facts

REPORT_MODULES = (audits, dimensions, duplicates, facts)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def report(name: str):
    """The report function called ``name``."""
    for module in REPORT_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-tests-"))
    yield session
    session.stop()


def plan_of(df) -> str:
    """The physical plan of a frame, as planned before it runs."""
    return df._jdf.queryExecution().executedPlan().toString()
