"""Every report that has a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from starloom.plans import reference_sql, reference_sql_names
from tests.conftest import data_dir, report
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    compare(report(name)(spark, root), reference_sql(name), root)
