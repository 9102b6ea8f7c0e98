"""Each query with reference SQL returns the same rows as the SQL run by DuckDB."""

import os
from pathlib import Path

import pytest

import farebox
from farebox.plans import governance, trip_deliveries, trip_jobs, trip_reports, zone_snapshots
from tests.sql_compare import compare

SQL_FILES = sorted(Path(farebox.__file__).parent.glob("**/*.sql"))
MODULES = [trip_reports, trip_deliveries, trip_jobs, zone_snapshots, governance]


def query_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_reference_sql(spark, data_root, sql_file, table_set):
    base = os.path.join(data_root, table_set)
    ok, msg = compare(query_function(sql_file.stem)(spark, base), sql_file.read_text(), base)
    assert ok, msg
