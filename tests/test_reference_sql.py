"""Every query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from factorlens import jobs
from factorlens.plans import sql as reference_sql
from tests.compare import diff_rows, duckdb_over

NAMES = reference_sql.available()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables next to the scale folders")
    got = getattr(jobs, name)(spark, folder).collect()
    want = duckdb_over(folder).execute(reference_sql.load(name)).fetchall()
    assert diff_rows(got, want) == []
