"""Every query with reference SQL returns the same rows as DuckDB at sf0.01 (and sf0.001)."""

import pytest

from featherlens import jobs
from featherlens.oracles import oracle_queries
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark

ORACLES = oracle_queries()

JOB_NAMES = {"local_path": "local_path_job", "crop_regions": "crop_regions_job"}


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, sf001, name, scale):
    import os

    base = os.path.join(os.path.dirname(sf001), scale)
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, base)
    con = duckdb_over(base)
    assert_same_rows(rows_of_spark(df, df.columns), rows_of_duckdb(con, ORACLES[name], df.columns))
