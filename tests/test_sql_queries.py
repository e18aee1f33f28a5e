"""Each job equals the SQL statement of its result, run by DuckDB over the same Parquet tables."""

import pytest

from seaframe.plans import explore, maintenance
from tests.sql_check import assert_same, data_dir, duck, rows_of_duck, rows_of_spark


def test_dedupe_snapshots_match_sql(spark):
    from seaframe.plans import maintenance

    folder = data_dir("sf0.01")
    con = duck(folder)
    for job, sql in ((maintenance.dedupe_float_fixes, explore.DEDUPE_FLOAT_FIXES_SQL),
                     (maintenance.dedupe_readings, explore.DEDUPE_READINGS_SQL)):
        df = job(spark, folder)
        assert_same(rows_of_spark(df), rows_of_duck(con, sql), tol=1e-9, columns=df.columns)
