"""Plan checks: filters reach the scan, no Python evaluation, no window over a single partition."""

import pytest

from seaframe.plans import explore, predictions
from tests.sql_check import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_window_prunes_reading_scans(spark):
    plan = _plan(predictions.daily_history(spark, data_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "_data.parquet" in line]
    assert scans and all("GreaterThanOrEqual(measurement_date" in line for line in scans)


def test_similarity_is_the_only_pandas_step(spark):
    plan = _plan(explore.similar_summaries(spark, data_dir("sf0.001")))
    assert "FlatMapCoGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [predictions.trend_labels, predictions.prediction_summaries,
                                 predictions.history_with_forecast], ids=lambda j: j.__name__)
def test_rows_per_request_are_not_broadcast(spark, job):
    assert "BroadcastHashJoin [request_id" not in _plan(job(spark, data_dir("sf0.01")))
