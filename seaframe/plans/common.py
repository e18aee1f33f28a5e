"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaframe.schemas import KIND_ORDER, READING_KINDS
from seaframe.sources.tables import read_table


def floats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "argo_floats")


def reading(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_table(spark, root, READING_KINDS[kind][0])


def readings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {k: reading(spark, root, k) for k in KIND_ORDER}
