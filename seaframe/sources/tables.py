"""Stored tables: typed Parquet reads, an append-only store and SQL registration.

A table named ``t`` under a folder ``root`` is either the Parquet file or folder ``root/t.parquet``
(a base table, for example a published extract) or a folder ``root/t`` of batches that this library
appended, one sub folder per write job. Readers see the union of both. A batch becomes visible only
when its job commits, so an import lands whole or not at all, and nothing is ever rewritten in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.schemas import ALL_TABLES


def fs_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = fs_path(spark, path)
    return bool(fs.exists(p))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_TABLES[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root`` with its declared schema; empty when it does not exist."""
    return OceanStore(spark, root).table(name)


class OceanStore:
    """An append-only set of typed tables under one folder, optionally over a read-only base folder."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _sources(self, name: str) -> list[tuple[str, bool]]:
        found = []
        for folder in (self.base, self.root):
            if folder is None:
                continue
            flat = f"{folder}/{name}.parquet"
            if path_exists(self.spark, flat):
                found.append((flat, False))
        batches = f"{self.root}/{name}"
        if path_exists(self.spark, batches):
            found.append((batches, True))
        return found

    def table(self, name: str) -> DataFrame:
        schema = ALL_TABLES[name]
        frames = []
        for path, nested in self._sources(name):
            reader = self.spark.read.schema(schema)
            if nested:
                reader = reader.option("recursiveFileLookup", "true")
            frames.append(reader.parquet(path))
        if not frames:
            return empty_table(self.spark, name)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def max_id(self, name: str, column: str = "id") -> int:
        """Greatest stored id of a table, 0 when empty (one scalar aggregate)."""
        value = self.table(name).agg(F.max(column)).first()[0]
        return int(value or 0)

    def append(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as one new batch of table ``name`` in a single job; returns the batch folder."""
        schema = ALL_TABLES[name]
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        target = f"{self.root}/{name}/batch-{uuid.uuid4().hex}"
        df.select(*cols).write.mode("errorifexists").parquet(target)
        return target

    def register(self, names=None) -> list[str]:
        names = list(names or ALL_TABLES)
        for n in names:
            self.table(n).createOrReplaceTempView(n)
        return names
