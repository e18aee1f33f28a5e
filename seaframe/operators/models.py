"""Models fitted on the whole record: temperature by place, depth and season, oxygen, and water masses."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaframe.functions.seawater import oxygen_solubility
from seaframe.session import materialize

#: Scales in metres over which temperature falls with depth: mixed layer, thermocline and deep water.
DEPTH_SCALES = (100.0, 400.0, 1500.0)
DEGREE = 4
_SHAPES = ["_latitude", *(f"_depth_{int(s)}" for s in DEPTH_SCALES), "_cos", "_sin"]


def _with_shapes(located: DataFrame) -> DataFrame:
    """Latitude, depth and season as numbers between -1 and 1, whose products describe a temperature field."""
    season = F.dayofyear("measurement_date") * F.lit(2 * math.pi / 365.25)
    depth = F.greatest("depth_meters", F.lit(0.0))
    shapes = [F.sin(F.radians("latitude")), *[F.exp(-depth / s) for s in DEPTH_SCALES], F.cos(season), F.sin(season)]
    return located.select("*", *[shape.alias(name) for shape, name in zip(shapes, _SHAPES)])


def _products(batch: pa.RecordBatch) -> np.ndarray:
    """All products of up to ``DEGREE`` shapes, one row each, after a first row of ones."""
    one = np.ones(batch.num_rows)
    shapes = [batch.column(name).to_numpy(zero_copy_only=False) for name in _SHAPES]
    rows, last = [one], {(): one}
    for _ in range(DEGREE):
        last = {(*names, i): product * shapes[i] for names, product in last.items()
                for i in range(names[-1] if names else 0, len(shapes))}
        rows += last.values()
    return np.array(rows)


def _sums(known: DataFrame) -> tuple[np.ndarray, float, float] | None:
    """Sums of all products of two of a row's terms and label, and the least and greatest label; none without rows."""
    def pack(total: np.ndarray, low: float, high: float) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([low]), pa.array([high])],
                                          ["total", "low", "high"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, low, high = 0.0, math.inf, -math.inf
        for batch in batches:
            if batch.num_rows:
                label = batch.column("label").to_numpy()
                terms = np.vstack([_products(batch), label])
                total, low, high = total + terms @ terms.T, min(low, label.min()), max(high, label.max())
        if low <= high:
            yield pack(total, low, high)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, low, high = 0.0, math.inf, -math.inf
        for batch in batches:
            for part, least, most in zip(*(column.to_pylist() for column in batch.columns)):
                total, low, high = total + np.frombuffer(part), min(low, least), max(high, most)
        if low <= high:
            yield pack(total, low, high)

    kind = "total binary, low double, high double"
    # Each task's sums are added up in a few tasks, so that the driver gets few of them.
    parts = known.mapInArrow(sum_up, kind).repartition(8).mapInArrow(add, kind).collect()
    if not parts:
        return None
    total = sum(np.frombuffer(r["total"]) for r in parts)
    size = math.isqrt(len(total))
    return total.reshape(size, size), min(r["low"] for r in parts), max(r["high"] for r in parts)


def _ridge(total: np.ndarray, penalty: float = 1e-6) -> np.ndarray:
    """The weight of each term, the constant first, by ridge regression on standardised terms."""
    mean = total[0] / total[0, 0]
    spread = total / total[0, 0] - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    weights, used = np.zeros(len(total) - 1), np.flatnonzero(scale[:-1] > 1e-7)
    if scale[-1] > 1e-7 and len(used):
        alike = spread[np.ix_(used, used)] / np.outer(scale[used], scale[used])
        weights[used] = np.linalg.solve(alike + penalty / scale[-1] * np.eye(len(used)),
                                        spread[used, -1] / scale[used]) / scale[used]
    weights[0] = mean[-1] - weights[1:] @ mean[1:-1]
    return weights


def predict_values(located: DataFrame, first_day: str) -> DataFrame:
    """``id``, ``value`` and ``predicted`` for readings from ``first_day`` on, learnt from those before it only.

    A ridge regression on products of latitude, depth and season. The training rows are summed up in one pass, so
    the model's size doesn't depend on theirs. Predictions stay within the range of the values learnt from.
    """
    start = F.lit(first_day).cast("timestamp_ntz")
    known, later = (_with_shapes(located.where(side)) for side in (
        F.col("measurement_date") < start, F.col("measurement_date") >= start))
    found = _sums(known.select(*_SHAPES, F.col("value").cast("double").alias("label")).where("abs(label) < double('inf')"))
    if found is None:
        return later.select("id", "value", F.lit(None).cast("double").alias("predicted")).limit(0)
    total, low, high = found
    weights = _ridge(total)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted = np.clip(weights @ _products(batch), low, high)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("value"), pa.array(predicted)],
                                             ["id", "value", "predicted"])

    kinds = ", ".join(f"{name} {located.schema[name].dataType.simpleString()}" for name in ("id", "value"))
    return later.select("id", "value", *_SHAPES).mapInArrow(predict, f"{kinds}, predicted double")


def _within(column: str, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), F.col(column)))


def estimate_oxygen(levels: DataFrame, folds: int = 5) -> DataFrame:
    """``levels`` with ``estimated_mg_per_l``, learnt from the oxygen that other floats measured.

    ``levels`` (float_id, measurement_date, depth_meters, latitude, temperature_celsius, salinity_psu,
    measured_mg_per_l or null) are dealt into ``folds`` by float, and each fold's model is fitted on the others: a ridge
    regression on products of depth, latitude, temperature, salinity and the oxygen that such water holds in balance
    with air. That balance itself is the estimate where no other fold has a measurement. Estimates stay within the
    range of the values learnt from. Without any measurement there are no rows.
    """
    warmth, salt = _within("temperature_celsius", -3.0, 45.0), _within("salinity_psu", 0.0, 45.0)
    shapes = {"_balance": oxygen_solubility(salt, warmth) / 10, "_warmth": warmth / 30, "_salt": (salt - 35) / 5,
              "_latitude": F.sin(F.radians("latitude")),
              **{f"_depth_{int(s)}": F.exp(-_within("depth_meters", 0.0, 12_000.0) / s) for s in DEPTH_SCALES}}
    dealt = materialize(levels.select("*", *[shape.alias(name) for name, shape in shapes.items()],
                                      F.pmod(F.xxhash64("float_id"), F.lit(folds)).alias("_fold")))
    measured = dealt.where(F.col("measured_mg_per_l").between(0, 100)).withColumn("label", F.col("measured_mg_per_l"))
    ranges = {r["_fold"]: (r["low"], r["high"]) for r in measured.groupBy("_fold").agg(
        F.min("label").alias("low"), F.max("label").alias("high")).collect()}
    parts = []
    for fold in range(folds):
        own, others = dealt.where(F.col("_fold") == fold), [ranges[f] for f in ranges if f != fold]
        if others:
            model = Pipeline(stages=[
                VectorAssembler(inputCols=list(shapes), outputCol="_shapes"),
                PolynomialExpansion(degree=3, inputCol="_shapes", outputCol="features"),
                LinearRegression(solver="normal", regParam=1e-4, predictionCol="_predicted"),
            ]).fit(measured.where(F.col("_fold") != fold))
            own = model.transform(own).withColumn(
                "_predicted", _within("_predicted", min(low for low, _ in others), max(high for _, high in others)))
        else:
            own = own.withColumn("_predicted", F.col("_balance") * 10)
        parts.append(own.select(*levels.columns, F.col("_predicted").alias("estimated_mg_per_l")))
    estimated = reduce(DataFrame.union, parts)
    return estimated if not measured.isEmpty() else estimated.limit(0)


def group_water_masses(pairs: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """``pairs`` with ``cluster``, 1 to ``k`` by rising mean temperature: k-means on standardised values.

    Equal pairs share a cluster. Fewer different pairs than ``k`` make fewer clusters.
    """
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs.withColumn("cluster", F.lit(None).cast("bigint"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["temperature_celsius", "salinity_psu"], outputCol="_values"),
        StandardScaler(withMean=True, withStd=True, inputCol="_values", outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, predictionCol="_group"),
    ]).fit(pairs)
    grouped = model.transform(pairs)
    means = grouped.groupBy("_group").agg(F.avg("temperature_celsius").alias("t")).collect()
    numbers = F.array(*[F.lit(r["_group"]) for r in sorted(means, key=lambda r: (r["t"], r["_group"]))])
    return grouped.select(*pairs.columns, F.array_position(numbers, F.col("_group")).alias("cluster"))
