"""Reproducible shuffle of a corpus into training shards.

Every row gets a global row number in key order. A Feistel network, a keyed bijection built from
rounds of hashing, permutes the numbers; cycle walking keeps it within the table's size. The shard
and the slot follow from the permuted number by division, so anyone who knows the seed, the row
number and the row count can compute where a row went, without a lookup table and without sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seaframe.llm.tasks import staged

ROUNDS = 4
_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in a partition in these bits


def number_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with ``row_number`` from 0 in the order of ``keys``, without a gap.

    Equal rows are ordered at random, which lets Spark spread them over several range partitions; as
    they are equal, the numbered table is the same each time. Null keys come first.
    """
    tie = "_tie"
    ordered = staged(df.withColumn(tie, F.rand(7)).orderBy(*keys, tie)
                     .withColumn("_at", F.monotonically_increasing_id()).drop(tie), "numbered")
    part = F.shiftright("_at", _POSITION_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    # One row per written partition: as many as there are tasks, not rows.
    offsets, total = {}, 0
    for row in sorted(sizes.collect()):
        offsets[row["_part"]] = total
        total += row["_n"]
    table = df.sparkSession.createDataFrame(list(offsets.items()) or [(0, 0)],
                                            "_part long, _offset long")
    place = F.col("_at").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (ordered.withColumn("_part", part).join(F.broadcast(table), "_part")
            .withColumn("row_number", F.col("_offset") + place).drop("_part", "_at", "_offset"))


def permuted(number: Column, total: int, seed: int) -> Column:
    """The Feistel permutation of ``number`` within 0 .. ``total`` - 1.

    The network permutes 0 .. 4**h - 1, the smallest such range that holds ``total`` numbers, so a
    number leaves the table with a chance below 3/4 each time it is encrypted. Cycle walking encrypts
    it again until it is back inside, which always happens, as a permutation's cycles are closed.
    """
    half = max(1, ((max(total, 2) - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def encrypt(x: Column) -> Column:
        start = F.struct(F.shiftright(x, half).alias("left"), x.bitwiseAND(F.lit(mask)).alias("right"))
        end = F.aggregate(
            F.array(*[F.lit(seed * ROUNDS + r) for r in range(ROUNDS)]), start,
            lambda s, key: F.struct(s["right"].alias("left"), s["left"].bitwiseXOR(
                F.xxhash64(s["right"], key).bitwiseAND(F.lit(mask))).alias("right")))
        return F.shiftleft(end["left"], half).bitwiseOR(end["right"])

    # A walk is at most as long as a cycle, but the chance of w steps outside falls as (3/4)**w.
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), encrypt(number),
                       lambda x, _: F.when(x >= total, encrypt(x)).otherwise(x))
    return walk


WALK = 160


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Rows are numbered in the order of ``keys``, which should tell different rows apart. Repeated rows
    each get a place of their own. An empty table gives an empty result.
    """
    numbered = number_rows(df, keys)
    total = numbered.agg(F.count("*")).first()[0]
    place = permuted(F.col("row_number"), total, seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.pmod("_place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 24 shards: its size, text checksum, shard and slot."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    narrow = documents.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"),
                              F.crc32(data).alias("text_crc32"))
    return shard_rows(narrow, ["doc_id", "text_crc32", "size"], 24, seed=20).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
