"""Shuffle a corpus reproducibly into equal shards, without sorting by a random key.

Rows are numbered in a fixed order. A Feistel permutation of the numbers, a
keyed one-to-one mapping, gives each row its place in the shuffled corpus, so
its shard and slot can be computed, and found again, from its number alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents, with_positions

SHARDS = 16
SEED = 42
FEISTEL_ROUNDS = 6
WALK_STEPS = 64


def permuted(number: Column, count: int, seed: int = SEED) -> Column:
    """The place from 0 to ``count`` - 1 that ``number`` takes in the shuffle.

    Both Feistel halves are about the root of ``count``, so few results lie
    outside the range; those walk on through the permutation until one lies
    inside. Below 4,096 rows a walk can't take 64 steps; above, fewer than one
    in 64 results lies outside, so a longer walk has a chance below 2 ** -384.
    """
    left_size = max(1, math.isqrt(max(count - 1, 0)) + 1)
    right_size = max(1, -(-count // left_size))

    def feistel(x: Column) -> Column:
        state = F.struct((x % left_size).alias("a"), F.floor(x / left_size).alias("b"))

        def turn(s: Column, i: Column) -> Column:
            odd = (i % 2) == 1
            mixed_a = F.pmod(s["a"] + F.pmod(F.xxhash64(s["b"], i, F.lit(seed)), F.lit(left_size)),
                             F.lit(left_size))
            mixed_b = F.pmod(s["b"] + F.pmod(F.xxhash64(s["a"], i, F.lit(seed)), F.lit(right_size)),
                             F.lit(right_size))
            return F.struct(F.when(odd, mixed_a).otherwise(s["a"]).alias("a"),
                            F.when(odd, s["b"]).otherwise(mixed_b).alias("b"))

        return F.reduce(F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), state, turn,
                        lambda s: s["b"] * left_size + s["a"])

    return F.reduce(F.sequence(F.lit(1), F.lit(WALK_STEPS)), feistel(number),
                    lambda x, _: F.when(x < count, x).otherwise(feistel(x)))


def shard_rows(df: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` and ``slot``: shuffled places dealt out in turn.

    Shard sizes differ by one row at most and slots run from 0 without gaps.
    ``order`` fixes the row numbers; rows equal in it are interchangeable.
    Nulls sort last. An empty table stays empty.
    """
    numbered = with_positions(df, order)
    place = permuted(F.col("position") - 1, df.count(), seed)
    return (numbered.withColumn("place_", place)
            .withColumn("shard", (F.col("place_") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("place_") / shards).cast("long"))
            .drop("position", "place_"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum. Shards hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
