"""Steps shared by the training-data jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def row_key() -> Column:
    """A 128-bit key of a document row, from its id and text.

    Rows that share an id but not a text stay apart; exact repeats of a row
    share the key. A null text counts as empty.
    """
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"),
                                  F.coalesce(F.col("text"), F.lit("")))))


def with_positions(df: DataFrame, order: list[str], groups: list[str] | None = None) -> DataFrame:
    """Add ``position``: the row's place from 1 in ``order`` within its group.

    Rows are range-partitioned, numbered within each partition, and shifted by
    the row counts of the partitions before it, so no group, however large,
    meets in one task. Rows equal in all of ``order`` take any of their places.
    """
    groups = groups or []
    by = [F.asc_nulls_last(c) for c in [*groups, *order]]
    stored = scratch_table(df.repartitionByRange(*by).withColumn("part_", F.spark_partition_id()),
                           "positions")
    before = Window.partitionBy(*groups).orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (stored.groupBy("part_", *groups).agg(F.count("*").alias("rows_"))
              .select(F.col("part_").alias("shift_part_"), *[F.col(g).alias(f"shift_{g}") for g in groups],
                      F.coalesce(F.sum("rows_").over(before), F.lit(0)).alias("shift_")))
    same = F.col("part_") == F.col("shift_part_")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"shift_{g}"))
    place = F.row_number().over(Window.partitionBy("part_", *groups).orderBy(*by))
    return (stored.withColumn("place_", place).join(shifts, same)
            .withColumn("position", F.col("place_") + F.col("shift_"))
            .select(*df.columns, "position"))
