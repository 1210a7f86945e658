"""Mix sources to target weights by repeating and leaving out documents evenly.

Systematic sampling: within a source, the expected copies of its documents are
summed up in order of size. One random offset is added, and a document is
taken once for each whole number its part of the sum passes. So each document
appears its expected number of times, rounded up or down, and short and long
ones are taken in proportion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents, row_key, with_positions

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 42


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Words each source should contribute, from (source, source_size) rows.

    Sources in code-point order, null last, take the weights in turn and share
    the corpus size by them. None may exceed ``most`` times its size; what
    such sources can't take is shared by weight among the others.
    """
    ordered = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("number_") - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources reach their limit in order of limit per weight. Each row is asked what a unit of
    # weight would get if the sources before it were at their limit; the first whose own limit
    # isn't exceeded by that fixes the share for itself and all after it.
    by_limit = Window.orderBy("limit_per_weight_", "number_")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    return (sizes.withColumn("number_", ordered).withColumn("weight_", weight)
            .withColumn("limit_", (F.col("source_size") * most).cast("double"))
            .withColumn("limit_per_weight_", F.col("limit_") / F.col("weight_"))
            .withColumn("left_", F.sum("source_size").over(everyone)
                        - F.coalesce(F.sum("limit_").over(earlier), F.lit(0.0)))
            .withColumn("weight_left_", F.sum("weight_").over(everyone)
                        - F.coalesce(F.sum("weight_").over(earlier), F.lit(0.0)))
            .withColumn("share_", F.col("left_") / F.col("weight_left_"))
            .withColumn("share_", F.min(F.when(F.col("share_") <= F.col("limit_per_weight_"),
                                               F.struct("limit_per_weight_", "number_", "share_")))
                        .over(everyone)["share_"])
            .select("source", "source_size",
                    F.least("limit_", F.col("share_") * F.col("weight_")).alias("target")))


def mix_sources(docs: DataFrame, order: list[str], weights: tuple = WEIGHTS, most: int = MOST_COPIES,
                seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows with ``source`` and ``size``.

    ``order`` breaks ties between documents of equal size, so that reruns
    agree. Null sources form a source of their own. A source without words has
    target 0 and no copies. Repeated rows count each. Empty tables stay empty.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "target_source_")
    placed = with_positions(docs, ["size", *order], ["source"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    def passed(position: Column) -> Column:
        return F.floor(rate * position + offset)

    return (placed.join(targets, F.col("source").eqNullSafe(F.col("target_source_")))
            .withColumn("copies", (passed(F.col("position")) - passed(F.col("position") - 1)).cast("int"))
            .drop("position", "target_source_"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its columns.

    Only keys and sizes are sorted; the texts join the result. Exact repeats of
    a row share the copies that they are due together.
    """
    others = F.to_json(F.struct(*[c for c in docs.columns if c != "text"])).cast("binary")
    key = F.unhex(F.md5(F.concat(row_key(), others)))
    sizes = docs.select(key.alias("row_key"), "source", word_count(F.col("text")).alias("size"))
    taken = (mix_sources(sizes, ["row_key"]).groupBy(F.col("row_key").alias("row_key_"))
             .agg(F.sum("copies").alias("due_"), F.count("*").alias("rows_")).filter("due_ > 0"))
    # Repeats are equal, so any order will do; without one, the joined rows needn't be sorted again.
    place = F.count("*").over(Window.partitionBy("row_key_").rowsBetween(Window.unboundedPreceding, 0))

    def dealt(rows: Column) -> Column:
        return F.floor(F.col("due_") * rows / F.col("rows_"))

    return (docs.join(taken, key == F.col("row_key_")).withColumn("place_", place)
            .withColumn("copies_", dealt(F.col("place_")) - dealt(F.col("place_") - 1)).filter("copies_ > 0")
            .withColumn("copy_", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies_")))).select(*docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and the target of its source."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
