"""Classification metrics from a table of (actual, predicted, rows) counts.

Every metric is computed from the pair counts, which have at most
``labels²`` rows however many predictions were made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.scalar import round_half_even


def pair_counts(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """(actual, predicted, rows) from one row per prediction."""
    return df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def labels_of(pairs: DataFrame) -> DataFrame:
    """Labels present as actual or predicted."""
    return pairs.select(F.col("actual").alias("label")) \
        .union(pairs.select(F.col("predicted").alias("label"))).distinct()


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Rows for every (actual, predicted) pair of labels, zero counts included."""
    labels = labels_of(pairs)
    grid = labels.select(F.col("label").alias("actual")).crossJoin(
        labels.select(F.col("label").alias("predicted")))
    return grid.join(pairs, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def accuracy(pairs: DataFrame) -> DataFrame:
    """One row: rows, correct, accuracy (null for no rows)."""
    return pairs.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows"))),
                   F.lit(0)).cast("bigint").alias("correct")) \
        .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                             F.col("rows").cast("double")))


def classification_report(pairs: DataFrame, digits: int = 3) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and
    weighted averages; an undefined ratio is 0; values rounded half to even."""
    labels = labels_of(pairs)
    per = labels.join(pairs, labels["label"] == pairs["actual"], "left") \
        .groupBy("label").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("support"))
    pred = labels.join(pairs, labels["label"] == pairs["predicted"], "left") \
        .groupBy("label").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("predicted_n"))
    tp = pairs.where(F.col("actual") == F.col("predicted")) \
        .select(F.col("actual").alias("label"), F.col("rows").alias("tp"))
    stats = per.join(pred, "label").join(tp, "label", "left").fillna(0, ["tp"])
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n").cast("double")),
                   F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")),
                   F.lit(0.0))
    scored = stats.select("label", p.alias("precision"), r.alias("recall"), "support", "tp")
    f1 = F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    scored = scored.withColumn("f1", f1)
    everything = Window.partitionBy()
    total = F.sum("support").over(everything)
    with_totals = scored.select("*", total.alias("__n"), F.sum("tp").over(everything).alias("__tp"),
                                F.count(F.lit(1)).over(everything).alias("__k"))
    summary = with_totals.agg(
        F.first("__n").alias("n"), F.first("__tp").alias("tp"), F.first("__k").alias("k"),
        F.sum("precision").alias("sp"), F.sum("recall").alias("sr"), F.sum("f1").alias("sf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.try_divide(F.col("tp").cast("double"), F.col("n").cast("double"))
    null = F.lit(None).cast("double")
    extra = summary.where(F.col("n") > 0).select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"),
                 null.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), (F.col("sp") / F.col("k")).alias("precision"),
                 (F.col("sr") / F.col("k")).alias("recall"), (F.col("sf") / F.col("k")).alias("f1"),
                 F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (F.col("wp") / F.col("n")).alias("precision"),
                 (F.col("wr") / F.col("n")).alias("recall"), (F.col("wf") / F.col("n")).alias("f1"),
                 F.col("n").alias("support")))))
    rows = scored.select("label", "precision", "recall", "f1", "support").unionByName(extra)
    return rows.select("label", *[round_half_even(F.col(c), digits).alias(c)
                                  for c in ("precision", "recall", "f1")],
                       F.col("support").cast("bigint").alias("support"))
