"""Suggest a bug's module from the words of its description."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions.text import ENGLISH_STOP_WORDS, terms, tokens
from bugscope.schema import BUG_ID, DESCRIPTION, MODULE
from bugscope.workspace import scratch_table

FOLDS = 3
FEATURES = 1 << 12  # hashed terms; a model holds one number for each of them and each module


def described_bugs(bugs: DataFrame) -> DataFrame:
    """One row per bug with a description: ``bug_id``, its text and ``filed_module``.

    A bug exported several times keeps its smallest description and module.
    """
    return (bugs.where(F.col(BUG_ID).isNotNull()).groupBy(BUG_ID)
            .agg(F.min(DESCRIPTION).alias(DESCRIPTION), F.min(MODULE).alias("filed_module"))
            .where(F.col(DESCRIPTION).isNotNull()))


def suggest_modules(described: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``suggested_module`` and its probability, ``confidence``, to ``described_bugs`` rows.

    Bugs are dealt into ``folds`` by their id. Each fold gets its suggestions
    from a naive Bayes model of the words and word pairs of the other folds'
    bugs, so no bug's own module decides its suggestion. A text without words
    gets the most common module. If the other folds have no filed module, both
    columns are null. Terms are found once and stored, as every fold's model reads them.
    """
    counted = scratch_table(HashingTF(numFeatures=FEATURES, inputCol="terms", outputCol="features").transform(
        described.withColumn("words", tokens(F.col(DESCRIPTION), ENGLISH_STOP_WORDS))
        .withColumn("terms", terms(F.col("words")))
        .withColumn("fold", F.pmod(F.xxhash64(BUG_ID), F.lit(folds))))
        .select(BUG_ID, "filed_module", "fold", "features"), "modules")
    parts = []
    for fold in range(folds):
        own = counted.where(F.col("fold") == fold)
        others = counted.where((F.col("fold") != fold) & F.col("filed_module").isNotNull())
        if others.isEmpty():
            suggestion, confidence = F.lit(None).cast("string"), F.lit(None).cast("double")
        else:
            codes = StringIndexer(inputCol="filed_module", outputCol="label").fit(others)
            own = NaiveBayes().fit(codes.transform(others)).transform(own)
            suggestion = F.get(F.array(*[F.lit(m) for m in codes.labels]), F.col("prediction").cast("int"))
            confidence = F.array_max(vector_to_array("probability"))
        parts.append(own.select(BUG_ID, "filed_module", suggestion.alias("suggested_module"),
                                confidence.alias("confidence")))
    return reduce(DataFrame.unionAll, parts)
