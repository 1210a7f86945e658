"""Score the quality of documents with a factorisation machine.

Inputs are hashed words, structure statistics in steps, and the text's length.
Every input has a weight and a short vector; pairs of inputs add the product of
their vectors, so that, say, few distinct words mean something else in a long
text than in a short one. Scoring takes linear time, as the sum over all pairs
equals half the difference of the squared sum and the sum of squares.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table

WORD_BUCKETS = 1 << 11
SHAPE_BUCKETS = 1 << 9
FACTORS = 4
TRAINING_ROWS = 20_000  # labelled documents the model learns from, at most
TRAINING_TASKS = 6       # the sample is small; each of many passes over it should be short
STEPS = 12


def _share(part: Column, whole: Column) -> Column:
    """A share from 0 to 1 as a step from 0 to ``STEPS``, finer near 0."""
    return F.round(F.sqrt(F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0))) * STEPS).cast("int")


def structure(text: Column, words: Column) -> Column:
    """Statistics of a text's form, each as a token such as ``upper=3``."""
    length = F.length(text)

    def count_of(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, ""))

    lines = F.split(text, "\n")
    count = F.size(words)
    statistics = {
        "symbols": _share(count_of(r"[\p{L}\p{N}\s.,]+"), length),
        "upper": _share(count_of(r"[^\p{Lu}]+"), length),
        "digits": _share(count_of(r"[^\p{N}]+"), length),
        "spaces": _share(count, length),
        "distinct": _share(F.size(F.array_distinct(words)), count),
        "lines": _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "length": F.least(F.round(F.log2(length + 1)), F.lit(20)).cast("int"),
    }
    return F.array(*[F.concat(F.lit(f"{name}="), value.cast("string")) for name, value in statistics.items()])


def features(docs: DataFrame) -> DataFrame:
    """Add the model's inputs as a vector ``features_``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn("words_", F.split(F.lower(text), r"\s+")).withColumn(
        "shape_", structure(text, F.col("words_")))
    rows = HashingTF(inputCol="words_", outputCol="counts_", numFeatures=WORD_BUCKETS).transform(rows)
    rows = Normalizer(inputCol="counts_", outputCol="content_").transform(rows)
    rows = HashingTF(inputCol="shape_", outputCol="form_", numFeatures=SHAPE_BUCKETS).transform(rows)
    rows = VectorAssembler(inputCols=["content_", "form_"], outputCol="features_").transform(rows)
    return rows.select(*docs.columns, "features_")


def train_quality(labelled: DataFrame) -> Model | None:
    """Fit the machine on rows with ``text`` and ``quality`` (0/1). None if there are none."""
    rows = scratch_table(features(labelled.select("text", F.col("quality").cast("double").alias("quality")))
                         .drop("text"), "quality").coalesce(TRAINING_TASKS).persist()
    if rows.isEmpty():
        return None
    model = FMClassifier(featuresCol="features_", labelCol="quality", factorSize=FACTORS, maxIter=120,
                         stepSize=0.1, regParam=1e-4, seed=42, probabilityCol="probability_",
                         rawPredictionCol="raw_", predictionCol="prediction_").fit(rows)
    rows.unpersist()
    return model


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``: the probability that a text is good, 0 to 1.

    Null texts count as empty, repeated rows stay. Without a model, because
    nothing is labelled, every score is 0.5.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    return (model.transform(features(docs)).withColumn("score", vector_to_array("probability_")[1])
            .select(*docs.columns, "score"))


def document_quality(spark: SparkSession, data_dir: str, most: int = TRAINING_ROWS) -> DataFrame:
    """Quality of every document. A third of all ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").dropna().filter(~held_out)
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    model = train_quality(docs.join(F.broadcast(chosen), "doc_id"))  # bounded by ``most``
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
