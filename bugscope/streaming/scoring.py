"""Live status prediction: requests scored as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators.status_model import StatusModel, request_problems
from bugscope.plans.status import REQUEST_ID, trained_model
from bugscope.schema import MODEL_FEATURES
from bugscope.sources.catalog import SCORING_REQUESTS, read_table_stream, table_path
from bugscope.streaming.snapshots import FILES_PER_BATCH, completed_batches, stream_state_dir
from bugscope.workspace import COMPLETE_MARK, complete_attempts, new_attempt, touch

REQUESTED_AT = "requested_at"
PERIOD_SECONDS = 30 * 86_400
PROBABILITIES = ["p_open", "p_fixed", "p_reopened"]
RESULT = f"{REQUEST_ID} long, predicted_status string, p_open double, p_fixed double, p_reopened double, reason string"


def score_stream(requests: DataFrame, model: StatusModel, state_dir: str) -> None:
    """Score every request available now once, and set aside those that can't be scored.

    Copies of a request share its id and time. Results are stored by period
    of request, so a batch finds out which of its requests were answered before by
    looking at the results of its own periods alone. The stream holds no state that
    grows, and a request may come as late as it likes.
    """
    spark = requests.sparkSession

    def answer(batch: DataFrame, epoch: int) -> None:
        folder = f"{state_dir}/batches/{epoch:012d}"
        if complete_attempts(spark, folder):
            return
        period = F.floor(F.unix_seconds(REQUESTED_AT) / PERIOD_SECONDS)  # the same in any time zone
        new = batch.dropDuplicates([REQUEST_ID]).withColumn("period", period).persist()
        periods = [r["period"] for r in new.select("period").distinct().collect()]
        known = answered(spark, state_dir)
        if known is not None and periods:
            new_rows = new.join(known.where(F.col("period").isin(periods)).select(REQUEST_ID), REQUEST_ID, "left_anti")
        else:
            new_rows = new
        checked = new_rows.withColumn("reason", request_problems(new_rows, model.codes))
        scored = model.predict(checked.where(F.col("reason").isNull()).select(REQUEST_ID, "period", "reason", *MODEL_FEATURES))
        attempt = new_attempt(folder)
        (scored.drop(*MODEL_FEATURES)
         .unionByName(checked.where(F.col("reason").isNotNull()).select(REQUEST_ID, "period", "reason"), allowMissingColumns=True)
         .hint("rebalance", "period").write.mode("errorifexists").partitionBy("period").parquet(attempt))
        new.unpersist()
        touch(spark, f"{attempt}/{COMPLETE_MARK}")

    query = (requests.writeStream.foreachBatch(answer).option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def answered(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """All requests answered so far, with their prediction or the reason for having none."""
    tables = [spark.read.schema(f"{RESULT}, period long").parquet(path) for path in completed_batches(spark, state_dir)]
    found = None
    for table in tables:
        found = table if found is None else found.union(table)
    return found


def stream_status_scoring(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score requests as they arrive with the stored status model; return all scored so far.

    Requests that can't be scored are stored with their reason, which ``answered`` returns too.
    """
    source = table_path(data_dir, SCORING_REQUESTS)
    state_dir = state_dir or stream_state_dir(spark, "status_scoring", source)
    schema = spark.read.parquet(source).schema
    score_stream(read_table_stream(spark, data_dir, SCORING_REQUESTS, schema, files_per_batch),
                 trained_model(spark, data_dir), state_dir)
    found = answered(spark, state_dir)
    if found is None:
        found = spark.createDataFrame([], RESULT)
    return found.where(F.col("reason").isNull()).select(REQUEST_ID, "predicted_status", *PROBABILITIES)
