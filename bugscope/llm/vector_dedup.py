"""Link embeddings of one label that point almost the same way.

Every vector is turned by a random rotation and stored as the signs of its
components, with a factor that corrects for what the signs lose. Signs and
factor of one vector give an unbiased estimate of its inner product with
another, and a bound on the error. Only pairs that the bound can't rule out are
computed exactly. Pairs meet in buckets of vectors that share some signs; there
are enough tables of buckets for a pair at the limit to meet with a given
chance, and closer pairs meet more surely.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.vectors import is_sound
from bugscope.operators.components import connected_components
from bugscope.sources.catalog import read_table
from bugscope.workspace import scratch_table

MIN_COSINE = 0.93
RECALL = 0.995           # chance that a pair exactly at the limit meets in a bucket
CONFIDENCE = 3.0         # half width of the error bound, in standard errors of an unrelated pair
ROWS_PER_BUCKET = 1024   # aimed at when the number of signs per bucket is chosen
ROWS_PER_CELL = 4096     # larger buckets are compared in cells of two parts of at most about this size
STEP = 64                # rows compared with a cell at a time
PAIRS = 1 << 16          # pairs computed exactly at a time


@lru_cache(maxsize=8)
def rotation(width: int, number: int = 0) -> np.ndarray:
    """A random rotation, the same in every task."""
    square = np.random.default_rng((width, number)).normal(size=(width, width))
    turn, upper = np.linalg.qr(square)
    return turn * np.sign(np.diag(upper))


def bucket_tables(rows: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Signs per bucket, so that ``rows`` spread well, and tables, so that pairs at the limit meet."""
    signs = min(30, max(0, math.ceil(math.log2(max(rows, 1) / ROWS_PER_BUCKET))))
    same = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, 1 if same == 1 else math.ceil(math.log(1 - recall) / math.log(1 - same))


def _sign_codes(signs: int, tables: int):
    """Add to (node, label, copies, least id, vector): signs, correction factor and one bucket per table."""
    def code(vector: np.ndarray) -> tuple[bytes, float, list[int]]:
        width = len(vector)
        unit = vector / np.linalg.norm(vector)
        turns = [unit @ rotation(width, n) for n in range(max(1, math.ceil(signs * tables / width)))]
        bits = np.concatenate(turns)[:signs * tables].reshape(tables, signs) > 0
        return np.packbits(turns[0] > 0).tobytes(), float(abs(turns[0]).sum() / math.sqrt(width)), \
            (bits @ (1 << np.arange(signs))).tolist()

    def run(batches):
        for batch in batches:
            # Divided by the largest component first, as squares of very small or large ones leave the number range.
            vectors = [np.array(v, float) for v in batch.column("vector").to_pylist()]
            vectors = [v / abs(v).max() for v in vectors]
            codes, factors, buckets = zip(*map(code, vectors), strict=True) if vectors else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(codes, pa.binary()), pa.array(factors, pa.float64()), pa.array(buckets, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "signs", "factor", "buckets"])

    return run


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the groups of rows a and b; ``root`` holds each row's smallest known group member."""
    while True:
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root[:] = root[root]


def links_in_cell(vectors: np.ndarray, signs: np.ndarray, factor: np.ndarray, buckets: np.ndarray, table: int,
                  part: np.ndarray, copies: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the number of vectors linked to it here, and the first row of its group.

    Rows of the same ``part`` are compared only if all are of one part. Pairs
    that met in an earlier table are left to it.
    """
    count, width = vectors.shape
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    turned = unit @ rotation(width)
    corrected = signs / (math.sqrt(width) * factor[:, None])
    bound = CONFIDENCE * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(width - 1) if width > 1 \
        else np.full(count, np.inf)
    links, root, one_part = np.zeros(count, np.int64), np.arange(count), (part == part[0]).all()
    for at in range(0, count, STEP):
        possible = turned[at:at + STEP] @ corrected[at:].T + bound[at:] >= min_cosine
        if not one_part:
            possible &= part[at:at + STEP, None] != part[at:]
        first, second = np.nonzero(np.triu(possible, 1))
        for some in range(0, len(first), PAIRS):
            a, b = first[some:some + PAIRS] + at, second[some:some + PAIRS] + at
            new = ~(buckets[a, :table] == buckets[b, :table]).any(1)
            a, b = a[new], b[new]
            linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[linked], b[linked]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            _join(root, a, b)
    return links, root


def _compare(min_cosine: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v) for v in rows["vector"]])
        packed = np.stack([np.frombuffer(s, np.uint8) for s in rows["signs"]])
        signs = np.unpackbits(packed, axis=1, count=vectors.shape[1]) * 2.0 - 1
        ids = rows["least_id"].to_numpy()
        links, root = links_in_cell(vectors, signs, rows["factor"].to_numpy(), np.stack(rows["buckets"]),
                                    int(rows["table"].iloc[0]), rows["part"].to_numpy(), rows["copies"].to_numpy(),
                                    min_cosine)
        found = links > 0
        return pd.DataFrame({"node": rows["node"][found], "links": links[found], "a": ids[found], "b": ids[root[found]]})

    return run


def near_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vec_id``, ``embedding`` and ``label``: its links and its group.

    Two vectors are linked if their labels are equal and their cosine is at
    least ``min_cosine``, which must be above 0. Returns ``vec_id``, ``n_links``
    (other rows linked directly) and ``component_id`` (the smallest id that links
    reach). Vectors that are null, zero, or hold a null, NaN or infinity, have no
    links, nor have rows without label or id, or vectors of different lengths.
    Repeated rows are linked like different ones, and rows
    that share an id share their group. Other columns are ignored. An empty table gives no rows.
    """
    key = F.unhex(F.md5(F.concat_ws(":", F.col("label").cast("string"), F.col("embedding").cast("string"))))
    takes_part = (is_sound("embedding") & F.exists("embedding", lambda x: x != 0)
                  & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    keyed = scratch_table(rows.select("vec_id", F.when(takes_part, key).alias("node"), "label", "embedding"), "vectors")
    # Copies of a vector are one node, which counts them.
    nodes = keyed.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.count("*").alias("copies"), F.min("vec_id").alias("least_id"),
        F.first("embedding").cast("array<double>").alias("vector"))
    largest = keyed.filter("node is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, tables = bucket_tables(largest, min_cosine)
    fields = "copies long, least_id long, vector binary, signs binary, factor double, buckets array<long>"
    label = rows.schema["label"].dataType.simpleString()
    nodes = scratch_table(nodes.mapInArrow(_sign_codes(signs, tables), f"node binary, label {label}, {fields}"), "nodes")

    bucket = ["label", "width", "table", "bucket"]
    dealt = nodes.withColumn("width", F.length("vector")).select("*", F.posexplode("buckets").alias("table", "bucket"))
    parts = F.ceil(F.col("count") / ROWS_PER_CELL)
    hot = dealt.groupBy(*bucket).count().filter(F.col("count") > ROWS_PER_CELL).select(*bucket, parts.alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    cells = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    dealt = (dealt.join(hot, bucket, "left").withColumn("part", part)
             .select(*bucket, "node", "least_id", "copies", "vector", "signs", "factor", "buckets", "part",
                     F.inline(cells)))
    found = scratch_table(dealt.groupBy(*bucket, "low", "high").applyInPandas(
        _compare(min_cosine), "node binary, links long, a long, b long"), "vector-links")

    # Groups are named by their smallest id, so no step needs to gather a group.
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "least_id")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    results = (nodes.select("node", "copies", "least_id").join(groups, "least_id", "left").join(links, "node", "left")
               .select("node", F.coalesce("component", "least_id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return keyed.select("vec_id", "node").join(results, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; of each group, the one of smallest id is kept."""
    found = near_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
