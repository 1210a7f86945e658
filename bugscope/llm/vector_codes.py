"""Compress vectors to short codes by product quantisation.

Every vector is cut into equal parts, and each part is replaced by the number
of the nearest entry in the codebook of its position. Codebooks are fitted by
Lloyd's rounds over members that stay where they are: an owner task holds the
parts of one (position, entry, salt), works out its share of the entry's new
mean from them, and sends away only parts for which another entry has become
the nearest. The salt spreads entries with very many parts over several owners.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.vectors import matrix, of_width, whole_vectors
from bugscope.sources.catalog import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
VECTORS_PER_OWNER = 50_000  # more vectors give each entry more owners
STEP = 4096                 # parts compared with all entries at a time


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry (the lowest of equally near ones) and the squared distance."""
    number, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), STEP):
        apart = ((parts[at:at + STEP, None] - entries) ** 2).sum(2)
        best = apart.argmin(1)
        number[at:at + STEP], error[at:at + STEP] = best, apart[np.arange(len(best)), best]
    return number, error


def _task_of_owner(owner: int) -> int:
    return owner


def _first_owners(codebooks: np.ndarray, salts: int):
    """Cut vectors into parts and give each part to an owner of its nearest entry."""
    count, entries, width = codebooks.shape

    def run(batches):
        for batch in batches:
            parts = matrix(batch.column(1), count * width).reshape(-1, count, width)
            salt = batch.column(0).to_numpy(zero_copy_only=False)
            for position in range(count):
                number, _ = nearest_entries(parts[:, position], codebooks[position])
                owner = (position * entries + number) * salts + salt
                order = np.argsort(owner, kind="stable")
                names, starts = np.unique(owner[order], return_index=True)
                blocks = np.split(parts[order, position], starts[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([b.tobytes() for b in blocks], pa.binary())], names=["owner", "parts"])

    return run


def _moves(codebooks: np.ndarray, salts: int):
    """Compare resident parts with the new entries: (owner, (next owner, parts)), mostly the same owner."""
    _, entries, width = codebooks.shape

    def run(residents):
        by_owner = defaultdict(list)
        for owner, parts in residents:
            by_owner[owner].append(parts)
        for owner, blocks in by_owner.items():
            parts = np.frombuffer(b"".join(blocks), np.int64).reshape(-1, width)
            position, old = divmod(owner // salts, entries)
            number, _ = nearest_entries(parts, codebooks[position])
            for new in np.unique(number).tolist():
                yield owner, (owner + (new - old) * salts, parts[number == new].tobytes())

    return run


def _updated(codebooks: np.ndarray, members: RDD, salts: int) -> np.ndarray:
    """The codebooks with each entry at the floor of its members' mean; entries without members stay.

    Owners add up their own members; one row per entry reaches the driver.
    """
    _, entries, width = codebooks.shape

    def totals(residents):
        found = defaultdict(lambda: np.zeros(width + 1, object))  # of Python's integers, which don't overflow
        for owner, parts in residents:
            block = np.frombuffer(parts, np.int64).reshape(-1, width)
            found[owner // salts] += np.array([*block.sum(0).tolist(), len(block)], object)
        return found.items()

    new = codebooks.copy()
    for entry, total in members.mapPartitions(totals).reduceByKey(lambda a, b: a + b).collect():
        new[divmod(entry, entries)] = [t // total[-1] for t in total[:-1]]
    return new


def fit_codebooks(vectors: DataFrame, width: int, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part x entry x component) of ``vectors``: ``vec_id`` and ``vector`` of ``width`` integers.

    They start from the vectors of the smallest ids, of which there may be fewer
    than ``entries``, and take ``rounds`` of assignment and update over all
    vectors. ``width`` must be a multiple of ``parts``.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    start = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width // parts)
    codebooks = np.ascontiguousarray(start.transpose(1, 0, 2))
    count = vectors.count()
    if not count or not width:
        return codebooks
    salts = math.ceil(count / VECTORS_PER_OWNER)
    tasks = max(spark.sparkContext.defaultParallelism, parts * salts)
    salt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(salts))
    members = (vectors.select(salt, "vector")
               .mapInArrow(_first_owners(codebooks, salts), "owner long, parts binary").rdd
               .map(lambda r: (r.owner, bytes(r.parts))).partitionBy(tasks, _task_of_owner)
               .persist(StorageLevel.DISK_ONLY))
    held = [members]
    codebooks = _updated(codebooks, members, salts)
    for _ in range(rounds - 1):
        judged = members.mapPartitions(_moves(codebooks, salts), preservesPartitioning=True) \
            .persist(StorageLevel.DISK_ONLY)
        staying = judged.filter(lambda part: part[0] == part[1][0]).mapValues(lambda move: move[1])
        moving = judged.filter(lambda part: part[0] != part[1][0]).values().partitionBy(tasks, _task_of_owner)
        # Both sides are dealt to the same tasks, so their union leaves the staying parts in place.
        members = staying.union(moving)
        codebooks = _updated(codebooks, members, salts)
        held.append(judged)
    for stored in held:
        stored.unpersist()
    return codebooks


def with_codes(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (squared distance to the entries) to vectors."""
    count, _, width = codebooks.shape

    @F.pandas_udf("code string, error long")
    def encode(column: pd.Series) -> pd.DataFrame:
        if not width:
            return pd.DataFrame({"code": ["00" * count] * len(column), "error": 0})
        parts = np.stack(column.to_numpy()).reshape(-1, count, width)
        found = [nearest_entries(parts[:, p], codebooks[p]) for p in range(count)]
        codes = np.stack([number for number, _ in found], 1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": sum(e for _, e in found)})

    return vectors.withColumn("found_", encode("vector")).select(*vectors.columns, "found_.*")


def compress_vectors(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every sound vector, with its codebooks' checksum.

    ``rows`` hold ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors that are null, or hold a null, NaN or infinity, are left
    out. Components are taken as floor(256 * x); vectors shorter than the
    longest, or than a multiple of ``parts``, end in zeros. Repeated rows are
    coded once each. ``codebooks_sha256`` is the SHA-256 of all entries' components,
    joined by commas in order of part, entry and place. An empty table gives no rows.
    """
    vectors = whole_vectors(rows, "vec_id", "label")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = math.ceil(longest / parts) * parts
    vectors = of_width(vectors, width)
    codebooks = fit_codebooks(vectors.select("vec_id", "vector"), width, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_codes(vectors, codebooks).drop("vector").withColumn("codebooks_sha256", F.lit(digest))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error summed over all embeddings of its label."""
    coded = compress_vectors(read_table(spark, data_dir, "embeddings"))
    totals = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", "codebooks_sha256"))
