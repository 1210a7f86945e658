"""Find near-duplicate documents by SimHash fingerprints.

Documents with fingerprints a few bits apart are linked. Close fingerprints
agree in most of a few bit blocks, which brings them into a common bucket. In
a bucket, distances to many reference fingerprints (pivots), computed once per
fingerprint, rule out most pairs: by the triangle inequality a pair is at
least as far apart as its distances to any pivot differ. The rest is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents, row_key
from bugscope.operators.components import connected_components
from bugscope.workspace import scratch_table

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 24, dtype=np.uint64)
ROWS_PER_TASK = 100_000
ROWS_PER_BUCKET = 64


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: a bit is set if more than half of the shingle hashes set it."""
    import xxhash

    words = text.encode().lower().split()  # of bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0] + [len(w) + 1 for w in words]).tolist()
    count = max(1, len(words) - shingle_words + 1)
    ends = [e - 1 for e in starts[-count:]]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                           zip(starts[at:min(count, at + (1 << 16))], ends[at:at + (1 << 16)], strict=True)],
                          "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a long) to rows with a ``text``."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", fingerprint("text"))


def close_links(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of equal key that chains of close pairs join.

    Pairs already joined are neither compared nor linked again, so a group of
    near copies takes few comparisons and gives one link less than it has rows.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((prints, table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    n = len(key)
    root = np.arange(n)
    # Partners lie behind a row, up to the last of its key whose first pivot distance is near enough.
    rank = np.cumsum(np.r_[0, key[1:] != key[:-1]]) * 128 + table[:, 0]
    stop = np.searchsorted(rank, np.minimum(rank + max_bits, rank // 128 * 128 + 127), side="right")
    active, shift, links = np.arange(n), 0, []
    while len(active):
        shift += 1
        active = active[active + shift < stop[active]]
        left = active[root[active] != root[active + shift]]
        right = left + shift
        left = left[np.abs(table[left] - table[right]).max(1, initial=0) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_bits]
        if not len(left):
            continue
        for a, b in zip(left.tolist(), (left + shift).tolist(), strict=True):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        # A row is done once it is joined with all its possible partners.
        changes = np.flatnonzero(root[1:] != root[:-1]) + 1
        next_other = np.r_[changes, n][np.searchsorted(changes, active, side="right")]
        active = active[next_other < stop[active]]
    joined = np.flatnonzero(root != np.arange(n))
    return prints[joined], prints[root[joined]]


def _blocks(count: int, max_bits: int) -> list[int]:
    """Bit masks of which a close pair agrees in at least one, few rows to a value."""
    for blocks in range(max_bits + 1, 17):
        kept = blocks - max_bits
        if count <= ROWS_PER_BUCKET * 2 ** (64 * kept // blocks) or blocks == 16:
            edges = [64 * i // blocks for i in range(blocks + 1)]
            masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
            return [sum(some) for some in combinations(masks, kept)]
    raise AssertionError


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``row_key``.

    ``component_id`` is the smallest ``doc_id`` that chains of fingerprints at
    most ``max_bits`` apart reach. Texts without words (null, empty) have
    fingerprint 0 and are linked like others. Repeated rows and texts share
    their component. Null ids are ignored when the smallest is chosen. An empty
    table gives no rows.
    """
    prints = scratch_table(with_fingerprints(docs.select("doc_id", "text", row_key().alias("row_key")),
                                             shingle_words).drop("text"), "fingerprints")
    distinct = scratch_table(prints.select("fingerprint").distinct(), "fingerprints")
    count = distinct.count()
    masks = [m - (1 << 64) if m >> 63 else m for m in _blocks(count, max_bits)]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"))
    keyed = keyed.select("fingerprint", F.xxhash64("mask", "bits").alias("key"))
    tasks = max(1, count * len(masks) // ROWS_PER_TASK)

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = close_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = keyed.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInPandas(link, "a long, b long")
    found = connected_components(links)
    component = F.coalesce("component", "fingerprint")
    grouped = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
               .join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", component.alias("component"), "doc_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "row_key")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies of others: of each group, the one with the smallest id stays."""
    found = near_duplicates(docs, shingle_words, max_bits)
    kept = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key"))["row_key"].alias("kept_key_"))
    matched = (docs.withColumn("row_key_", row_key())
               .join(kept.select("kept_key_").distinct(), F.col("row_key_") == F.col("kept_key_"), "left_semi"))
    return matched.dropDuplicates(["row_key_"]).drop("row_key_")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
