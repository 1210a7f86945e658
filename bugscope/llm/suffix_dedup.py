"""Remove text that also occurs elsewhere in the corpus, byte by byte.

Every 200-byte string that starts at two places or more is found by sorting
suffixes, without sorting all suffixes of the corpus at once:

1. Cover positions are sampled so that two equal strings always have one at the
   same place, as a difference cover does for pairs of positions. They are
   chosen by content (the smallest hash of a few bytes in each window), which
   takes about one position in 70.
2. Only cover positions whose bytes recur anywhere go on, with their context.
3. Suffixes are sorted one bucket at a time: those that start the same number
   of bytes before a cover position. After these few bytes, ties are resolved by
   the ranks of the cover positions, which are sorted once for all buckets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.workspace import scratch_table

LENGTH = 200           # bytes of a repeated string
COVER = 64             # bytes that decide whether a position is in the cover
BACK = LENGTH - COVER  # a string's cover position lies at most so far from its start
CHUNK = 1 << 15        # string starts looked at together
SAMPLES_PER_BUCKET = 100_000
HOT = 100_000          # occurrences from which a cover string is handled without gathering them
MOST_FREQUENT = 50_000  # names at most that are sent to every task

_BASE = 0x9E3779B97F4A7C15
_UP = np.multiply.accumulate(np.r_[np.uint64(1), np.full(CHUNK + LENGTH, _BASE, np.uint64)])
_DOWN = np.multiply.accumulate(np.r_[np.uint64(1), np.full(CHUNK + LENGTH, pow(_BASE, -1, 2**64), np.uint64)])
_PLACE = np.uint64((1 << 16) - 1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    return h


def _hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hash of every string of so many bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    return [_mixed((sums[size:] - sums[:-size]) * _DOWN[:len(data) - size + 1]) for size in sizes]


def cover_positions(text: bytes) -> np.ndarray:
    """Rows of (hash, position, first, last): the strings that start from first to last share the position."""
    found = []
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, CHUNK):
        h, = _hashes(data[at:at + CHUNK + LENGTH - 1], (COVER,))
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        least = (h & ~_PLACE) | np.arange(len(h), dtype=np.uint64)
        width = 1
        while 2 * width <= BACK + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = BACK + 1 - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        found.append(np.stack([h[place[first]].view(np.int64), place[first] + at, first + at, last + at]))
    return np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)


def _packed(position, first, last):
    """A cover position and the strings that share it as one number, as very many of them are shuffled."""
    return position << 16 | (position - first) << 8 | (position - last)


def _unpacked(place):
    position = place >> 16
    return position, position - (place >> 8 & 255), position - (place & 255)


def _scan(batches):
    for batch in batches:
        docs, texts = (c.to_pylist() for c in batch.columns)
        found = [cover_positions(t.encode()) for t in texts]
        names = np.repeat(np.array(docs, np.int64), [f.shape[1] for f in found])
        sample, position, first, last = np.concatenate(found, 1) if found else np.zeros((4, 0), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (names, sample, _packed(position, first, last))],
                                         names=["doc", "sample", "place"])


def _contexts(batches):
    """Cut the bytes that decide about the strings of each marked cover position."""
    schema = pa.schema([("bucket", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()),
                        ("left", pa.binary()), ("right", pa.binary())])
    for batch in batches:
        rows = []
        for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "marks")), strict=True):
            data = text.encode()
            for m in marks:
                at, first, last = _unpacked(m["place"])
                rows.append((m["bucket"], doc, m["place"], data[first:at], data[at:last + LENGTH]))
        for at in range(0, len(rows), 20_000):
            columns = zip(*rows[at:at + 20_000], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _sorted_ranks(strings: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of byte strings, and how many bytes each shares with the one before it."""
    order = np.argsort(strings, kind="stable")
    table = strings[order].view(np.uint8).reshape(len(strings), width)
    differs = table[1:] != table[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.r_[-1, shared]


def repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans (doc, start, stop) covered by strings that occur twice or more among the rows' contexts."""
    n = len(rows)
    position, first, last = _unpacked(rows["place"].to_numpy())
    right, right_shared = _sorted_ranks(np.array(rows["right"].tolist(), f"S{LENGTH}"), LENGTH)
    left, left_shared = _sorted_ranks(np.array([x[::-1] for x in rows["left"]], f"S{BACK + 1}"), BACK + 1)
    right_rank, left_rank = np.empty(n, np.int64), np.empty(n, np.int64)
    repeated = np.zeros((n, BACK + 3), np.int8)
    for before in range(BACK + 1):  # one bucket: suffixes that start so many bytes before the cover position
        bucket = np.flatnonzero((position - last <= before) & (before <= position - first))
        if len(bucket) < 2:
            continue
        left_rank[left] = np.cumsum(left_shared < before)
        right_rank[right] = np.cumsum(right_shared < LENGTH - before)
        suffix = left_rank[bucket] * (n + 1) + right_rank[bucket]
        order = np.argsort(suffix)
        tie = suffix[order][1:] == suffix[order][:-1]
        repeated[bucket[order], before + 1] = np.r_[False, tie] | np.r_[tie, False]
    change = np.diff(repeated, axis=1)
    row, near = np.nonzero(change == 1)
    _, far = np.nonzero(change == -1)
    return pd.DataFrame({"doc": rows["doc"].to_numpy()[row], "start": position[row] - far + 1,
                         "stop": position[row] - near + LENGTH})


def _names(batches):
    """Name each string at a marked cover position by 128 bits."""
    for batch in batches:
        for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "marks")), strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            for m in marks:
                _, first, last = _unpacked(m["place"])
                part = data[first:last + LENGTH]
                whole, = _hashes(part, (LENGTH,))
                half, = _hashes(part[::-1], (LENGTH,))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(whole), doc)), pa.array(np.arange(first, last + 1)),
                     pa.array(whole.view(np.int64)), pa.array(half[::-1].view(np.int64))],
                    names=["doc", "start", "name", "name2"])


def _whole(data: bytes, start: int, stop: int) -> tuple[int, int]:
    """The span with all of the UTF-8 characters that it cuts."""
    while start > 0 and data[start] & 0xC0 == 0x80:
        start -= 1
    while stop < len(data) and data[stop] & 0xC0 == 0x80:
        stop += 1
    return start, stop


def _cut_out(carried: list[str], whole_characters: bool):
    """Remove the union of its spans from each text."""
    def run(batches):
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data, parts, at, gone, count = text.encode(), [], 0, 0, 0
                stop = -1
                cuts = [(s["start"], s["stop"]) for s in spans or ()]
                for s in sorted(_whole(data, *c) for c in cuts) if whole_characters else sorted(cuts):
                    if s[0] > stop:
                        count += 1
                        parts.append(data[at:s[0]])
                        stop = s[0]
                    if s[1] > stop:
                        gone += s[1] - stop
                        at = stop = s[1]
                kept.append(b"".join([*parts, data[at:]]))
                sizes.append(len(data))
                removed.append(gone)
                runs.append(count)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=[*carried, "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def remove_repeats(docs: DataFrame, carried: list[str] | None = None, hot: int = HOT,
                   whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 200-byte string that also starts anywhere else in the table.

    Returns ``doc_id``, the ``carried`` columns, ``kept`` (the remaining bytes),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs). Texts are UTF-8
    bytes; null counts as empty; shorter texts stay as they are. Overlapping
    occurrences in one text count. Repeated rows repeat each other, so nothing
    of 200 bytes or more is left of them. An empty table gives no rows. With
    ``whole_characters``, a character cut at an edge is removed too.
    """
    carried = ["doc_id", *(carried or [])]
    text = F.coalesce("text", F.lit(""))
    # Both joins below read the texts from one shuffle.
    base = docs.select(*carried, text.alias("text"), F.xxhash64("doc_id", text).alias("doc"))
    cover = scratch_table(base.select("doc", "text").mapInArrow(
        _scan, "doc long, sample long, place long"), "cover")
    counts = scratch_table(cover.groupBy("sample").agg(F.count("*").alias("n")).filter("n > 1"), "cover")
    buckets = 1 + cover.count() // SAMPLES_PER_BUCKET
    bucket = F.pmod(F.xxhash64("sample"), F.lit(buckets)).alias("bucket")

    def marked(condition: str) -> DataFrame:
        marks = cover.join(counts.filter(condition), "sample", "left_semi").groupBy("doc").agg(
            F.collect_set(F.struct(bucket, "place")).alias("marks"))
        return base.join(marks, "doc")

    contexts = marked(f"n <= {hot}").mapInArrow(
        _contexts, "bucket long, doc long, place long, left binary, right binary")
    spans = contexts.groupBy("bucket").applyInPandas(repeated_strings, "doc long, start long, stop long")
    if not counts.filter(f"n > {hot}").isEmpty():
        # Too many occurrences to sort together: name each string and count names, partly before the shuffle.
        named = marked(f"n > {hot}").mapInArrow(_names, "doc long, start long, name long, name2 long")
        again = scratch_table(named.groupBy("name", "name2").agg(F.count("*").alias("n")).filter("n > 1"), "names")
        # Names with a share of all occurrences are few and sent to every task; the occurrences stay where they are.
        often = F.col("n") * MOST_FREQUENT > (again.agg(F.sum("n")).first()[0] or 0)
        frequent = F.broadcast(again.filter(often).select("name", "name2", F.lit(True).alias("frequent")))
        marked_names = named.join(frequent, ["name", "name2"], "left")
        others = marked_names.filter("frequent is null").join(again.filter(~often), ["name", "name2"], "left_semi")
        spans = spans.union(marked_names.filter("frequent").union(others).select("doc", "start", F.col("start") + LENGTH))
    found = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return base.join(found, "doc", "left").mapInArrow(
        _cut_out(carried, whole_characters), f"{types}, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, with a digest of what is left."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
