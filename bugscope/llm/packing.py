"""Pack tokenised documents into sequences of a fixed length, wasting little room.

Hierarchical residual packing: every partition packs its own pieces by best
fit and emits the sequences that come out nearly full. The rest, which still
have room, are items of the next round, where groups of them from many
partitions are packed into each other, and so on up a tree.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.common import read_documents
from bugscope.workspace import scratch_table

MAX_TOKENS = 2048
END_OF_DOCUMENT = array("I", [0]).tobytes()
NEARLY_FULL = 0.99       # sequences filled to this share take no more pieces
ROUND_TOKENS = 8_000_000  # tokens a task packs at a time
MERGE_SEQUENCES = 4_000   # underfull sequences that meet in one task
CACHED_WORDS = 1_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per bin: largest items first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r left
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


class WordIds(dict):
    """Token ids of the text between two blanks, as bytes, each encoded once.

    Needs a tokenizer that lower-cases, drops white space and never joins
    letters with anything else in a token.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isascii() and word.isalpha():
            lower = word.lower()
            ids = self[lower] if lower != word else array(
                "I", [t.id for t in self.model.tokenize(word)]).tobytes()
        elif word[-1:] in (".", ",") and word[:-1].lower().isalpha():  # lower-casing can add a mark
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The worker's own table, kept from task to task."""
    return WordIds(tokenizer_json)


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 4096):
        columns = zip(*rows[at:at + 4096], strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _local_round(tokenizer_json: str, max_tokens: int):
    """Tokenise, cut and best-fit the documents of one partition."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("open", pa.bool_())])

    def run(batches):
        words = word_ids(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 32
        tails, held = [], 0

        def packed():
            nonlocal sequence
            rows = []
            for members in best_fit([t[3] for t in tails], max_tokens):
                filled = sum(tails[m][3] for m in members)
                offset = 0
                for m in members:
                    rows.append((*tails[m], sequence, offset, filled < NEARLY_FULL * max_tokens))
                    offset += tails[m][3]
                sequence += 1
            return _batches(rows, schema)

        for batch in batches:
            full = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = words.of(text) + END_OF_DOCUMENT
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    row = (doc_id, piece, at // 4, len(part) // 4, part)
                    if row[3] == max_tokens:
                        full.append((*row, sequence, 0, False))
                        sequence += 1
                    else:
                        tails.append(row)
                        held += row[3]
            yield from _batches(full, schema)
            if held >= ROUND_TOKENS:
                yield from packed()
                tails, held = [], 0
        yield from packed()

    return run


def _merge_round(max_tokens: int):
    """Best-fit whole underfull sequences into each other."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        filled = pieces.groupby("sequence_id")["length"].sum()
        names, sizes = filled.index.tolist(), filled.tolist()
        target, shift, still_open = {}, {}, {}
        for members in best_fit(sizes, max_tokens):
            offset = 0
            for m in members:
                target[names[m]], shift[names[m]] = names[members[0]], offset
                offset += sizes[m]
            still_open[names[members[0]]] = offset < NEARLY_FULL * max_tokens
        pieces["offset"] += pieces["sequence_id"].map(shift)
        pieces["sequence_id"] = pieces["sequence_id"].map(target)
        pieces["open"] = pieces["sequence_id"].map(still_open)
        return pieces

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pack every document into sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit token ids), ``sequence_id`` and ``offset`` in the sequence. Every
    document ends with id 0. Only documents longer than a sequence are cut.
    A null or empty text is one piece with the end id alone; repeated rows are
    packed once each; an empty table gives no rows; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    schema = f"{PIECES}, open boolean"
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    table = scratch_table(texts.mapInArrow(_local_round(tokenizer_json, max_tokens), schema), "packing")
    done = table.filter("not open")
    underfull = table.filter("open")
    count = underfull.select("sequence_id").distinct().count()
    level = 0
    while count:
        level += 1
        groups = math.ceil(count / MERGE_SEQUENCES)
        group = F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(groups))
        table = scratch_table(underfull.groupBy(group.alias("group")).applyInPandas(
            _merge_round(max_tokens), schema), "packing")
        underfull = table.filter("open")
        left = underfull.select("sequence_id").distinct().count()
        # One group has seen everything; and sequences that no longer fit into each other are final.
        if groups == 1 or left > 0.95 * count:
            done = done.unionByName(table)
            break
        done = done.unionByName(table.filter("not open"))
        count = left
    return done.drop("open")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_documents(spark, data_dir), tokenizer_file)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
