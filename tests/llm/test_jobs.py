"""The training-data jobs over whole tables: every column they return, computed again in plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from bugscope.llm import mixing, packing, quality, sharding, simhash, suffix_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    return [(r.doc_id, r.text or "", r.source) for r in rows]


def test_packed_documents(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text, _ in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc_id, piece, at, len(part), zlib.crc32(array("I", part).tobytes())] += 1
    found = packing.packed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    used = defaultdict(list)
    for r in found:
        used[r.sequence_id].append((r.offset, r.length))
    for parts in used.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 2048


def fingerprint(text: str) -> str:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicate_documents(spark, folder, texts):
    found = simhash.near_duplicate_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.fingerprint) for r in found) == Counter((d, fingerprint(t)) for d, t, _ in texts)
    prints = np.array([int(r.fingerprint, 16) for r in found], np.uint64)
    group = np.array([r.doc_id for r in found])
    while True:  # take the smallest id of all linked rows until nothing changes
        least = np.array([group[np.bitwise_count(prints ^ p) <= 4].min() for p in prints])
        if (least == group).all():
            break
        group = least
    assert [r.component_id for r in found] == group.tolist()


def test_documents_without_repeats(spark, folder, texts):
    data = [(d, t.encode()) for d, t, _ in texts]
    starts = Counter(hash(t[i:i + 200]) for _, t in data for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in data:
        change = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - 199):
            if starts[hash(t[i:i + 200])] > 1:
                change[i] += 1
                change[i + 200] -= 1
        gone = np.cumsum(change)[:-1] > 0
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.r_[0, gone]) == 1).sum())
        expected[doc_id, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()] += 1
    found = suffix_dedup.documents_without_repeats(spark, folder).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == expected


def test_mixed_documents(spark, folder, texts):
    sizes, of_source = Counter(), Counter()
    for doc_id, text, source in texts:
        size = len(WORD.findall(text))
        sizes[doc_id, size] += 1
        of_source[source] += size
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(of_source, key=lambda s: (s is None, s or "")))}
    targets, rest = {}, sum(of_source.values())
    while True:
        open_sources = [s for s in weights if s not in targets]
        total = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if rest * weights[s] / total > 3 * of_source[s]]
        if not full:
            targets |= {s: rest * weights[s] / total for s in open_sources}
            break
        targets |= {s: 3 * of_source[s] for s in full}
        rest = sum(of_source.values()) - sum(targets.values())
    found = mixing.mixed_documents(spark, folder).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == sizes
    source_of = {d: s for d, _, s in texts}
    taken, largest = Counter(), Counter()
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == of_source[source] and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
        largest[source] = max(largest[source], r["size"])
    assert all(abs(taken[s] - targets[s]) <= largest[s] + 1 for s in targets)
    assert sorted(found) == sorted(mixing.mixed_documents(spark, folder).collect())


def test_sharded_documents(spark, folder, texts):
    found = sharding.sharded_documents(spark, folder).collect()
    expected = Counter((d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t, _ in texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == expected
    slots = defaultdict(list)
    for r in found:
        assert r.law == "rows" and r.grown_shard is None and 0 <= r.shard < 16
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - len(found) // 16 <= 1


def test_document_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = {r.doc_id: r for r in quality.document_quality(spark, folder).collect()}
    ids = [r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()]
    assert sorted(found) == sorted(ids)
    for doc_id, r in found.items():
        assert r.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()
    held_out = [(x.quality, found[x.doc_id].predicted) for x in labels if x.doc_id in found and found[x.doc_id].held_out]
    right = np.mean([a == b for a, b in held_out])
    assert right > 0.95, right


def test_pipeline_keeps_clean_documents_whole(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = corpus_pipeline.run(spark, folder).toPandas()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = set(found["doc_id"])
    toxic, clean = ([d for d, t in labels.items() if t is not None and bool(t) == value] for value in (True, False))
    assert np.mean([d in kept for d in toxic] or [0]) < 0.1
    assert len(kept & set(clean)) > 0.4 * len(clean)  # near copies and documents of oversized sources go too
    assert found.groupby("sequence_id")["length"].sum().max() <= 2048
