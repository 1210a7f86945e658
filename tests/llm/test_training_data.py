"""The training-data jobs against brute force, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import textwrap
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bugscope.llm import (licence_texts, licences, mixing, packing, quality, sharding, simhash, suffix_dedup,
                          toxicity, vector_search, weighted_fingerprint)
from bugscope.llm.vectors import whole_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("red green blue stone river cloud über 東京 x1 mill, oak.".split()) + str(rng.randrange(99))
                    for _ in range(count))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages and a long text."""
    base, passage = words(1, 300), words(2, 60)
    return [None, "", " \t\n", "a", base, base, base.replace("green", "grey", 1), words(3, 80) + passage + words(4, 50),
            passage + words(5, 90), "ab" * 300, words(6, 30_000), "Hello, World! It's 3.14", "İ. Melih, İ,", "\x1c a b <|endoftext|> c",
            words(7, 2)]


@pytest.fixture(scope="module")
def docs(spark):
    # Two columns carry names that the jobs use for columns of their own.
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 7, "x", "y") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows + [rows[8], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_token_once(docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = packing.pack_documents(docs, TOKENIZER).toPandas()
    expected = Counter()
    for row in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            expected[row.doc_id, piece, at, array("I", ids[at:at + 2048]).tobytes()] += 1
    ids = found["doc_id"].astype(object).where(found["doc_id"].notna(), None)
    assert Counter(zip(ids, found["piece"], found["start"], map(bytes, found["ids"]), strict=True)) == expected
    for _, sequence in found.groupby("sequence_id"):
        ordered = sequence.sort_values("offset")
        assert ordered["offset"].tolist() == [0, *ordered["length"].cumsum().tolist()[:-1]]
        assert ordered["length"].sum() <= 2048
    assert found["sequence_id"].nunique() <= found["length"].sum() / 2048 + 2
    assert packing.pack_documents(none, TOKENIZER).count() == 0


def test_best_fit_takes_the_fullest_bin():
    assert packing.best_fit([5, 4, 3, 6], 10) == [[3, 1], [0, 2]]
    assert packing.best_fit([], 10) == []


def test_near_duplicates_equal_brute_force(docs, none):
    found = simhash.near_duplicates(docs).toPandas()
    assert len(found) == docs.count()
    prints = dict(zip(found["fingerprint"], found["component_id"], strict=True))
    links = {a: {b for b in prints if ((int(a) ^ int(b)) & (2**64 - 1)).bit_count() <= 4} for a in prints}
    for a in prints:
        reached, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        least = found[found["fingerprint"].isin(reached)]["doc_id"].min()
        assert prints[a] == least or np.isnan([prints[a], least]).all()
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == found["component_id"].nunique(dropna=False)
    assert simhash.near_duplicates(none).count() == 0


def test_close_links_join_groups_of_near_copies():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 5, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (400, 2)).astype(np.uint64)).sum(1, dtype=np.uint64)
                                       for c in centres]))
    a, b = simhash.close_links(np.zeros(len(prints), np.int64), prints, 4)
    assert (np.bitwise_count(prints[:, None] ^ centres) <= 2).any(1).all()
    assert len(a) == len(b) == len(prints) - 5  # a tree within each of the five groups


@pytest.mark.parametrize("hot", [suffix_dedup.HOT, 2])
def test_repeated_text_equals_brute_force(docs, none, hot):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if starts[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        expected[doc_id, len(t), int(gone.sum()), runs, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = suffix_dedup.remove_repeats(docs, carried=["lang"], hot=hot)
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == expected
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_only_characters_cut_at_an_edge_go(spark):
    # Made-up texts: the letters around the passage share a byte, and some hold a replacement character.
    passage = words(9, 60)
    rows = [(1, f"one \ufffd é{passage}é end"), (2, f"two ĩ{passage}è \ufffd"), (3, "clean \ufffd text")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.without_repeated_text(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in found} == {1: "one \ufffd  end", 2: "two  \ufffd", 3: "clean \ufffd text"}


def test_shards_are_equal_and_reproducible(spark, none):
    rows = spark.range(1000).select(F.col("id").alias("doc_id"))
    found = sharding.shard_rows(rows, ["doc_id"], 16).toPandas().sort_values("doc_id")
    for shard, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(63 if shard < 8 else 62))
    again = sharding.shard_rows(rows.repartition(7), ["doc_id"], 16).toPandas().sort_values("doc_id")
    assert found.values.tolist() == again.values.tolist()
    assert sharding.shard_rows(none, ["doc_id"]).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 5, 17, 100])
def test_permutation_is_one_to_one(spark, count):
    places = spark.range(count).select(sharding.permuted(F.col("id"), count).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(count))


def test_source_targets_respect_limits(spark, none):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 5000), ("d", 0)],
                                  "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights in order: a 5, b 2, c 1, d 5, null 2. Sources a, c and d reach three times their size.
    assert found == pytest.approx({"a": 300, "c": 30, "d": 0, "b": 5780 / 2, None: 5780 / 2})
    assert mixing.mixed_corpus(none).count() == 0


def test_mix_comes_near_its_targets(spark, docs):
    sizes = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"),
                                     (F.col("id") % 97).alias("size"))
    found = mixing.mix_sources(sizes, ["doc_id"]).toPandas()
    assert found["copies"].between(0, 3).all()
    taken = (found["size"] * found["copies"]).groupby(found["source"]).sum()
    assert (taken - found.groupby("source")["target"].first()).abs().max() <= 97
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns and 0 < mixed.count() < 3 * docs.count()


def test_repeated_rows_share_their_copies(spark):
    one = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.lit("a").alias("source"))
    same = spark.range(1000).select(F.lit(-1).alias("doc_id"), F.lit("two words").alias("text"), F.lit("b").alias("source"))
    found = {r.source: r["count"] for r in mixing.mixed_corpus(one.union(same)).groupBy("source").count().collect()}
    assert found == {"a": pytest.approx(2000 * 5 / 7, abs=1), "b": pytest.approx(2000 * 2 / 7, abs=1)}


@pytest.mark.parametrize("block", [2, 5000])
def test_fingerprints_estimate_likeness(docs, none, monkeypatch, block):
    monkeypatch.setattr(weighted_fingerprint, "ROWS_PER_BLOCK", block)
    texts = [(r.doc_id, r.text or "") for r in docs.filter("doc_id is not null").distinct().orderBy("doc_id").collect()]
    found = weighted_fingerprint.fingerprint_documents(docs.filter("doc_id is not null").distinct()).toPandas()
    found = found.set_index("doc_id")
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found.loc[doc_id, "edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for other, column in ((edited, "near_edited"), (after, "near_next")):
            a, b = Counter(text.lower().split()), Counter(other.lower().split())
            true = sum((a & b).values()) / sum((a | b).values()) if a or b else 1
            assert found.loc[doc_id, column] == pytest.approx(true, abs=0.25)
    assert found.loc[4, "fingerprint"] == found.loc[5, "fingerprint"]
    assert weighted_fingerprint.fingerprint_documents(none).count() == 0


@pytest.mark.parametrize("block", [3, 5000])
def test_vector_search_equals_brute_force(spark, block):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    rows += [(400, None), (401, [float("nan")] * 8), (402, [1.0, None]), (403, rows[0][1]), (404, [float("inf")]), (405, [])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id")
    known = {r.vec_id: np.array(r.vector or [0] * 8) for r in vectors.collect()}
    assert sorted(known) == [*range(400), 403, 405]
    found = vector_search.nearest_vectors(vectors.filter("vec_id % 50 = 0"), vectors, query_block=block,
                                          candidate_block=20 * block).collect()
    for q in range(0, 400, 50):
        best = sorted((-int(v @ known[q]), i) for i, v in known.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_repeated_vectors_take_one_place(spark):
    rows = [(0, [1, 1])] * 2 + [(9, [9, 9])] * 5 + [(i, [i, i]) for i in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    found = vector_search.nearest_vectors(vectors.filter("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(i, 10 - i, 20 - 2 * i) for i in range(1, 6)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert vector_search.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def test_licences_survive_other_spellings(spark):
    mit = licence_texts.MIT.replace("MIT License", "Copyright (c) 2020 Somebody").upper().replace(",", " ,")
    rows = [(1, mit), (2, "Intro\nLicensed under the Apache Licence, version 2.0\nMore"), (3, "no licence here"), (4, None),
            (5, ""), (6, "MIT License and more words")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", True), (2, "Apache-2.0", False)}


def test_every_known_text_and_notice_is_found(spark):
    known = licence_texts.LICENCE_TEXTS + licence_texts.LICENCE_NOTICES
    rows = [(i, text if whole else f"Intro\n{text}\nMore", whole) for i, (_, text) in enumerate(known)
            for whole in ((True, False) if "\n" not in text else (True,))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string, whole boolean")).collect()
    assert Counter(map(tuple, found)) == Counter((i, known[i][0], whole) for i, _, whole in rows)


def wrapped(text: str, width: int) -> str:
    return "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n"))


def test_wrapped_licences_are_found(spark):
    rows = [(f"{name} {width}", wrapped(text, width)) for name, text in licence_texts.LICENCE_TEXTS
            for width in range(30, 101, 5)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).filter("whole_text")
    assert Counter((r.doc_id, r.licence) for r in found.collect()) == Counter((d, d.split()[0]) for d, _ in rows)


LONG_LICENCES = {"Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0-only", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
                 "LGPL-2": "LGPL-2.0-only", "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-1.1": "MPL-1.1",
                 "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}


@pytest.mark.skipif(not os.path.isdir("/usr/share/common-licenses"), reason="needs Debian's licence texts")
def test_long_licences_are_found(spark):
    rows = []
    for file, name in LONG_LICENCES.items():
        with open(f"/usr/share/common-licenses/{file}", encoding="utf-8") as f:
            text = f.read()
        rows += [(f"{name} 0", text), *((f"{name} {width}", wrapped(text, width)) for width in (40, 72, 100))]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id string, text string")).filter("whole_text")
    assert Counter((r.doc_id, r.licence) for r in found.collect()) == Counter((d, d.split()[0]) for d, _ in rows)


def _labelled(spark):
    # Invented texts: mild insults mark the toxic ones, symbols the poor ones.
    rows = []
    for i in range(400):
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        text = words(i + 50, 40) + (" you idiot, pathetic clown" if toxic else "")
        rows.append((i, text if good else text.upper().replace(" ", " %%% "), toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_on_held_out_documents(spark, docs, none):
    rows = _labelled(spark)
    chain = toxicity.corpus_chain(rows.filter("doc_id < 300"), rows.select("doc_id", "toxic"))
    found = toxicity.score_documents(rows.filter("doc_id >= 300"), chain)
    assert found.filter("toxicity.rejected != (toxic = 1)").count() <= 2
    clashing = docs.withColumns({"p_toxic": F.lit(1), "rejected": F.lit("x"), "p_kind_1": F.lit(None)})
    scored = toxicity.score_documents(clashing, chain)
    assert scored.filter("toxicity.p_toxic is null or rejected != 'x' or p_toxic != 1").count() == 0
    assert toxicity.corpus_chain(none, rows) is None
    assert toxicity.score_documents(docs, None).filter("toxicity.rejected").count() == 0


def test_kinds_are_terms_that_come_together():
    marked = np.zeros((40, 6), np.float32)
    marked[:20, :3] = np.random.default_rng(0).integers(0, 2, (20, 3))
    marked[15:, 3:] = np.random.default_rng(1).integers(0, 2, (25, 3))
    found = toxicity.kinds_of(marked, 2)
    assert {tuple(found[:, 0]), tuple(found[:, 1])} == {tuple(marked[:, :3].any(1)), tuple(marked[:, 3:].any(1))}
    assert toxicity.kinds_of(np.zeros((3, 0), np.float32), 2).tolist() == [[0, 0]] * 3


def test_quality_on_held_out_documents(spark, docs, none):
    rows = _labelled(spark)
    model = quality.train_quality(rows.filter("doc_id < 300"))
    found = quality.score_quality(rows.filter("doc_id >= 300"), model)
    assert found.filter("(score >= 0.5) != (quality = 1)").count() <= 3
    assert quality.score_quality(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert quality.train_quality(none.withColumn("quality", F.lit(1))) is None


def test_structure_tells_numbers_from_words(spark):
    rows = spark.createDataFrame([("123 456 789",), ("abc def ghi",)], "text string")
    numbers, letters = [set(r[0]) for r in rows.select(quality.structure(F.col("text"), F.split("text", " "))).collect()]
    assert numbers - letters == {"digits=11"} and letters - numbers == {"digits=0"}
