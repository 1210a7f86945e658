"""Vector codes, near-duplicate vectors and whitening against brute force, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from bugscope.llm import vector_codes, vector_dedup, whitening

# Columns that carry names the jobs use for columns of their own.
SCHEMA = "vec_id long, embedding array<float>, label int, node string, error string, vector string"
WIDTH = 32


def near_copies(rng: np.random.Generator, rows: int, spread: float) -> np.ndarray:
    centre = rng.normal(size=WIDTH)
    return centre + spread * rng.normal(size=(rows, WIDTH))


@pytest.fixture(scope="module")
def table() -> list[tuple]:
    rng = np.random.default_rng(5)
    found = [*rng.normal(size=(200, WIDTH)), *near_copies(rng, 60, 0.1), *near_copies(rng, 60, 0.27)]
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(found)]
    odd = [None, [], [0.0] * WIDTH, [math.nan] * WIDTH, [math.inf] + [1.0] * (WIDTH - 1), [None] * WIDTH, [1.0, 2.0],
           [1e-30] * WIDTH]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows += [(2000 + i, rows[7][1], rows[7][2]) for i in range(5)] + [(3000, rows[7][1], None), (3001, rows[8][1], 0)]
    return rows


@pytest.fixture(scope="module")
def frame(spark, table):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in [*table, table[3], (None, table[4][1], 1)]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def whole(table: list[tuple]) -> list[tuple[int, np.ndarray, int]]:
    """Sound vectors in whole numbers, ended by zeros."""
    found = []
    for i, v, label in table:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            x = np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)
            found.append((i, np.r_[x, np.zeros(WIDTH - len(x), int)], label))
    return found


@pytest.mark.parametrize("owner", [10, 50_000])
def test_codes_equal_lloyds_rounds(spark, table, none, monkeypatch, owner):
    monkeypatch.setattr(vector_codes, "VECTORS_PER_OWNER", owner)
    rows = sorted(whole(table), key=lambda r: r[0])
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in table], SCHEMA)
    parts = np.array([v for _, v, _ in rows]).reshape(len(rows), 8, 4)
    books = parts[:20].transpose(1, 0, 2).copy()
    for step in range(4):
        apart = ((parts[:, :, None] - books) ** 2).sum(3)
        number = apart.argmin(2)
        for p, e in np.ndindex(8, 20) if step < 3 else []:
            members = parts[number[:, p] == e, p]
            if len(members):
                books[p, e] = [int(s) // len(members) for s in members.sum(0)]
    found = {r.vec_id: r for r in vector_codes.compress_vectors(frame, parts=8, entries=20, rounds=3).collect()}
    assert sorted(found) == [i for i, _, _ in rows]
    for (i, _, label), code, error in zip(rows, number, apart.min(2).sum(1), strict=True):
        assert (found[i].code, found[i].error, found[i].label) == (bytes(code.tolist()).hex(), error, label)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found.values()} == {digest}
    assert vector_codes.compress_vectors(none).count() == 0


def test_members_that_stay_are_not_dealt_anew(spark):
    dealt = spark.sparkContext.parallelize([(i, i) for i in range(20)]).partitionBy(5, vector_codes._task_of_owner)
    staying = dealt.filter(lambda r: r[0] % 2).mapValues(str)
    moving = dealt.filter(lambda r: not r[0] % 2).partitionBy(5, vector_codes._task_of_owner)
    assert staying.union(moving).getNumPartitions() == 5


def test_repeated_and_missing_ids_are_coded(frame, table):
    found = vector_codes.compress_vectors(frame, parts=8, entries=20)
    assert found.count() == len(whole(table)) + 2
    assert found.filter("vec_id is null").count() == 1 and found.filter("vec_id = 3").distinct().count() == 1


@pytest.mark.parametrize(("bucket", "cell"), [(1024, 4096), (8, 20)])
def test_near_vectors_equal_brute_force(spark, table, none, monkeypatch, bucket, cell):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_BUCKET", bucket)
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", cell)
    frame = spark.createDataFrame([(*r, "x", "y", "z") for r in table], SCHEMA)
    found = {r.vec_id: r for r in vector_dedup.near_vectors(frame).collect()}
    near = {i: [] for i, _, _ in table}
    units = {i: np.array(v, np.float32).astype(float) for i, v, label in table if v and label is not None
             and None not in v and all(map(math.isfinite, v)) and any(v)}
    units = {i: v / np.linalg.norm(v) for i, v in units.items()}
    labels = {i: label for i, _, label in table}
    for a in units:
        near[a] = [b for b in units if a != b and labels[a] == labels[b] and len(units[a]) == len(units[b])
                   and units[a] @ units[b] >= vector_dedup.MIN_COSINE]
    total = sum(map(len, near.values()))
    assert total > 1000
    met = sum(r.n_links for r in found.values())
    assert met == total if bucket == 1024 else 0.99 * total <= met <= total
    for i, others in near.items():
        reached, todo = {i}, [i]
        while todo:
            todo = [b for a in [todo.pop()] for b in near[a] if b not in reached] + todo
            reached.update(todo)
        assert found[i].component_id == min(reached) and found[i].n_links <= len(others)
    assert vector_dedup.near_vectors(none).count() == 0


def test_repeated_rows_are_linked(frame):
    found = vector_dedup.near_vectors(frame)
    assert [(r.n_links, r.component_id) for r in found.filter("vec_id = 3").collect()] == [(1, 3)] * 2
    assert found.filter("vec_id is null").first().n_links == 0


def test_whitening_equals_numpy(frame, table, none):
    rows = whole(table)
    distinct = np.unique([v for _, v, _ in rows], axis=0)
    count, sums = len(distinct), distinct.sum(0)
    centred = distinct - sums / count
    values, turn = np.linalg.eigh(centred.T @ centred / count)
    found = whitening.whiten_vectors(frame.filter("vec_id is not null"))
    assert found.count() == 4 * len(rows) + 4  # one row is there twice
    found = found.distinct().orderBy("vec_id", "component").toPandas()
    assert len(found) == 4 * len(rows)
    vectors = np.array([v for _, v, _ in sorted(rows, key=lambda r: r[0])])
    white = (vectors - sums / count) @ turn[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(got * np.sign((got * white).sum(0)), white, atol=1e-8)
    np.testing.assert_allclose(found["explained"][:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert (found["deviation"][::4].to_numpy() == ((count * vectors - sums) ** 2).sum(1)).all()
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {count}
    assert whitening.whiten_vectors(none).count() == 0


def test_vectors_without_variance_have_no_components(frame):
    assert whitening.whiten_vectors(frame.filter("vec_id in (7, 2000, 2001)")).count() == 0
    assert whitening.whiten_vectors(frame.filter("vec_id in (7, 8)")).groupBy("component").count().collect() == [(1, 2)]


@pytest.mark.parametrize("rows", [[[1.0] * 6] * 3, [[i, i % 2, 5, 0] for i in range(9)], [[1e6], [2.0], [3.0]]])
def test_rank_one_updates_keep_the_scatter(rows):
    data = np.array(rows, float)
    parts = []
    for some in (data[:2], data[2:]):
        spectrum = whitening.Spectrum.empty(data.shape[1])
        for row in some:
            spectrum.add(row)
        parts.append(spectrum)
    found = parts[0].merge(parts[1])
    centred = data - data.mean(0)
    scatter = centred.T @ centred
    np.testing.assert_allclose((found.basis * found.values) @ found.basis.T, scatter, atol=1e-9 * (1 + abs(scatter).max()))
