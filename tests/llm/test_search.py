"""Whitening, exact nearest vectors and ranked text search against plain versions of the same definitions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import lexical, nearest, queries, whitening
from shopstream.sources.tables import read_table

VECTORS = "vec_id bigint, embedding array<float>, n string, score string, x string"


@pytest.fixture
def vectors(spark):
    """A table of (vec_id, embedding) rows with further columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, v, "a", "b", "c") for i, v in rows], VECTORS)


def plain_whitening(rows):
    """x of each row, and the distinct ones with their covariance."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    each = np.array(sorted(set(map(tuple, x.values()))))
    return x, each, np.cov(each.T, bias=True)


def test_whitening_of_vectors_with_many_copies(vectors):
    rng = random.Random(1)
    vector = lambda: [rng.gauss(0, i + 1) for i in range(6)]
    copied = vector()
    rows = [(i, vector()) for i in range(80)] + [(i, copied) for i in range(80, 200)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] + [0.0] * 5), (5, rows[5][1])]
    rows = [(i, None if v is None else [None if c is None else float(np.float32(c)) for c in v]) for i, v in rows]
    x, each, covariance = plain_whitening(rows)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    found = whitening.whiten(vectors(rows), components=4).collect()
    assert sorted(r["vec_id"] for r in found) == sorted([*x, 5])
    sums, n = each.sum(0), len(each)
    signs = None
    for r in found:
        mine = np.array(x[r["vec_id"]])
        assert (r["n"], r["deviation"]) == (81, int(((n * mine - sums) ** 2).sum()))
        want = (mine - sums / n) @ directions[:, :4] / np.sqrt(variances[:4])
        signs = np.sign(want * r["whitened"]) if signs is None else signs
        assert np.allclose(want * signs, r["whitened"], atol=1e-9)
        assert np.allclose(r["explained"], variances[:4] / variances.sum()) and r["identity_error"] < 1e-9


def test_whitening_by_count_and_without_variance(vectors):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.0])]
    (row, *_) = whitening.whiten(vectors(rows), by_count=True).where("vec_id = 3").collect()
    assert row["n"] == 3 and np.allclose(np.abs(row["whitened"]), [math.sqrt(2)])
    assert [r["whitened"] for r in whitening.whiten(vectors(rows[:2])).collect()] == [[], []]
    assert whitening.whiten(vectors([])).collect() == [] and whitening.whiten(vectors([(1, None)])).collect() == []
    (row,) = whitening.whiten(vectors([(1, [3e15]), (2, [-3e15]), (3, [0.0])])).where("vec_id = 1").collect()
    assert row["deviation"] is None and row["identity_error"] < 1e-9


def plain_nearest(rows, every, count):
    x = [(i, np.array([math.floor(1024 * np.float64(np.float32(c))) for c in v])) for i, v in rows if i is not None and v is not None]
    out = []
    for q, mine in {i: v for i, v in x if i % every == 0}.items():
        best = sorted((-int(v @ mine), i) for i, v in x if i != q)[:count]
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [0, 3, 400])
def test_nearest_vectors_with_ties_and_copies(vectors, size, monkeypatch):
    monkeypatch.setattr(nearest, "SAMPLE", 50)
    monkeypatch.setattr(nearest, "BLOCK", 7)
    monkeypatch.setattr(nearest, "STEP", 16)
    rng = random.Random(size)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [c + rng.choice([0, 0, 0.05]) for c in centres[i * i % 6]]) for i in range(size)]
    odd = [(1000, None), (None, [1.0] * 5), (2000, [1.0, None, 0.0, 0.0, 0.0])]
    found = nearest.nearest(vectors(rows + odd), F.col("vec_id") % 20 == 0, 10)
    assert found.columns == ["query_id", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_nearest(rows, 20, 10)


def plain_search(docs, items, count=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(split(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, length, frequency = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counted for t in c)
    out = []
    for item, text in sorted(set(items), key=str):
        best = []
        for (i, c), n in zip(counted, sizes):
            m = 10 + 90 * n * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(split(text)) if c[t])
            if score > 0:
                best.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(best)[:count], 1)]
    return sorted(out)


def test_best_documents_of_made_up_words(spark, documents, monkeypatch):
    rng = random.Random(4)
    word = lambda: rng.choice(["Ärger", "the", "THE", "of", "x1"]) if rng.random() < 0.5 else f"w{int(rng.paretovariate(0.6)) % 500}"
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    docs = [(i, text(rng.choice([3, 30, 200]))) for i in range(600)] + [(700, None), (701, ""), (702, " .. "), (703, text(60_000))]
    docs += [(i, docs[7][1]) for i in range(710, 730)]
    items = [(i, text(rng.choice([1, 2, 9, 40]))) for i in range(30)] + [(50, None), (51, "unheardof"), (3, "the of")]
    items.append(items[0])
    table = spark.createDataFrame(items, "item_id bigint, text string")
    want = plain_search(docs, items)
    assert sorted(map(tuple, lexical.best_documents(documents(docs), table).collect())) == want
    monkeypatch.setattr(lexical, "BLOCK", 300)
    assert sorted(map(tuple, lexical.best_documents(documents(docs), table).collect())) == want
    assert lexical.best_documents(documents([]), table).collect() == []
    assert lexical.best_documents(documents(docs), table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_searches_of_whole_tables(spark, folder, request):
    folder = request.getfixturevalue(folder)
    rows = [tuple(r) for r in read_table(spark, folder, "embeddings", ["vec_id", "embedding"]).collect()]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == plain_nearest(rows, 100, 10)
    docs, items = ([tuple(r) for r in read_table(spark, folder, *of).collect()] for of in (("documents", ["doc_id", "text"]), ("benchmark", ["item_id", "text"])))
    assert sorted(map(tuple, queries.documents_like_benchmark(spark, folder).collect())) == plain_search(docs, items)
    x, each, _ = plain_whitening(rows)
    found = queries.whitened_embeddings(spark, folder).toPandas()
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(each)} and found["identity_error"].max() < 1e-9
    values = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.cov(values.T, bias=True), np.eye(4), atol=1e-6)
