"""Vector and byte-level operators against brute force and the tokenizer's own library."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from promolake.llm import byte_pairs, hard_negatives, vector_search, whitening

NOT_USED = [(9001, 1, None), (9002, 2, [1.0, None]), (9003, 1, [float("nan")] * 6), (9004, None, [50.0] * 6), (None, 1, [50.0] * 6), (9005, 1, [])]


def brute_force(x, labels, anchors, positives=5, negatives=10):
    scores = x @ x[anchors].T
    for a, column in zip(anchors, scores.T):
        order = sorted((i for i in range(len(x)) if i != a), key=lambda i: (-column[i], i))
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * column[p] <= 100 * column[i] <= 90 * column[p]]
            yield from ((a, p, n, i, column[p], column[i]) for n, i in enumerate(fits[:negatives], 1))


@pytest.mark.parametrize("low", [-9, 0])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, low):
    monkeypatch.setattr(hard_negatives, "SHARD", 6 * 400)  # several shards for each label
    monkeypatch.setattr(hard_negatives, "LIST", 2)
    rng = np.random.default_rng(3)
    x = rng.integers(low, 9, (1500, 6)).astype(float) * [4, 1, 3, 1, 1, 0]
    x[100:400] = x[100]  # many ties
    x[700:705] = 0
    labels = np.where(rng.random(1500) < 0.6, 1, rng.integers(0, 9, 1500))
    labels[1400] = 77  # no other of its label
    rows = [(i, int(c), v.tolist()) for i, (c, v) in enumerate(zip(labels, x))]
    table = spark.createDataFrame(rows + rows[:50] + NOT_USED, "vec_id long, label int, vector array<double>").withColumn("rank", F.lit("x"))
    anchors = table.where("vec_id % 100 = 0 or vec_id > 9000 or vec_id is null")
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, anchors).collect()))
    expected = sorted(brute_force(x, labels, list(range(0, 1500, 100))))
    assert got == expected and len(got) > 300
    assert hard_negatives.mine_hard_negatives(table.limit(0), anchors).count() == 0
    assert hard_negatives.mine_hard_negatives(table, anchors.limit(0)).count() == 0


def nearest(x, q, k=5):
    return sorted((-s, i) for i, s in enumerate(x @ x[q]) if i != q)[:k]


@pytest.mark.parametrize("shard, low", [(1 << 17, -9), (200, -9), (200, 0)])
def test_top_k_equals_brute_force(spark, monkeypatch, shard, low):
    monkeypatch.setattr(vector_search, "SHARD", shard)
    monkeypatch.setattr(vector_search, "LEAF", 20)
    rng = np.random.default_rng(3)
    x = rng.integers(low, 9, (3000, 6)).astype(float)
    x[100:1100] = x[100]  # many ties, and more equal vectors than a shard holds
    x[:, 5] = 0
    rows = [(i, v.tolist()[: 5 + i % 2]) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 6), (None, [50.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").withColumn("rank", F.lit("x"))
    queries = vectors.where("vec_id % 100 = 0 or vec_id > 9000 or vec_id is null").withColumnRenamed("vec_id", "query_id")
    got = {(r.query_id, r.rank): (-r.score, r.vec_id) for r in vector_search.top_k(vectors, queries.union(queries)).collect()}
    assert got == {(q, n): best for q in range(0, 3000, 100) for n, best in enumerate(nearest(x, q), 1)}


def test_top_k_of_few_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (3, [])], "vec_id long, vector array<double>")
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_k(vectors, queries).collect()}
    assert got == {(1, 1, 2, 2.0), (1, 2, 3, 0.0), (2, 1, 1, 2.0), (2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)}
    assert vector_search.top_k(vectors.limit(0), queries).count() == 0
    assert vector_search.top_k(vectors, queries.limit(0)).count() == 0


def test_a_known_score_saves_comparisons():
    class Counted(vector_search.Tree):
        compared = 0

        def scores(self, leaf, queries):
            ids, scores = super().scores(leaf, queries)
            self.compared += scores.size
            return ids, scores

    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(40, 8)) * 10, 500, axis=0) + rng.normal(size=(20_000, 8))
    ids, asked, nothing = np.arange(20_000), np.arange(0, 10_000, 100), np.full(100, -np.inf)
    near, far, far_again = Counted(ids[:10_000], x[:10_000]), Counted(ids[10_000:], x[10_000:]), Counted(ids[10_000:], x[10_000:])
    first = near.search(asked, x[asked], nothing, 5)
    assert first[1].tolist() == [i for q in asked for _, i in nearest(x[:10_000], q)]
    alone = far.search(asked, x[asked], nothing, 5)
    told = far_again.search(asked, x[asked], first[2][4::5], 5)
    for found in (alone, told):  # the better of both shards are the best of all
        row, vec, score = (np.concatenate(c) for c in zip(first, found))
        order = np.lexsort((vec, -score, row))
        best = [vec[order][row[order] == r][:5].tolist() for r in range(100)]
        assert best == [[i for _, i in nearest(x, q)] for q in asked]
    assert 100 * 10_000 / 2 > far.compared > 1.5 * far_again.compared


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(900, 8)) @ rng.normal(size=(8, 8)) * 40).astype(int) + 1_000_000
    x[:, 7] = 5  # never varies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows + rows[:300] + [(9001, None), (9002, [1, None] * 4), (9003, [1, 2])], "vec_id long, vector array<long>")
    table = table.withColumn("whitened", F.lit("x"))
    model = whitening.fit_whitening(table)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:7], vectors[:, ::-1][:, :7]
    assert model.count == len(fit) and model.totals == fit.sum(0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.variances, values, rtol=1e-9) and np.isclose(model.variance, values.sum())
    assert np.allclose(np.abs((model.components * vectors).sum(0)), 1, atol=1e-12)

    got = whitening.whiten(table.withColumn("deviation", model.squared_deviation()), model).collect()
    assert len(got) == table.count() and {r.vec_id for r in got if r.whitened is None} == {9001, 9002, 9003}
    for r in got:
        if r.whitened is not None:
            assert r.deviation == sum((model.count * a - s) ** 2 for a, s in zip(x[r.vec_id].tolist(), model.totals))
            expected = (x[r.vec_id] - fit.mean(0)) @ model.components / np.sqrt(model.variances)
            assert np.allclose(r.whitened, expected, atol=1e-9)


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    model = whitening.fit_whitening(table)
    assert [r.whitened for r in whitening.whiten(table, model).collect()] == [[], []]
    assert whitening.fit_whitening(table.limit(0)) is None


PARTS = ["a", "b", "'s", "'ll", "'", " ", "  ", "\n", "\t", "\r\n", "1", "23", ".", "-", "é", "漢", "🙂", "　", "\x1c", "\xa0", "the", "ing", " and", "́", "x" * 40, " " * 30]


@pytest.fixture(scope="module")
def library():
    from tiktoken import Encoding

    pairs = byte_pairs.byte_pairs()
    return Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(pairs.tokens)}, special_tokens={})


@pytest.mark.parametrize("leaf", [1, 2, 5, 512])
def test_joined_parts_have_the_ids_of_the_whole_text(monkeypatch, library, leaf):
    monkeypatch.setattr(byte_pairs, "LEAF", leaf)
    pairs, r = byte_pairs.byte_pairs(), random.Random(leaf)
    for _ in range(2000 if leaf < 512 else 50):
        text = "".join(r.choices(PARTS, k=r.randrange(30 if leaf < 512 else 3000)))
        ids = pairs.encode(text)
        assert ids == library.encode_ordinary(text) and pairs.decode(ids).decode() == text


def test_long_runs_of_blanks_are_encoded(library):
    pairs = byte_pairs.byte_pairs()
    for text in ("x" + " " * 3000 + "y", "\t" * 3001, "\n " * 2000 + "é", "-" * 5000):
        assert pairs.encode(text) == library.encode_ordinary(text)
    longest = "x" + " " * 400_000 + "y"  # more than the pattern can search
    assert pairs.decode(pairs.encode(longest)).decode() == longest


def test_byte_pairs_of_a_table(spark, library):
    texts = [None, "", " ", "<|endoftext|>", "same", "same", "".join(random.Random(1).choices(PARTS, k=5000))]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens string")
    encoded = byte_pairs.encode_texts(table)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in byte_pairs.decode_ids(encoded).collect()} == {i: t or "" for i, t in enumerate(texts)}
    for r in byte_pairs.round_trip_digests(table).collect():
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert byte_pairs.round_trip_digests(table.limit(0)).count() == 0
