"""Whitening, source divergences and MinHash copies against plain restatements, on small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import minhash_copies, source_audit, whitening
from tallyboard.llm.tables import Scratch


def made_up_vectors(rows: int, size: int) -> np.ndarray:
    draw = np.random.default_rng(1)
    return draw.normal(size=(rows, size)) @ np.diag(np.linspace(3, 0.5, size)) @ np.linalg.qr(draw.normal(size=(size, size)))[0]


def test_whitening_equals_a_full_decomposition(spark):
    vectors = made_up_vectors(400, 24)
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0.0), (1001, [None] + [0.0] * 23, 0.0), (1002, [math.nan] * 24, 0.0), (1003, [math.inf] * 24, 0.0)]
    rows += [(2000 + i, vectors[0].tolist(), 1.0) for i in range(50)]  # copies count once in the fit
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x double").repartition(5)
    scratch = Scratch(spark, "whitening")
    x = whitening.rounded(table)
    model = whitening.fit(x, 6, scratch)
    found = {r.vec_id: r for r in whitening.whiten(x, model).collect()}
    assert sorted(found) == [*range(400), *range(2000, 2050)]

    code = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(code, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:6], directions[:, ::-1][:, :6]
    assert model.n == len(fit) and model.identity_error < 1e-9
    np.testing.assert_allclose(model.values, values, rtol=1e-12)
    np.testing.assert_allclose(np.abs(np.sum(model.vectors * directions, axis=0)), 1, rtol=1e-12)
    np.testing.assert_allclose(model.explained, values / np.trace(centred.T @ centred / len(fit)), rtol=1e-12)
    sums = [int(s) for s in fit.sum(axis=0)]
    for i in (0, 7, 399):
        assert int(found[i].deviation) == sum((len(fit) * int(c) - s) ** 2 for c, s in zip(code[i], sums, strict=True))
        expected = (code[i] - fit.mean(axis=0)) @ model.vectors / np.sqrt(values)
        np.testing.assert_allclose(found[i].whitened, expected, atol=1e-8)
    assert found[2000].whitened == found[0].whitened


def test_whitening_without_variance(spark):
    scratch = Scratch(spark, "whitening")
    same = whitening.rounded(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>"))
    assert whitening.fit(same, 4, scratch) is None
    assert whitening.whiten(same, None).count() == 0
    assert whitening.fit(same.limit(0), 4, Scratch(spark, "whitening")) is None
    line = whitening.rounded(spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(5)], "vec_id long, embedding array<double>"))
    assert len(whitening.fit(line, 4, Scratch(spark, "whitening")).values) == 1


@pytest.mark.parametrize("size", [5, 40, 150])
def test_eigenpairs_reach_double_precision(size):
    draw = np.random.default_rng(size)
    root = draw.normal(size=(size, size)) * np.linspace(1, 4, size)
    matrix = root @ root.T
    calls = []
    values, vectors = whitening.leading_eigenpairs(lambda z: calls.append(1) or matrix @ z, size, 5)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
    assert len(calls) < 200


def plain_divergences(rows, min_docs, top):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for lang, source, text in rows]
    texts = [(lang, source, [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]) for lang, source, found in texts]
    out = []
    for lang in {t[0] for t in texts}:
        docs = Counter(t for g, _, found in texts if g == lang for t in set(found))
        kept = [t for t, n in docs.items() if n >= min_docs]
        count = {s: Counter(t for g, u, found in texts if (g, u) == (lang, s) for t in found) for s in {u for g, u, _ in texts if g == lang}}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // total for t in kept}

        of, whole = {s: shares(c) for s, c in count.items()}, shares(sum(count.values(), Counter()))
        for s, p in of.items():
            far = {u: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for u, q in of.items() if u != s}
            own = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t]) for t in kept if count[s][t] and p[t] > whole[t]}
            for part, items, last in (("pair", far, None), ("term", own, top)):
                for rank, (item, v) in enumerate(sorted(items.items(), key=lambda x: (-x[1], x[0].encode()))[:last], 1):
                    out.append((lang, s, part, item, v, rank))
    return sorted(out)


def test_source_divergences(spark, monkeypatch):
    draw = np.random.default_rng(2)
    words = ["Été", "été", "Öl", "a1b", "MINE", "don't", "x", "日本", "stone", "river", "{brace}", "K"]
    rows = [("en" if i % 3 else "fr", f"s{draw.integers(4)}", " ".join(draw.choice(words[:4 + i % 9], 12).tolist())) for i in range(300)]
    rows += [("en", "s1", "stone " * 5000), ("en", "quiet", None), ("en", None, "\x00 12"), (None, "s1", "alone"), (None, "s2", ""), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, source string, text string, docs int, term string").repartition(4)
    for held in (source_audit.HELD, 30):  # a full table is passed on and merged later
        monkeypatch.setattr(source_audit, "HELD", held)
        found = source_audit.divergences(table, Scratch(spark, "audit"), top=3).collect()
        assert sorted(map(tuple, found)) == plain_divergences(rows, 10, 3)
    assert source_audit.divergences(table.limit(0), Scratch(spark, "audit")).count() == 0


def test_probability_is_exact_for_large_counts():
    count, total = np.array([3, 10**15 - 7, 8 * 10**15]), np.array([7, 10**15, 9 * 10**15 - 1])
    assert source_audit.probability(count, total).tolist() == [1 + 10**9 * int(c) // int(t) for c, t in zip(count, total, strict=True)]


def edited_copies(seed: int, copies: int, edits: int) -> list[str]:
    draw = np.random.default_rng(seed)
    base = [f"w{seed}x{k}" for k in range(150)]
    out = [" ".join(base)]
    for c in range(copies):
        words = list(base)
        for k in draw.choice(150, edits, replace=False):
            words[k] = f"new{seed}x{c}x{k}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("part", [minhash_copies.PART, 2500])
def test_minhash_copies(spark, monkeypatch, part):
    monkeypatch.setattr(minhash_copies, "PART", part)  # small parts: large groups are cut
    monkeypatch.setattr(minhash_copies, "VISITORS", 2)
    texts = [None, "", " \t\n", "one two", "One\x0bTWO", "one two three"]
    texts += [t for seed, edits in enumerate([1, 2, 3, 4, 5, 6, 8]) for t in edited_copies(seed, 12, edits)]
    texts += [texts[8], "long " + " ".join(f"p{i}" for i in range(30_000)), "a" * 200_000]
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    docs = spark.createDataFrame([(i, t, 3, "x") for i, t in enumerate(texts)] + [(7, texts[7], 3, "x")], "doc_id long, text string, n int, block string")
    found = minhash_copies.near_copies(docs.repartition(3), Scratch(spark, "minhash")).collect()
    assert len(found) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_minhash_copies_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash_copies.near_copies(docs, Scratch(spark, "minhash")).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(5)
    whole = draw.integers(0, 1 << 63, 1000, dtype=np.uint64)
    bits = [minhash_copies.signature(minhash_copies.minima(s))[1] for s in (whole[:900], whole[100:], whole[450:])]
    planes = np.frombuffer(b"".join(bits), "<u8").reshape(3, 2, -1)
    np.testing.assert_allclose(minhash_copies.estimates(planes, 0, np.array([0, 1, 2])), [1, 0.8, 0.45], atol=0.09)


def test_extra_columns_do_not_reach_the_result(spark):
    docs = spark.createDataFrame([(1, "a b c d e", 5, 9)], "doc_id long, text string, component_id int, kept int")
    assert minhash_copies.near_copies(docs, Scratch(spark, "minhash")).select(F.col("component_id")).first()[0] == 1
