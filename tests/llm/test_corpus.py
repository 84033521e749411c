"""Corpus operators against plain restatements, on small made-up documents."""

import hashlib
import os
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyboard.llm import (byte_pairs, exact_copies, fingerprints, language, near_copies, packing, personal_data, token_counts,
                            token_files, toxicity)
from tallyboard.llm.tables import Scratch

WORDS = "river stone market window winter garden letter engine forest bridge silver harbour music paper summer".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


LONG = prose(1, 9000)
BASE = prose(2, 120)
#: Made-up texts: null, empty, white space, special strings, repeats, near copies, a very long text.
TEXTS = [None, "", " \n\t ", "one two", "One TWO", BASE, BASE, BASE + " ending", "start " + BASE, prose(3, 120), LONG, LONG,
         "naïve 日本語   🙂🙂  double  spaces\r\n", "<|endoftext|> </s> <s> text", "a" * 3000, "x\x00y", "12345 6.7 it's I'LL"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 7, "g") for i, t in enumerate(TEXTS)] + [(5, BASE, "other", 7, "g")]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, n int, part string").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def scratch(spark, name):
    return Scratch(spark, name)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(spark, docs, none):
    found = exact_copies.find_copies(docs, scratch(spark, "exact")).collect()
    texts = [t or "" for t in TEXTS] + [BASE]
    ids = [*range(len(TEXTS)), 5]
    sizes, last = Counter(texts), {t: max(i for i, u in zip(ids, texts, strict=True) if u == t) for t in texts}
    of = dict(zip(ids, texts, strict=True))
    assert len(found) == len(ids)
    for r in found:
        text = of[r.doc_id]
        assert (r.keep_id, r.group_size, r.text_sha256) == (last[text], sizes[text], hashlib.sha256(text.encode()).hexdigest())
    assert sorted(r.doc_id for r in found if r.kept) == sorted(last.values())
    kept = exact_copies.keep_one(docs, scratch(spark, "exact"))
    assert kept.columns == docs.columns and kept.count() == len(last)
    assert exact_copies.find_copies(none, scratch(spark, "exact")).count() == 0


def test_near_copies(spark, docs, none):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copies(docs, scratch(spark, "near")).collect()
    assert len(found) == len(TEXTS) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    rows = [*sets, 5]
    links = {a: sum(bool(sets[a] and sets[b]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) for b in rows) - bool(sets[a]) for a in sets}
    assert {r.doc_id: r.n_links for r in found} == links
    assert near_copies.near_copies(none, scratch(spark, "near")).count() == 0


def test_passages_in_common_do_not_join_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 4)  # a document of a larger block would be sent to several tasks
    rows = []
    for i in range(40):  # made up: pairs of near copies, each with a short passage of the next pair
        words = [f"w{i}x{k}" for k in range(180)] + [f"p{i}x{k}" for k in range(12)] + [f"p{i + 1}x{k}" for k in range(12)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words, "more"]))]
    tables = scratch(spark, "near")
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), tables).collect()
    assert {r.doc_id: (r.component_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i in range(80)}
    assert spark.read.parquet(f"{tables.folder}/found").count() == 80


@pytest.mark.parametrize("part", [near_copies.PART, 7])
def test_every_link_of_a_large_group_is_counted(spark, monkeypatch, part):
    monkeypatch.setattr(near_copies, "PART", part)
    # Made-up near copies: windows that move along one text, so that only close ones link; every fifth stands twice.
    words = [f"w{i}" for i in range(400)]
    at = [i for i in range(0, 200, 5) for _ in range(1 + (i % 25 == 0))]
    docs = spark.createDataFrame([(i, " ".join(words[a:a + 104])) for i, a in enumerate(at)], "doc_id long, text string")
    found = {r.doc_id: r for r in near_copies.near_copies(docs, scratch(spark, "near")).collect()}
    # Windows of 100 shingles that lie d apart share 100 - d of 100 + d.
    assert {i: r.n_links for i, r in found.items()} == {i: sum(100 * (100 - abs(a - b)) >= 75 * (100 + abs(a - b)) for b in at) - 1 for i, a in enumerate(at)}
    assert {r.component_id for r in found.values()} == {0}


def test_documents_without_an_id_are_kept_once(spark):
    # Made-up documents.
    rows = [(1, BASE), (None, BASE), (None, LONG), (None, LONG), (None, "start " + LONG), (None, None), (2, "one two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    exact = exact_copies.keep_one(docs, scratch(spark, "exact"))
    assert exact.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in exact.collect()) == Counter({*rows} - {(None, BASE)})
    near = [(r.doc_id, r.text) for r in near_copies.keep_one(docs, scratch(spark, "near")).collect()]
    assert len(near) == 4 and {(1, BASE), (2, "one two"), (None, None)} < {*near}


def test_token_files_hold_every_id(spark, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    path = vocabulary("byte_bpe_50k.json")
    once = docs.dropDuplicates(["doc_id"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    token_files.write_token_files(once, path, 0, folder)
    rows = token_files.with_checksum(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)


def test_packing_places_every_id_once(spark, docs, none):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(once, vocabulary("word_bpe_49k.json"), 1, 2048, scratch(spark, "pack")).toPandas()
    for i, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(bytes(x) for x in own.ids) == ids
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 2048
    assert packing.pack(none, vocabulary("word_bpe_49k.json"), 1, 2048, scratch(spark, "pack")).count() == 0


def test_byte_pairs_round_trip(spark, docs):
    from tokenizers import Tokenizer  # the same vocabulary in the other library's format

    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = byte_pairs.with_digests(byte_pairs.encode_and_decode(docs, vocabulary("byte_bpe_50k.tiktoken"))).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        if "<|" not in text:
            assert r.n_tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts(docs, none):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    rows = token_counts.add_token_counts(docs, vocabulary("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}
    assert token_counts.add_token_counts(none, vocabulary("piece_bpe_32k.model")).count() == 0
    for chunk in (7, 1000):  # long texts are cut inside words and between spaces
        cut = token_counts.add_token_counts(docs, vocabulary("piece_bpe_32k.model"), chunk).collect()
        assert sorted(cut) == sorted(rows)


def test_fingerprints_measure_likeness(spark, docs):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, scratch(spark, "fingerprints")).collect()}
    assert rows[10].fingerprint == rows[11].fingerprint and rows[0].fingerprint == rows[1].fingerprint
    assert rows[10].near_edited > 0.3 and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())
    part, whole = " ".join(LONG.split()[:4500]), LONG
    got = spark.createDataFrame([(part, whole)], "a string, b string").select(
        fingerprints.containment(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")))).first()[0]
    assert got > 0.9


def test_personal_data_spans(spark, none):
    # Made-up addresses and numbers.
    text = "write to jo@example.org or +44 20 7946 0958, host 10.0.0.1, card 4111 1111 1111 1111, not 300.1.1.1"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, spans string")
    field = personal_data.train_on(docs)
    found = {r.doc_id: r for r in personal_data.add_spans(docs.select("doc_id", "text"), field).collect()}
    assert {text[int(s.start):int(s.end)] for s in found[1].base} == {"jo@example.org", "+44 20 7946 0958", "10.0.0.1", "4111 1111 1111 1111"}
    assert found[2].base == [] and found[3].spans == []
    masked = personal_data.mask(docs, field)
    assert masked.columns == docs.columns and "jo@" not in masked.where("doc_id = 1").first().text


def test_language_of_held_out_texts(spark):
    # Made-up sentences.
    english = "the house by the river was sold to a young family who wanted the garden".split()
    german = "das haus an dem fluss wurde an eine junge familie verkauft die den garten wollte".split()
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.permutation(w)), lang) for i, (w, lang) in enumerate([(english, "en"), (german, "de")] * 40)]
    docs = spark.createDataFrame([*rows, (100, None, "en"), (101, "123 !?", "de")], "doc_id long, text string, lang string")
    model = language.train_on(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows if i >= 40]) > 0.95
    assert got[100].lang_pred == got[101].lang_pred == "und"


def test_toxicity_ignores_who_is_named():
    # Made-up sentences; every toxic one names the same group.
    mild = [f"the {w} is nice and calm today" for w in WORDS]
    harsh = [f"muslim people are stupid {w} idiots" for w in WORDS]
    texts, toxic = mild + harsh, [0] * len(mild) + [1] * len(harsh)
    free = toxicity.Scorer(toxicity.train(texts, toxic, swap_penalty=0.0))
    held = toxicity.Scorer(toxicity.train(texts, toxic, swap_penalty=10.0))

    def change(scorer):
        return abs(scorer.score("the muslim garden is calm") - scorer.score("the christian garden is calm"))

    assert change(held) <= change(free)
    assert held.score(harsh[0]) > 0.5 > held.score(mild[0])


def test_personal_data_in_a_long_log():
    """Made-up log lines: what is found in a line does not depend on the lines around it."""
    field = personal_data.Field({(kind, "any"): 0.3 for kind in personal_data.KINDS})
    line = "10:31 GET 10.0.7.9 user at ann@mail.example.org, call +44 20 7946 0958 done\n"
    base, spans = personal_data.find_spans(line, field)
    many_base, many = personal_data.find_spans(line * 3000, field)
    assert len(base) == 3 and len(many_base) == 3 * 3000
    middle = 1500 * len(line)
    assert [(s.kind, s.start - middle, s.end - middle) for s in many_base if middle <= s.start < middle + len(line)] == [(s.kind, s.start, s.end) for s in base]
    assert set(many_base) <= set(many)
