"""Corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinetaste.llm import bpe, huffman, packing, pii, quality_rules, simhash, substrings, syncmers, tokens, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, fingerprint int, kept int, words int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "on", "ed", "ul"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


BASE = prose(1, 200)
#: Odd rows: null and blank texts, a null id, copies, a repeated row, blanks of all kinds, a long text.
TEXTS = [
    None, "", "  \n\t ", "one", BASE, BASE, BASE.replace(" ", "  ", 3), prose(2, 120) + " " + BASE[:700],
    "Menu | Home | About | Login\nAll rights reserved.\n" + prose(3, 90) + ".", "no no no no " * 40,
    "é ß 中文 👍🏽   x\n\n y  <|endoftext|> z", prose(4, 6000), "tail \n", "ends with spaces   ",
]
ROWS = [(i, t, "clash", 1, 2, 3) for i, t in enumerate(TEXTS)] + [(4, BASE, "clash", 1, 2, 3), (None, BASE, "x", 1, 2, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures_equal_a_plain_count(docs, nothing):
    for r in quality_rules.quality_rules(docs).collect():
        text = r.row.text or ""
        words = WORD.findall(text)
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    assert quality_rules.quality_rules(nothing).count() == 0


def test_quality_removes_furniture_and_keeps_prose(docs):
    found = {r.row.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    assert found[8].kept and found[8].clean_text == prose(3, 90) + "."
    assert found[4].kept and found[4].clean_text == BASE


def test_quality_rejects_documents_that_lose_too_much(spark):
    shouting = " ".join(w.upper() + "!!!" for w in prose(5, 60).split())
    df = spark.createDataFrame([(shouting,), (shouting + "\n" + prose(6, 400),)], "text string")
    assert [r.kept for r in quality_rules.quality_rules(df).orderBy("n_words").collect()] == [False, True]


def test_simhash_bits_and_groups(docs, nothing):
    def plain(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    prints = {(i, plain(t)) for i, t, *_ in ROWS}
    assert {(r.id, r.fingerprint % (1 << 64)) for r in found} == prints
    group = {i: {i} for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2:
                    group[i] |= group[j]
    for r in found:
        assert r.component_id == min(x for x in group[r.id] if x is not None)
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_row_stays_of_each_group(docs):
    kept = simhash.first_of_groups(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 3, 4, 7, 8, 9, 11} <= set(ids) and not {1, 2, 5, 6, None} & set(ids)


def test_chains_of_near_fingerprints_are_one_component(spark):
    chain = [((1 << n) - 1,) for n in range(0, 61, 2)] + [((1 << 63) - 1 - (0b10101 << 30),)]
    links = simhash.close_pairs(spark.createDataFrame(chain, "fp long"), 2)
    from cinetaste.llm.tables import connected_components

    found = connected_components(links).collect()
    assert {r.node for r in found} == {c[0] for c in chain[:-1]} and {r.component for r in found} == {0}


def test_words_encode_like_whole_texts(spark):
    texts = [t for t in TEXTS if t] + ["a\n  b", " a", "a ", "a   \t b", "  <|endoftext|>", "x \x1c y", "　 x", "ΣΑΣ ß"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole, encode = tokens.load(tokenizer(name)), tokens.encoder(tokenizer(name))
        found = df.select("doc_id", tokens.words(F.col("text")).alias("words")).toArrow().combine_chunks()
        ids = tokens.joined_ids(found["words"].chunk(0), encode, tokens.Known(200), slice_words=70)
        for i, own in zip(found["doc_id"].to_pylist(), ids):
            assert own.tolist() == whole.encode(texts[i], add_special_tokens=False).ids


@pytest.mark.parametrize("most_words", [0, 5, 1_000_000])
def test_bpe_round_trip_with_tables_of_any_size(docs, nothing, most_words):
    path = tokenizer("byte_bpe_50k.json")
    whole = tokens.load(path)
    coded = bpe.bpe_encoded(docs, path, most_words=most_words)
    found = coded.select("id", "ids", bpe.bpe_decoded(F.col("ids"), path).alias("text"), bpe.digest_of_ids(F.col("ids")).alias("d"))
    own = sorted((str(r.id), np.frombuffer(r.ids, tokens.IDS).tolist(), r.text, r.d) for r in found.collect())
    ids = [whole.encode(t or "", add_special_tokens=False).ids for _, t, *_ in ROWS]
    assert own == sorted((str(r[0]), x, r[1] or "", hashlib.sha256(",".join(map(str, x)).encode()).hexdigest())
                         for r, x in zip(ROWS, ids))
    assert bpe.bpe_encoded(nothing, path, most_words=most_words).count() == 0


def test_packing_covers_every_token_once(docs, nothing):
    path = tokenizer("word_bpe_49k.json")
    pieces = packing.packed(docs.where("doc_id <> 4"), path, group_tokens=3000).toPandas()
    whole = tokens.load(path)
    for key, own in pieces.sort_values("start").groupby("id"):
        ids = np.frombuffer(b"".join(own.ids), tokens.IDS).tolist()
        assert ids == whole.encode(TEXTS[key] or "", add_special_tokens=False).ids + [1]
        assert (own.doc_tokens == len(ids)).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    open_windows = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()
        open_windows += own.length.sum() != own.window.iloc[0]
    assert open_windows <= 3  # one per task
    assert packing.packed(nothing, path).count() == 0


def test_step_groups_are_balanced():
    steps = packing.balanced([2048] * 30 + [512] * 8, 8192)
    loads = Counter()
    for length, step in zip([2048] * 30 + [512] * 8, steps):
        loads[step] += length
    assert max(loads.values()) - min(loads.values()) <= 2048


@pytest.mark.parametrize("n_ids", [1, 2, 300, 40000])
def test_huffman_bits_round_trip(n_ids):
    ids = np.minimum(np.random.default_rng(n_ids).pareto(0.5, 5000).astype(np.int64), n_ids - 1).astype("<u2")
    lengths = huffman.code_lengths(np.bincount(ids, minlength=1 << 16), 17)
    assert lengths.max() <= 17 and (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
    bits, offsets = huffman.to_bits(ids, lengths, huffman.canonical_codes(lengths), 64)
    assert (huffman.from_bits(bits, offsets, lengths, 64, len(ids)) == ids).all()


def test_code_lengths_are_limited():
    counts = np.array([1 << k for k in range(20)])
    assert huffman.code_lengths(counts, 20).max() == 19
    assert huffman.code_lengths(counts, 6).max() == 6


def test_token_files_hold_documents_in_order(spark, docs, nothing, tmp_path):
    path = tokenizer("byte_bpe_50k.json")
    huffman.write_ids(huffman.encoded(docs, path), str(tmp_path / "ids"), block=100, file_ids=4000)
    found = huffman.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r.id for r in found] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    at, whole = 0, tokens.load(path)
    for r in found:
        ids = np.frombuffer(r.ids, tokens.IDS).tolist()
        text = BASE if r.id is None else TEXTS[r.id]
        assert r.start == at and ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        at += len(ids)
    huffman.write_ids(huffman.encoded(nothing, path), str(tmp_path / "none"))
    assert huffman.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_personal_data_equals_plain_patterns(spark, nothing):
    # Addresses, numbers and keys made up for this test.
    texts = ["write a@b.co_x@y.zz or é@a.b.c, 1.2.3.4.5.6.7.8 and 300.1.1.1", "4111 1111 1111 1111 not 4111 1111 1111 1112",
             "+41 (0)79 123-45-67 x +1 2", "password=abc123def456ab99 then token = \"5f5f5f5f5f5f5f5f5f5f\"", None, "", "a" * 50000, "1-" * 20000]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(p or 256) <= 255 for p in value.split(".")) if kind == "ip" else 0,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i int, text string, found int")
    found = pii.personal_data(df).select(
        "row.i", pii.as_list(F.col("found"), plain).alias("strict"), pii.masked(F.col("row.text"), F.col("found")).alias("masked")).collect()
    for r in found:
        spans = [(k, m.span()) for k, p in plain.items() for m in re.finditer(p, texts[r.i] or "") if holds(k, m[0])]
        assert r.strict == ",".join(f"{k}:{a}:{b}" for k, (a, b) in spans)
    masked = {r.i: r.masked for r in found}
    assert masked[3] == 'password=<secret> then token = "<secret>"' and masked[4] is None and masked[5] == ""
    assert pii.personal_data(nothing).count() == 0


def test_values_after_a_name_are_secrets_whatever_they_look_like(spark):
    # Passwords, keys and numbers made up for this test.
    hidden = {
        'password = "Tr0ub4dor"': 'password = "<secret>"', 'secret="9f8e7d6c5b"': 'secret="<secret>"',
        "pwd=P@ssw0rd!2024, ok": "pwd=<secret>, ok", 'api_key = "correcthorsebatterystaple"': 'api_key = "<secret>"',
        "SSN: 123-45-6789": "SSN: <secret>", "passport number X1234567.": "passport number <secret>.",
        '{"password": "four words of é", "user": "b"}': '{"password": "<secret>", "user": "b"}',
        "SECRET_KEY_PROD=x": "SECRET_KEY_PROD=<secret>", "pwd=P@12345678901234 z": "pwd=<secret> z"}
    plain = ["the secret garden", "Author: John Smith", "pass the salt", 'password=""', "className = foo", "a token of love"]
    texts = [*hidden, *plain]
    keys = [f'{prose(i, 30)} token = "{hashlib.sha1(b"%d" % i).hexdigest()}" then {10**15 + i}' for i in range(300)]
    for others in ([], keys):
        df = spark.createDataFrame([(t,) for t in texts + others], "text string")
        found = dict(pii.personal_data(df).select("row.text", pii.masked(F.col("row.text"), F.col("found"))).collect())
        assert {t: found[t] for t in texts} == hidden | {t: t for t in plain}
        assert all(found[t].count("<secret>") == 1 for t in others)


def test_labelers_that_agree_outvote_a_poor_one():
    rows = [((1, 1, -1), (1,), 40), ((-1, -1, 1), (0,), 60), ((1, 1, 1), (1,), 10), ((-1, -1, -1), (0,), 20)]
    model = pii.train(rows, ["f"])
    assert model["prior"][0] + model["f"][1] > 0 > model["prior"][0] + model["f"][0]


def test_copied_passages_equal_a_plain_search(docs, nothing):
    found = substrings.without_copied_passages(docs, window=20, run=6).collect()
    assert len(found) == len(ROWS)
    blocks = [(i, " ".join(w[j:j + 20])) for i, t, *_ in ROWS for w in [WORD.findall(t or "")] for j in range(len(w) - 19)]
    first = {}
    for i, block in blocks:
        first[block] = min(first.get(block, 1 << 63), 1 << 62 if i is None else i)
    for r in found:
        words, own = WORD.findall(r.row.text or ""), 1 << 62 if r.row.doc_id is None else r.row.doc_id
        gone = {k for j in range(len(words) - 19) if first[" ".join(words[j:j + 20])] < own for k in range(j, j + 20)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert WORD.findall(r.clean_text or "") == [w for k, w in enumerate(words) if k not in gone]
        assert gone or r.clean_text == r.row.text
    assert substrings.without_copied_passages(nothing).count() == 0


def test_syncmers_do_not_depend_on_what_stands_around():
    own = syncmers.anchors(BASE)
    assert syncmers.as_text(own) == syncmers.as_text(syncmers.anchors(BASE)) and syncmers.likeness(own, own) == 1
    assert syncmers.likeness(own, syncmers.anchors(prose(7, 30) + " " + BASE)) > 0.7
    assert syncmers.likeness(own, syncmers.anchors(prose(8, 200))) < 0.3
    assert len(syncmers.anchors(None)) == len(syncmers.anchors("short")) == 1


@pytest.mark.parametrize("buckets", [1, 5])
def test_edited_texts_use_the_next_document(docs, nothing, buckets):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.id: r for r in syncmers.edit_resistance(rows, buckets=buckets).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert found[4].near_next == 1 and found[4].near_edited > 0.5
    assert syncmers.edit_resistance(docs, buckets=buckets).count() == len(ROWS)
    assert syncmers.edit_resistance(nothing).count() == 0


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    total, hits = 0.0, np.zeros(6)
    for tags in np.ndindex(*[2] * 6):
        weight = np.exp(scores @ tags + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
        total, hits = total + weight, hits + weight * np.array(tags)
    assert np.allclose(toxicity.chain_marginals(scores, np.array([6]), moves)[0], hits / total)


def test_long_texts_are_one_chain():
    rng = np.random.default_rng(2)
    sizes, moves = np.array([0, 200, 64, 1, 129]), np.array([[1.0, -2.0], [-1.0, 2.0]])
    scores, go = rng.normal(size=sizes.sum()), np.exp(moves)
    expected, pairs = [], np.zeros((2, 2))
    for own in np.split(scores, np.cumsum(sizes)[:-1]):
        emit = np.stack([np.ones(len(own)), np.exp(own)], axis=1)
        ahead, back = emit.copy(), np.ones_like(emit)
        for t in range(1, len(own)):
            ahead[t] *= ahead[t - 1] @ go
        for t in range(len(own) - 1, 0, -1):
            back[t - 1] = go @ (emit[t] * back[t])
            joint = ahead[t - 1][:, None] * go * emit[t] * back[t]
            pairs += joint / joint.sum()
        expected.extend((ahead * back)[:, 1] / (ahead * back).sum(axis=1))
    found = toxicity.chain_marginals(scores, sizes, moves)
    assert np.allclose(found[0], expected) and np.allclose(found[1], pairs)


def test_rare_insults_are_learned_from_many_labels():
    # "grubble" stands for a common insult and "snark" for a rare one; the texts are made up for this test.
    texts = [prose(i, 12) + (" snark" if i < 24 and i % 2 else " grubble" if i % 2 else "") for i in range(1600)]
    tagger = toxicity.fit(texts, np.arange(1600) % 2, np.ones(1600))
    assert tagger.tag([prose(5000, 6) + " snark " + prose(5001, 6)])[0][6] > 0.5
    assert max(m.max() for m in tagger.tag([prose(i, 40) for i in range(6000, 6050)])) < 0.5


def test_toxicity_is_learned_and_located(spark, nothing):
    # "grubble" and "snark" stand for insults; the texts and labels are made up for this test.
    rng = random.Random(3)
    rows, labels = [(9999, None), (9998, "")], []
    for i in range(400):
        words, bad = prose(1000 + i, 60).split(), i % 4 == 0
        if bad:
            for word in ("grubble", "snark", "grubble"):
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels + [(1, None)], "doc_id long, toxic int")
    found = toxicity.toxicity(docs, known).withColumn("out", toxicity.held_out(F.col("id"))).collect()
    right = [(r.score >= 0.5) == (r.id % 4 == 0) for r in found if r.out and r.id < 400]
    assert len(right) > 40 and sum(right) >= 0.95 * len(right)
    texts = dict(rows)
    spans = {texts[r.id][s.start:s.end] for r in found for s in r.spans}
    assert any("grubble" in s for s in spans) and all(r.score < 0.5 for r in found if not texts[r.id])
    assert toxicity.toxicity(nothing, known).count() == 0
    assert {r.score for r in toxicity.toxicity(docs, known.limit(0)).collect()} == {0.5}


def test_warc_round_trip(spark, tmp_path):
    big = "<p>" + "x" * 2000
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3 b", "small"), (4, "http://a/4", "small"),
            (5, "http://a/5", None), (None, "http://a/6", big), (2, None, big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name in ("one", "two"):
        warc.write_warc(pages.repartition(4), str(tmp_path / name), max_file_bytes=500)
    found = warc.read_warc(spark, str(tmp_path / "one")).collect()
    kinds = sorted((str(r.id), r.record_type, r.refers_to) for r in found)
    assert kinds == [("1", "revisit", 2), ("2", "response", None), ("2", "response", None), ("3", "response", None),
                     ("4", "response", None), ("5", "response", None), ("None", "response", None)]
    for r in found:
        html = (big if r.id in (1, 2, None) else {3: "small", 4: "small", 5: ""}[r.id]).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else html)

    def content(name):
        return b"".join(gzip.decompress(p.read_bytes()) for p in sorted((tmp_path / name).glob("*.warc.gz")))

    assert content("one") == content("two")
    warc.write_warc(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    table = spark.createDataFrame([(r[0], r[1], "en", "s", 0) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == table.columns
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == {4, 7, 8, 11}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), "").count() == 0


def test_slices_hold_every_row_once():
    import pyarrow as pa

    texts = ["a" * 10, None, "b" * 50, "", "c", "d" * 9, "e" * 12]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = [p["text"].to_pylist() for p in substrings.slices(iter([batch, batch.slice(0, 0)]), most=20)]
    assert sum(parts, []) == texts and all(len(p) == 1 or sum(len(t or "") for t in p) <= 20 for p in parts)


def test_a_word_with_the_hash_of_another_is_encoded_itself(spark, tmp_path, monkeypatch):
    path = tokenizer("byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "_hashes", lambda words: np.zeros(len(words), np.int64))
    import pyarrow as pa
    import pyarrow.parquet as pq

    encode = tokens.encoder(path)
    words = [" one", " two"]
    pq.write_table(pa.table({"word": words, "hash": [0, 0], "ids": encode(words)}), tmp_path / "t.parquet")
    assert bpe._lookup(str(tmp_path), path)([" two", " three", " one"]) == encode([" two", " three", " one"])
