"""Lexical search, vector clusters and chat formatting against plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetaste.llm import chats, clusters, lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], searches: list[tuple], k: int) -> set[tuple]:
    bags = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    having = Counter(t for _, b in bags for t in b)
    out = set()
    for item in {i for i, _ in searches}:
        asked = {t for i, text in searches if i == item for t in plain_terms(text)}
        scored = []
        for i, bag in bags:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * (10 + 90 * bag.total() * n_docs // n_terms)))
                        for t in asked & set(bag))
            if score > 0:
                scored.append((-score, i is not None, i, score))
        out |= {(item, rank, i, s) for rank, (_, _, i, s) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)}
    return out


@pytest.mark.parametrize("block", [1, 2000])
def test_search_equals_scoring_every_document(spark, block):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ärger", "x1", "ñu", "rare", "中文", *(f"w{i}" for i in range(60))]
    common = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, common, k=rng.randint(1, 80)))) for i in range(900)]
    # Null and blank texts, copies that tie, repeated rows, a null id, one very long text.
    docs += [(900, None), (901, " --- "), (902, docs[5][1]), (903, docs[5][1]), (5, docs[5][1]), (None, docs[5][1]), (904, "OF. the " * 40000)]
    searches = [(1, "The of RARE"), (2, docs[5][1]), (3, None), (4, "unknown"), (5, "w3, w3 w9"), (5, "x1"), (None, "中文 the")]
    a = spark.createDataFrame(docs, "doc_id long, text string").withColumn("search", F.lit("clash")).repartition(5)
    b = spark.createDataFrame(searches, "item_id int, text string").withColumn("id", F.lit("clash"))
    found = lexical_search.ranked(a, b, k=7, block=block).collect()
    assert {tuple(r) for r in found} == plain_search(docs, searches, 7)
    assert lexical_search.ranked(a.limit(0), b).count() == 0 and lexical_search.ranked(a, b.limit(0)).count() == 0


def test_early_stop_reads_only_the_top_of_long_lists(spark):
    n = 5000
    batch = spark.createDataFrame([(i, 10, [0, 1], [1 + (i == 7) * 50, 1]) for i in range(n)],
                                  "id long, n long, terms array<int>, counts array<long>").toArrow().combine_chunks().to_batches()[0]
    index = lexical_search.Postings(batch, np.array([5000, 1]), n, 10 * n)
    at, score = index.top(np.array([0]), 1, 1, step=1)
    assert at.tolist() == [7] and score[0] == index.adds[0]


def test_terms_of_a_text_cut_into_parts():
    text = ("Ab,c é" * 50).encode()
    assert [t for some in lexical_search.terms(text, 7) for t in some] == [t.encode() for t in plain_terms(text.decode())]


def plain_clusters(rows: list[tuple], k: int, rounds: int):
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((p for p in points if p[0] is not None), key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p for _, p in first[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        for n in set(own):
            mine = [p for (_, p), o in zip(points, own) if o == n]
            centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    return Counter((i, nearest(p)[1], nearest(p)[0]) for i, p in points), centroids


def test_clusters_equal_plain_integer_k_means(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(rng.choice([-1, 0, 1]), .2) for _ in range(4)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1.0, None, 0.0, 0.0]), (403, [float("nan")] * 4), (404, [float("inf"), 0.0, 0.0, 0.0]),
             (None, [0.1] * 4), rows[0], rows[0], (405, rows[1][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(3)
    found, centroids = clusters.clustered(df, k=6, width=4)
    expected, theirs = plain_clusters(rows, 6, 3)
    assert Counter(map(tuple, found.collect())) == expected and centroids.tolist() == theirs
    few, centroids = clusters.clustered(df.limit(0), width=4)
    assert few.count() == 0 and len(centroids) == 0
    with pytest.raises(Exception, match="use fewer steps"):
        clusters.clustered(spark.createDataFrame([(1, [1e7] * 4), (2, [0.0] * 4)], "vec_id int, embedding array<double>"), width=4)


#: A tree with three branches, one of one message, one whose parent is missing, and a null tree.
MESSAGES = [
    (1, 1, None, "user", "hi", None), (1, 2, 1, "assistant", "a", .2), (1, 3, 1, "assistant", "b", .9),
    (1, 4, 3, "user", "more", .5), (1, 5, 4, "assistant", "c </turn> ### x", .1), (1, 6, 4, "assistant", "", .8),
    (2, 1, None, "user", None, 1.0), (3, 9, 77, None, "lost parent", None), (None, 1, None, "user", "n", None),
    (None, 2, 1, "assistant", "m", None), (None, 2, 1, "assistant", "m", None), (4, None, 1, "user", "no id", None),
]


@pytest.mark.parametrize("gathered", [0, 3, 200])
def test_branches_of_reply_trees(spark, gathered):
    df = spark.createDataFrame(MESSAGES, "tree int, id int, parent int, role string, text string, score double").withColumn(
        "chat", F.lit("clash")).repartition(4)
    rows = {(m[0], m[1]): m for m in MESSAGES}
    leaves = set(rows) - {(m[0], m[2]) for m in MESSAGES}
    expected = {}
    for tree, leaf in leaves:
        path, at = [], (tree, leaf)
        while at in rows:
            path.append(at)
            at = (tree, rows[at][2]) if rows[at][2] is not None else None
        expected[tree, leaf] = [(m[3] or "", m[4] or "") for p in reversed(path) for m in MESSAGES if m[:2] == p]
    found = chats.conversations(df, df, keep=None, gathered=gathered).select(
        "tree", "leaf", chats.turns(F.col("chat")).alias("turns"), chats.learned_text(F.col("chat"), F.col("loss")).alias("learned")).collect()
    assert {(r.tree, r.leaf): [tuple(t) for t in r.turns] for r in found} == expected and len(found) == len(expected)
    assert all(r.learned == "".join(t for role, t in expected[r.tree, r.leaf] if role == "assistant") for r in found)
    best = chats.conversations(df, df, gathered=gathered).where("tree = 1").collect()
    assert [r.leaf for r in best] == [6]
    assert chats.conversations(df.limit(0), df.limit(0)).count() == 0


def test_long_conversations_and_circles(spark):
    chain = spark.range(1, 700).selectExpr("1 as tree", "id", "id - 1 as parent", "null as score", "'user' as role", "string(id) as text")
    found = chats.conversations(chain, chain).select(chats.turns(F.col("chat"))["text"].alias("texts")).collect()
    assert [r.texts for r in found] == [[str(i) for i in range(1, 700)]]
    circle = spark.createDataFrame([(1, 1, 2, None), (1, 2, 1, None), (1, 3, 1, None)], "tree int, id int, parent int, score double")
    with pytest.raises(ValueError, match="circle"):
        chats.branches(circle)


def test_control_strings_come_back(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(["</turn>", "</turn", ">", "\\", "###", " ", "#", "\n", "x", "é"], k=rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chats.escaped(F.col("t")).alias("e"))
    assert df.where((chats.unescaped(F.col("e")) != F.col("t")) | F.contains("e", F.lit("</turn>")) | F.contains("e", F.lit("### "))).count() == 0


def test_digests_of_plain_conversations(spark):
    # Made up chat turns: one out of order, one without a place, two that share one.
    rows = [(1, 1, "assistant", "two"), (1, 0, "user", "one"), (1, None, "system", None), (2, 3, "user", "b"), (2, 3, "assistant", "z")]
    found = {r.conv_id: r for r in queries.formatted_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    one, two = "system\n\nuser\none\nassistant\ntwo\n", "assistant\nz\nuser\nb\n"
    assert [(found[i].n_turns, found[i].turns_sha256) for i in (1, 2)] == [
        (n, hashlib.sha256(s.encode()).hexdigest()) for n, s in ((3, one), (2, two))]
    assert (found[1].loss_chars, found[1].loss_sha256) == (3, hashlib.sha256(b"two").hexdigest())
