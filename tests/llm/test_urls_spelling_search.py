"""Address verdicts, spelling variants and lexical search against plain
computations. All addresses, words and texts are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reelhouse.llm import lexical_search, spelling

LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _plain_spelling(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    holes, near = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            holes[i, w[:i], w[i + 1:]].add(w)
            shorter = w[:i] + w[i + 1:]
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in holes.values():
        for w in group:
            near[w] |= group - {w}
    best = {w: min(near[w], key=lambda o: (-words[o], o)) for w in words if near[w]}
    form = {w: o for w, o in best.items() if words[o] >= 2 * words[w]}
    out = {}
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))
    return out


@pytest.mark.parametrize("task_words", [2, 30, 20_000])
def test_spelling_variants_equal_a_plain_search(spark, task_words):
    """Few letters, so that words have very many variants and repeat letters."""
    draw = random.Random(task_words)
    words = ["".join(draw.choice("aabé") for _ in range(draw.randint(4, 8))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(400)], k=300)) for _ in range(20)]
    texts += ["AAAÀà×÷ aaaàà×÷ AAAàà×÷", None, "", "x" * 300_000 + " " + "aaaaa," * 3]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs, task_words).collect()}
    assert got == _plain_spelling(texts)


def test_spelling_of_an_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def _plain_ranking(docs, items, k):
    terms = lambda text: [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    texts = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    number, total = len(texts), sum(len(t) for _, t in texts)
    holders = Counter(term for _, t in texts for term in set(t))
    out = []
    for item, text in items:
        scores = []
        for doc_id, words in texts:
            counts, m = Counter(words), 100 - 25 + (25 * len(words) * number) // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holders[t] + 1)))
                        * ((1_000_000_000 * counts[t]) // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree, leaf, block", [(40, 4, 2), (8192, 128, 4096)])
def test_ranking_equals_a_plain_one(spark, monkeypatch, tree, leaf, block):
    for name, value in (("TREE", tree), ("LEAF", leaf), ("QUERY_BLOCK", block)):
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(tree)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß9", "日本"]
    text = lambda n: draw.choice(" _-\n").join(draw.choices(vocabulary, weights=[1 / (i + 1) for i in range(63)], k=n)).replace("w1", "W1")
    docs = [(i, text(draw.randint(1, 40))) for i in range(150)] + [(200 - i, "w7 w8 w9") for i in range(30)]  # many ties
    docs += [(300, None), (301, ""), (302, "?!"), (303, "w3 " * 50_000), (None, "w3")]
    items = [(i, text(6)) for i in range(5)] + [(7, "w7 w7 w8"), (8, None), (9, "nowhere")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(3)
    got = lexical_search.ranked_documents(table, spark.createDataFrame(items + items[:1], "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == _plain_ranking(docs, items, 7)


def test_ranking_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some words")], f"{i} long, text string") for i in ("doc_id", "item_id"))
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
