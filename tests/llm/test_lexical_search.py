"""Ranked documents against scores of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from chronolake.llm import lexical_search

DOCS = "doc_id long, text string, score long, length string"
TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [term.translate(LOWER) for term in TERMS.findall(text or "")]


def ranked_by_all_pairs(rows, items, top):
    docs = [(doc_id, terms(text)) for doc_id, text in rows if terms(text)]
    n_docs, n_words = len(docs), sum(len(own) for _, own in docs)
    holders = Counter(term for _, own in docs for term in set(own))
    out = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, own in docs:
            uses, score = Counter(own), 0
            length = 100 - 50 + (50 * len(own) * n_docs) // n_words
            for term in set(terms(text)):
                if uses[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * uses[term] // (1000 * uses[term] + 20 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        found = sorted(scored)[:top]
        out += [(item_id, rank, None if unnamed else doc_id, -score) for rank, (score, unnamed, doc_id) in enumerate(found, 1)]
    return out


@pytest.fixture
def rows():
    rng = random.Random(4)

    def some(n):
        return " ".join(f"{rng.choice('wWé')}{int(400 ** rng.random())}" for _ in range(n))

    texts = [some(rng.choice([1, 5, 40, 300])) for _ in range(500)]
    texts += [texts[3]] * 60 + [None, "", " .\n", "w7 " * 40_000, "w7 W7　x w7-w9"]
    found = list(enumerate(texts))
    rng.shuffle(found)
    return [*found, (None, texts[5]), found[2], found[2]]


@pytest.mark.parametrize("top", [3, 50])
def test_ranks_equal_scores_of_all_pairs(spark, rows, top, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 400)
    rng = random.Random(top)
    items = [(i, " ".join(rng.sample(rows[i][1].split(), min(30, len(rows[i][1].split()))))) for i in range(40) if rows[i][1]]
    items += [items[0], (1, "W9 w9 é3"), (None, "w1"), (50, None), (51, "..."), (52, "nowhere")]
    docs = spark.createDataFrame([(*row, 0, "clash") for row in rows], DOCS).repartition(3)
    found = lexical_search.rank_documents(spark, docs, spark.createDataFrame(items, "item_id long, text string"), top)
    wanted = ranked_by_all_pairs(rows, [i for i in items if i[1]], top)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted, key=repr)


def test_empty_tables_rank_nothing(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "text")], "item_id string, text string")
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(spark, docs, items).collect()] == [("a", 1, 1)]
    assert lexical_search.rank_documents(spark, docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(spark, docs, items.limit(0)).count() == 0
