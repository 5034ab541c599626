"""Repeated passages against a scan of all windows in order. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from chronolake.llm.repeated_passages import COVERS, Anchors, remove_repeated_passages

DOCS = "doc_id long, text string, node int, kept string"


def test_covers_have_every_distance():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_equal_windows_share_an_anchor_at_the_same_place():
    for window in (1, 2, 5, 20, 50):
        anchors = Anchors(window)
        places = set(anchors.places(np.arange(400)).tolist())
        for a in range(anchors.period):
            for b in range(60):
                inside = range(window - anchors.length + 1)
                assert any(a + k in places and b + k in places for k in inside)


def kept_by_scan(texts, window):
    """Per text its number of words and what is left, the windows of all texts being taken in order."""
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                covered.update(range(start, start + window))
            seen.add(passage)
        out.append((len(words), b" ".join(w for i, w in enumerate(words) if i not in covered).decode()))
    return out


def passages(rng):
    def some(n, letters=4000):
        return [f"W{rng.randrange(letters)}é" for _ in range(n)]

    shared = [some(n) for n in (19, 20, 21, 40, 90)]
    texts = []
    for _ in range(120):
        words = some(rng.choice([0, 3, 25, 60, 200]))
        for passage in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[rng.randrange(3) :]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    texts += [texts[7], texts[7].replace(" ", "  "), texts[9].upper(), None, "", " \n", "again " * 30_000, " ".join(some(300, 2))]
    return texts


@pytest.mark.parametrize("window", [20, 5])
def test_kept_words_equal_a_scan_in_order(spark, window):
    texts = passages(random.Random(window))
    rows = [(i, text, 0, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark, docs, window).collect()}
    assert len(found) == len(rows)
    removed = 0
    for i, (n_words, kept) in enumerate(kept_by_scan(texts, window)):
        assert (found[i]["n_words"], found[i]["kept"]) == (n_words, kept)
        assert found[i]["n_removed"] == n_words - len(kept.split())
        removed += found[i]["n_removed"] > 0
    assert removed > 30


def test_rows_without_an_id_come_last_and_equal_rows_count_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (5, text), (5, text), (6, text + " more"), (7, "short"), (None, None)]
    found = remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r["doc_id"] or 0, r["kept"]) for r in found)
    assert kept == [(0, ""), (0, ""), (5, text), (5, text), (6, "more"), (7, "short")]
    assert remove_repeated_passages(spark, spark.createDataFrame([], DOCS)).count() == 0
