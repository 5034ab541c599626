"""Runs of repeated words against a search with every period. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from chronolake.llm import periodic_runs

DOCS = "doc_id long, text string, runs int, collapsed string"


def runs_by_every_period(words, least_words, least_repeats):
    found = set()
    for period in range(1, len(words) // least_repeats + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for at, same in enumerate(equal):
            if same:
                continue
            length = at - start + period
            inside = words[start : start + length]
            smallest = all(any(inside[k] != inside[k + p] for k in range(length - p)) for p in range(1, period))
            if length >= max(least_words, least_repeats * period) and smallest:
                found.add((start, length, period))
            start = at + 1
    return sorted(found)


def looping_words(rng, letters):
    words = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 60))]
    for _ in range(rng.randrange(3)):
        root = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 12))]
        at = rng.randrange(len(words))
        words[at:at] = (root * 12)[: rng.randrange(1, 80)]
    return words


@pytest.mark.parametrize("least", [(24, 3), (6, 3), (9, 4), (1, 5)])
def test_runs_equal_a_search_with_every_period(least):
    rng = random.Random(5)
    finder = periodic_runs.RunFinder(*least)
    found = 0
    for _ in range(400):
        words = looping_words(rng, rng.choice([1, 2, 3, 5]))
        runs = finder.runs(words)
        found += len(runs)
        assert runs == runs_by_every_period(words, *least)
    assert found > 100


def test_longest_lyndon_words_repeat_as_defined():
    rng = random.Random(9)
    for _ in range(300):
        letters = [rng.randrange(3) for _ in range(rng.randrange(1, 40))]
        known = sorted(set(letters))
        letters = [known.index(letter) for letter in letters]
        n = len(letters)
        longest = [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]
        expected = set()
        for i, length in enumerate(longest):
            word, times = letters[i : i + length], 1
            if letters[max(0, i - length) : i] == word and longest[i - length] == length:
                continue
            while letters[i + times * length : i + (times + 1) * length] == word and longest[i + times * length] == length:
                times += 1
            if times > 1:
                expected.add((i, length, times))
        assert set(periodic_runs.repeated_lyndon_words(letters)) == expected


def test_report_of_odd_documents(spark):
    rng = random.Random(2)
    texts = [" ".join(w.decode() + "é" for w in looping_words(rng, 3)) for _ in range(40)]
    texts += [None, "", " \n", "x " * 50_000, texts[0], "a b\x0bc d"]
    rows = [(i, text, 0, "clash") for i, text in enumerate(texts)] + [(3, texts[3], 0, "clash"), (None, texts[4], 0, None)]
    found = periodic_runs.run_report(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[4 if row["doc_id"] is None else row["doc_id"]] or "").encode().split()
        runs = [(0, 50_000, 1)] if len(words) == 50_000 else runs_by_every_period(words, 24, 3)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row["n_words"], row["n_runs"]) == (len(words), len(runs))
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        kept = b" ".join(word for i, word in enumerate(words) if i not in dropped)
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None, None, None))
        assert (row["start"], row["length"], row["period"]) == most
        assert row["exponent_milli"] == (1000 * most[1] // most[2] if runs else None)
    assert periodic_runs.run_report(spark.createDataFrame([], DOCS)).count() == 0


def test_fewer_than_three_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.RunFinder(24, 2)
