"""Find the stretches of a text that repeat themselves, and cut them down to one repeat.

A run is a stretch of words with a smallest period, as long as it can be. Every
run consists of repeats of a Lyndon word (one that sorts before all its proper
ends) in one of two orders of the words: any order, or its reverse. The first
phase of Baier's suffix sorter groups the places of a text by the longest Lyndon
word that starts there, so equal Lyndon words that follow each other show up as
neighbours of one group. Compared with the words before and after them, they
extend to whole runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows
from chronolake.llm.word_hashes import WordHashes, window_hashes

# Runs of interest have at least so many words and so many repeats of their period.
LEAST_WORDS = 24
LEAST_REPEATS = 3

RUN = "struct<start:long,length:long,period:long>"


def repeated_lyndon_words(letters: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, times) of each stretch in which a longest Lyndon word follows itself.

    ``letters`` are numbers from 0, each of which occurs. Groups of places are
    taken from the highest down. The places of a group are done then: the word
    that starts there cannot grow any more. Each stretch of them is added to the
    word of the last place before it that isn't done, which moves that place
    into a higher group, above its old one by the number of repeats.
    """
    n = len(letters)
    # Places count from 1. The ends of the text belong to no group.
    group = [-1, *letters, -2]
    before = list(range(-1, n + 1))
    top = max(letters) + 1
    places: list[list[int]] = [[] for _ in range(top)]
    for at, letter in enumerate(letters, 1):
        places[letter].append(at)
    lengths = [1] * top
    below, above = list(range(-1, top - 1)), list(range(1, top + 1))
    current = top - 1
    while current >= 0:
        length = lengths[current]
        grown: dict[tuple[int, int], list[int]] = defaultdict(list)
        for first in places[current]:
            if group[first] != current or group[before[first]] == current:
                continue
            last, after, times = before[first], first, 0
            while group[after] == current:
                after += length
                times += 1
            before[after] = last
            if times > 1:
                yield first - 1, length, times
            if last:
                grown[times, group[last]].append(last)
        places[current] = []
        for (times, old), moved in sorted(grown.items(), reverse=True):
            new, higher = len(lengths), above[old]
            lengths.append(lengths[old] + times * length)
            places.append(moved)
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for at in moved:
                group[at] = new
        current = below[current]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of elements that two arrays have in common from their start."""
    shorter = min(len(a), len(b))
    differs = np.flatnonzero(a[:shorter] != b[:shorter])
    return int(differs[0]) if len(differs) else shorter


def runs_of(words: list[bytes], least_words: int, least_repeats: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words`` that is long enough.

    Repeated Lyndon words end less than a period from the run's own ends, so
    all comparisons together take no longer than the text.
    """
    known: dict[bytes, int] = {}
    letters = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    found = set()
    for ordered in (letters, len(known) - 1 - letters):
        for start, period, times in repeated_lyndon_words(ordered.tolist()):
            least = max(least_words, least_repeats * period)
            if (times + 2) * period <= least:
                continue
            end = start + times * period
            ahead = agreement(letters[end : end + period], letters[end - period : end])
            back = agreement(letters[max(0, start - period) : start][::-1], letters[start : start + period][::-1])
            if back + end - start + ahead >= least:
                found.add((start - back, back + end - start + ahead, period))
    return found


class RunFinder:
    """Finds runs in whole texts, looking closely only where words come back."""

    def __init__(self, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS):
        if least_repeats < 3:
            raise ValueError("runs of fewer than three repeats are not searched")
        self.least_words, self.least_repeats = least_words, least_repeats
        # So many consecutive words of a run stand in it at least twice.
        self.window = least_words - 2 * least_words // least_repeats + 1
        self.hashes = WordHashes()

    def stretches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """The stretches (start, end) of windows that the text has more than once; no run leaves them."""
        hashes = window_hashes(self.hashes.of(words), self.window)
        order = np.argsort(hashes)
        equal = hashes[order[1:]] == hashes[order[:-1]]
        if not equal.any():
            return
        again = np.zeros(len(hashes) + 2, np.int8)
        again[order[1:][equal] + 1] = again[order[:-1][equal] + 1] = 1
        edges = np.flatnonzero(np.diff(again))
        end = start = -1
        for first, last in zip(edges[::2].tolist(), (edges[1::2] + self.window - 1).tolist(), strict=True):
            if first > end:
                if end - start >= self.least_words:
                    yield start, end
                start = first
            end = last
        if end - start >= self.least_words:
            yield start, end

    def runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(start, length, period) of every run, by start and period."""
        if len(words) < self.least_words:
            return []
        return sorted(
            (start + at, length, period)
            for start, end in self.stretches(words)
            for at, length, period in runs_of(words[start:end], self.least_words, self.least_repeats)
        )


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with the first period of every run only. A word stays if no run drops it."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Every document with its runs, and its text without their repeats.

    ``docs`` has doc_id and text. Words are what white space parts. ``runs``
    lists start (word number from 0), length and smallest period of every
    stretch with at least ``least_words`` words and ``least_repeats`` periods.
    ``collapsed`` joins the words by single blanks that are left when of each
    run only the first period stays. Null and empty texts have no runs and an
    empty ``collapsed``. Repeated rows are each answered alike.
    """

    def find(rows: Iterator[tuple]) -> Iterable[tuple]:
        finder = RunFinder(least_words, least_repeats)
        for doc_id, text in rows:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            runs = finder.runs(words)
            listed = [{"start": start, "length": length, "period": period} for start, length, period in runs]
            yield doc_id, len(words), listed, b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")

    return map_rows(docs.select("doc_id", "text"), find, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of the text without them.

    Of runs with equally many repeats the first counts. Its columns are null in
    a document without runs.
    """
    most = F.expr(
        "aggregate(runs, cast(null as struct<start:long,length:long,period:long>), (best, run) -> "
        "if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (
        find_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.start",
            "most.length",
            "most.period",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
            "n_words",
        )
    )
