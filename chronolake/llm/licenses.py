"""Find license notices by an exact set-similarity join of text blocks with notice templates.

A block of a document matches a template when it holds at least a given share
of the template's distinct words, and all that tell it from its relatives. The
template words are ranked by how often the whole corpus uses them, rarest first.
A template with n words that needs m of them must share at least one of its
n - m + 1 rarest with every matching block, so only blocks around those words
are looked at. Each block is found from the rarest template word in it: around a
word, only it and more frequent ones count, and where fewer than m of these
stand near, no block can match. So all matches are found. Where matches overlap,
the one with most words names the license.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows
from chronolake.llm.tables import read_corpus
from chronolake.llm.words import ascii_words

# Phrases that name a license by themselves, in lower case.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Usual wordings of notices, matched by the words they share with a block. Words in
# capitals tell a license from its relatives, and a block must hold them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    *((f"gpl-{n}", f"licensed under the gnu GENERAL public license version {n}") for n in "23"),
    *((f"gpl-{n}", f"redistribute it and or modify it under the terms of the gnu GENERAL public license version {n}") for n in "23"),
    *((f"lgpl-{n.replace(' ', '.')}", f"licensed under the gnu LESSER general public license version {n}") for n in ("2 1", "3")),
    *((f"lgpl-{n.replace(' ', '.')}", f"redistribute it and or modify it under the terms of the gnu LESSER general public license version {n}") for n in ("2 1", "3")),
    ("agpl-3", "licensed under the gnu AFFERO general public license version 3"),
    ("bsd-3", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the MOZILLA public license version 2 0"),
    ("epl-2", "made available under the terms of the ECLIPSE public license 2 0"),
    # The parts of a Creative Commons license are written as one word or as two.
    *(
        ("-".join(["cc-by", *parts]), f"licensed under a creative commons ATTRIBUTION {' '.join(words)} license")
        for parts, spellings in {
            (): [()],
            ("sa",): [("SHAREALIKE",), ("SHARE ALIKE",)],
            ("nd",): [("NODERIVATIVES",), ("NO DERIVATIVES",), ("NODERIVS",)],
            ("nc",): [("NONCOMMERCIAL",), ("NON COMMERCIAL",)],
            ("nc", "sa"): [("NONCOMMERCIAL", "SHAREALIKE"), ("NON COMMERCIAL", "SHARE ALIKE")],
            ("nc", "nd"): [("NONCOMMERCIAL", "NODERIVATIVES"), ("NON COMMERCIAL", "NO DERIVATIVES"), ("NONCOMMERCIAL", "NODERIVS")],
        }.items()
        for words in spellings
    ),
]
# All template words together are sent to every task; this bounds them.
MOST_TEMPLATE_WORDS = 100_000


@dataclass(frozen=True)
class Template:
    """A label, its words in order, whether they must stand consecutively, and those that a block must hold."""

    label: str
    words: tuple[bytes, ...]
    phrase: bool
    telling: frozenset[bytes] = frozenset()


def templates(phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> list[Template]:
    """The templates. Numbers in a notice tell versions apart, as words in capitals do kinds."""
    found = [Template(label, tuple(ascii_words(text)), True) for label, text in phrases.items()]
    for label, text in notices:
        telling = " ".join(word for word in text.split() if word.isupper() or word.isdigit() and word != "0")
        found.append(Template(label, tuple(ascii_words(text)), False, frozenset(ascii_words(telling))))
    if sum(len(t.words) for t in found) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"more than {MOST_TEMPLATE_WORDS} template words")
    return found


def word_frequencies(docs: DataFrame, known: list[Template]) -> dict[bytes, int]:
    """How often the whole corpus uses each word of the templates."""
    wanted = frozenset(word for t in known for word in t.words)

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        total: Counter[bytes] = Counter()
        for (text,) in rows:
            total.update(filter(wanted.__contains__, ascii_words(text or "")))
        return total.items()

    counted = map_rows(docs.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(wanted, 0) | {bytes(r["word"]): r["n"] for r in counted.collect()}


@dataclass(frozen=True)
class Match:
    """A block that matches a notice: how many of its words it holds, from where, and their share."""

    template: int
    n: int
    start: int
    share: float


class BlockIndex:
    """The templates, reached through the rarest of their words."""

    def __init__(self, known: list[Template], frequency: dict[bytes, int], share: float):
        self.known = known
        self.sizes = [len(set(t.words)) for t in known]
        self.need = [max(1, math.ceil(share * size - 1e-9)) for size in self.sizes]
        # For each rare word its templates, each with the words that are at least as frequent.
        self.by_word: dict[bytes, list[tuple[int, frozenset[bytes]]]] = defaultdict(list)
        for i, template in enumerate(known):
            rare_first = sorted(set(template.words), key=lambda w: (frequency[w], w))
            # A phrase needs all its words, so its rarest one is enough.
            prefix = 1 if template.phrase else len(rare_first) - self.need[i] + 1
            for rank, word in enumerate(rare_first[:prefix]):
                self.by_word[word].append((i, frozenset(rare_first[rank:])))
        self.rare = frozenset(self.by_word)

    def matches(self, words: list[bytes]) -> tuple[set[tuple[int, int]], list[Match]]:
        """Places (template, start) of phrases, and the best of overlapping blocks that match notices."""
        places: set[tuple[int, int]] = set()
        blocks: set[Match] = set()
        if self.rare.isdisjoint(words):
            return places, []
        for at, word in enumerate(words):
            for i, counted in self.by_word.get(word, ()):
                template = self.known[i].words
                if self.known[i].phrase:
                    starts = (at - k for k, w in enumerate(template) if w == word)
                    places.update((i, s) for s in starts if s >= 0 and tuple(words[s : s + len(template)]) == template)
                elif len(words) >= self.need[i]:
                    first = max(0, at - len(template) + 1)
                    near = words[first : at + len(template)]
                    if len(counted.intersection(near)) >= self.need[i]:
                        blocks.update(self._blocks_around(i, near, first, at))
        return places, self._best_apart(blocks)

    def _blocks_around(self, i: int, near: list[bytes], first: int, at: int) -> Iterator[Match]:
        """The matching blocks as long as the template, or as the text allows, that hold the word ``at``."""
        template = self.known[i]
        length, wanted = len(template.words), frozenset(template.words)
        for start in range(first, at + 1):
            block = wanted.intersection(near[start - first : start - first + length])
            if len(block) >= self.need[i] and template.telling <= block:
                yield Match(i, len(block), start, len(block) / self.sizes[i])

    def _best_apart(self, blocks: Iterable[Match]) -> list[Match]:
        """Of blocks that overlap, the one with most words, then the largest share, then the first."""
        chosen: list[Match] = []
        for block in sorted(blocks, key=lambda m: (-m.n, -m.share, m.start, m.template)):
            end = block.start + len(self.known[block.template].words)
            if all(end <= m.start or m.start + len(self.known[m.template].words) <= block.start for m in chosen):
                chosen.append(block)
        return chosen


def scan_licenses(
    docs: DataFrame,
    share: float = 0.8,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
) -> DataFrame:
    """Every document with the license phrases and notices that its whole text holds.

    ``labels`` joins the labels of phrases and of notices matched with at least
    ``share`` of their words; ``base_labels`` those of phrases alone. Places are
    word numbers from 0. ``score`` is 1 for a phrase, else the best share, else
    0. A null or empty text has no words and no labels.
    """
    known = templates(phrases, notices)
    index = BlockIndex(known, word_frequencies(docs, known), share)

    def scan(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            words = ascii_words(text or "")
            places, blocks = index.matches(words)
            starts = [start for _, start in places]
            base = {known[i].label for i, _ in places}
            labels = base | {known[m.template].label for m in blocks}
            yield (
                doc_id,
                len(words),
                len(places),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(sorted(base)),
                ",".join(sorted(labels)),
                1.0 if places else max((m.share for m in blocks), default=0.0),
            )

    return map_rows(
        docs.select("doc_id", "text"),
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the whole corpus."""
    return scan_licenses(read_corpus(spark, root, "documents"))
