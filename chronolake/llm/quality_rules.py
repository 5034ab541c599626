"""Judge documents by how far their make-up diverges from that of their language.

The reference of a language is gathered from all its documents: the shares of
character classes, and of its commonest words. A document is compared with each
reference by Jensen-Shannon distance. Short texts vary widely, so each comparison
starts at a minimum length. A language with too little text for a reference gives
no ground to call its documents divergent. Plain counts of repetition and symbols go beside it.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.batches import keep_rows, map_rows
from chronolake.llm.tables import read_corpus

CLASSES = ("lower", "upper", "digit", "blank", "sentence mark", "symbol", "beyond ASCII")
SYMBOLS = b"#*$%&|<>"
# Words are counted by a hash into so many bins, whatever the vocabulary. A
# common word fills its bin; the rare words that share it add next to nothing.
WORD_BINS = 4096
COMMON_WORDS = 40
# Distinct words of a language that a task holds before it bins them.
HELD_WORDS = 100_000
# A language needs so many words in all to serve as a reference.
LEAST_REFERENCE_WORDS = 2_000


@dataclass(frozen=True)
class Limits:
    """Greatest distances allowed, from 0 to 1, and the words a text needs before each applies."""

    characters: float = 0.3
    words: float = 0.35
    least_words_characters: int = 50
    least_words_words: int = 100


def _class_of(byte: int) -> int:
    c = chr(byte)
    if byte >= 128:
        return 6
    if c.isalpha():
        return 0 if c.islower() else 1
    return 2 if c.isdigit() else 3 if byte <= 32 else 4 if c in ".,;:!?'\"()-" else 5


_CLASS = np.array([_class_of(b) for b in range(256)])


def byte_counts(data: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256)


def class_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(_CLASS, weights=counts, minlength=len(CLASSES))


def word_bins(words: Counter[bytes]) -> Counter[int]:
    bins: Counter[int] = Counter()
    for word, n in words.items():
        bins[zlib.crc32(word) % WORD_BINS] += n
    return bins


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of distribution ``p`` to each row of ``q``."""
    middle = (p + q) / 2

    def part(a: np.ndarray) -> np.ndarray:
        a = np.broadcast_to(a, middle.shape)
        return np.sum(a * np.log2(np.divide(a, middle, out=np.ones_like(middle), where=a > 0)), axis=-1)

    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


@dataclass(frozen=True)
class References:
    """Per language the shares of character classes, the bins of common words and the words' shares."""

    languages: frozenset[str]
    classes: np.ndarray
    bins: np.ndarray
    words: np.ndarray

    def distances(self, classes: np.ndarray, words: Counter[int]) -> tuple[float, float]:
        """Distances to the nearest language, by characters and by common words."""
        total = sum(words.values())
        if not len(self.classes) or not total:
            return 0.0, 0.0
        own = np.array([[words.get(b, 0) for b in row] for row in self.bins.tolist()]) / total
        own = np.hstack([own, 1 - own.sum(axis=1, keepdims=True)])
        return (
            float(distance(classes / classes.sum(), self.classes).min()),
            float(distance(own, self.words).min()),
        )


def gather_references(docs: DataFrame) -> References:
    """Character-class and word counts of each language over all documents.

    A language's counts have a fixed size, and each task adds its own up before
    they are shuffled. Documents without a language count as one of their own.
    """

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(CLASSES)))
        words: dict[str, Counter[bytes]] = defaultdict(Counter)
        bins: dict[str, Counter[int]] = defaultdict(Counter)
        for text, lang in rows:
            data = (text or "").encode("utf-8", "surrogatepass")
            classes[lang or ""] += class_counts(byte_counts(data))
            held = words[lang or ""]
            held.update(data.split())
            if len(held) > HELD_WORDS:
                bins[lang or ""].update(word_bins(held))
                held.clear()
        for lang, found in classes.items():
            bins[lang].update(word_bins(words[lang]))
            yield from ((lang, -1 - i, int(n)) for i, n in enumerate(found) if n)
            yield from ((lang, b, n) for b, n in bins[lang].items())

    counted = map_rows(docs.select("text", "lang"), count, "lang string, bin int, n long")
    table = counted.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages, classes, bins, shares = [], [], [], []
    for lang, own in table.groupby("lang", sort=True):
        words = own[own["bin"] >= 0].sort_values(["n", "bin"], ascending=[False, True])
        total = words["n"].sum()
        if total < LEAST_REFERENCE_WORDS:
            continue
        marks = own[own["bin"] < 0].set_index("bin")["n"].reindex([-1 - i for i in range(len(CLASSES))], fill_value=0)
        common = words.head(COMMON_WORDS)
        share = np.zeros(COMMON_WORDS + 1)
        share[: len(common)] = common["n"] / total
        share[-1] = 1 - share.sum()
        languages.append(lang)
        classes.append(marks.to_numpy() / marks.sum())
        bins.append(np.pad(common["bin"].to_numpy(), (0, COMMON_WORDS - len(common)), constant_values=-1))
        shares.append(share)
    return References(frozenset(languages), np.array(classes), np.array(bins), np.array(shares))


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three which the text holds twice or more."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    total, end = 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            total += at + 3 - max(at, end)
            end = at + 3
    return total


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, character_distance double, word_distance double"
)
KEPT = 6


def judge(text: str | None, lang: str | None, references: References, limits: Limits) -> tuple:
    """The values of MEASURES for one text and its language."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    counts, words = byte_counts(data), data.split()
    n_words, repeats = len(words), repeated_words(words)
    failed = n_words < 50 or 100 * repeats > 50 * n_words
    characters, common = references.distances(class_counts(counts), word_bins(Counter(words)))
    near = (lang or "") not in references.languages or (
        (n_words < limits.least_words_characters or characters <= limits.characters)
        and (n_words < limits.least_words_words or common <= limits.words)
    )
    letters = len(text) - int(counts[9:14].sum() + counts[32])
    symbols = int(counts[list(SYMBOLS)].sum())
    return n_words, letters, symbols, repeated_lines(data), repeats, failed, near and not failed, characters, common


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Every document with its counts, its distances and whether it is kept.

    A document fails outright with fewer than 50 words or with more than half of
    them in repeated runs. Otherwise it is kept if it lies within the limits of
    at least one language, so a wrong language tag does no harm, or if its own
    language has too little text for a reference. A null or empty text has no
    words and fails. Equal rows are judged alike.
    """
    references = gather_references(docs)

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        return ((doc_id, *judge(text, lang, references, limits)) for doc_id, text, lang in rows)

    return map_rows(docs.select("doc_id", "text", "lang"), run, f"doc_id long, {MEASURES}")


def keep_good_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with all their columns."""
    references = gather_references(docs)
    return keep_rows(docs, ["text", "lang"], lambda: lambda text, lang: judge(text, lang, references, limits)[KEPT])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge the whole corpus against its own languages."""
    return judge_documents(read_corpus(spark, root, "documents"))
