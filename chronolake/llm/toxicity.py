"""Score texts for toxicity with a weighted lexicon learned from labelled documents.

Texts are folded first: look-alike letters and digits used as letters become
plain lower-case letters, so that "1d1ot" or a Cyrillic "idiоt" is found. An
Aho-Corasick automaton then finds every lexicon entry at the start of a word in
one pass. Weights add up, hits inside harmless phrases don't count, and the sum
is set against the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows
from chronolake.llm.tables import read_corpus

# Characters often used in place of a letter, and the letters they stand for.
LOOKALIKES = "0134578@$аеорсухіјѕԁɡοαενικ"
LETTERS = "oieastbasaeopcyxijsdgoaevik"
_FOLD = str.maketrans(LOOKALIKES, LETTERS)
# Phrases in which a lexicon word means no harm.
HARMLESS = ("trash can", "trash bag", "trash bin", "clown fish", "moron pass", "pond scum")
# Bounds of what is learned from: labelled rows of each class, and lexicon entries.
SAMPLE_ROWS = 20_000
MOST_ENTRIES = 20_000
STEM_LETTERS = 4
LONGEST_ENTRY = 16
# A lexicon entry is seen in at least so many and such a share of the toxic
# training texts, so that the words of a few copied texts don't enter, and its
# share of toxic texts is exp(LEAST_WEIGHT) times its share of others.
LEAST_TEXTS = 3
LEAST_SHARE = 0.01
LEAST_WEIGHT = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, and the length-normalised sum at which a text counts as toxic."""

    lexicon: dict[str, float]
    threshold: float
    harmless: tuple[str, ...] = HARMLESS


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


def folded_words(text: Column) -> Column:
    """The distinct words of a text, folded as ``fold`` does."""
    plain = F.translate(F.lower(text), LOOKALIKES, LETTERS)
    return F.array_distinct(F.regexp_extract_all(plain, F.lit(r"([\p{L}\p{M}]+)"), 1))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of at most ``SAMPLE_ROWS`` documents of each class, chosen by a hash of the id.

    Rows held out for testing, those with crc32 of the id divisible by 5, are
    never learned from; neither are rows without a label or an id.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    drawn = F.xxhash64("doc_id")
    sample = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(drawn, "doc_id").limit(SAMPLE_ROWS)
        sample = part if sample is None else sample.unionByName(part)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with the log of how much likelier they are there.

    An entry is the shortest beginning that is as telling as LEAST_WEIGHT asks,
    so that it covers the word's other endings. Counts are of texts that hold a
    word, added over the words that share a beginning.
    """
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    words = rows.select(F.explode(folded_words(F.col("text"))).alias("word"), "toxic").groupBy("word").agg(
        F.sum(F.col("toxic").cast("long")).alias("bad"), F.count("*").alias("all")
    )
    longest = F.least(F.length("word"), F.lit(LONGEST_ENTRY))
    entry = F.explode(F.transform(F.sequence(F.least(F.lit(STEM_LETTERS), longest), longest), lambda n: F.substring(F.col("word"), F.lit(1), n)))
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    telling = (
        words.select(entry.alias("entry"), "bad", (F.col("all") - F.col("bad")).alias("good"))
        .groupBy("entry")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .withColumn("weight", weight)
        .where((F.col("bad") >= max(LEAST_TEXTS, LEAST_SHARE * bad)) & (F.col("weight") >= LEAST_WEIGHT))
        .orderBy(F.desc(F.col("weight") * F.col("bad")), "entry")
        .limit(MOST_ENTRIES)
    )
    found = {r["entry"]: r["weight"] for r in telling.select("entry", "weight").collect()}
    return {e: w for e, w in found.items() if not any(e[:n] in found for n in range(1, len(e)))}


class Scorer:
    """Finds lexicon entries with one automaton over the folded text."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for phrase in model.harmless:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        for entry, weight in model.lexicon.items():
            if entry not in self.automaton:
                self.automaton.add_word(entry, (len(entry), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def strength(self, text: str) -> float:
        """Summed weight of the entries that begin a word, over the square root of the number of words."""
        if not len(self.automaton):
            return 0.0
        text = fold(text)
        hits, harmless = [], []
        for end, (length, weight) in self.automaton.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            if weight:
                hits.append((start, weight))
            else:
                harmless.append((start, end))
        total = sum(w for at, w in hits if not any(a <= at <= b for a, b in harmless))
        return total / max(1, len(text.split())) ** 0.5

    def score(self, text: str) -> float:
        """From 0 to 1; 0.5 at the model's threshold."""
        strength = self.strength(text)
        return strength / (strength + self.model.threshold)


def best_threshold(strengths: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest wrong training rows, halfway between its neighbours."""
    if not len(strengths):
        return 1.0
    values = np.unique(np.concatenate([[0.0], strengths]))
    cuts = np.concatenate([(values[1:] + values[:-1]) / 2, [values[-1] + 1.0]])
    good, bad = np.sort(strengths[toxic == 0]), np.sort(strengths[toxic == 1])
    wrong = (len(good) - np.searchsorted(good, cuts)) + np.searchsorted(bad, cuts)
    return float(cuts[np.argmin(wrong)])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and threshold from the bounded training sample. Without toxic rows nothing is toxic."""
    rows = training_rows(docs, labels)
    model = ToxicityModel(learn_lexicon(rows), 1.0)

    def measure(batch: Iterator[tuple]) -> Iterable[tuple]:
        scorer = Scorer(model)
        return ((scorer.strength(text), toxic) for text, toxic in batch)

    measured = map_rows(rows, measure, "strength double, toxic int").toPandas()
    return ToxicityModel(model.lexicon, best_threshold(measured["strength"].to_numpy(), measured["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document with its score and verdict, from its whole text alone. A null or empty text scores 0."""

    def score(rows: Iterator[tuple]) -> Iterable[tuple]:
        scorer = Scorer(model)
        for doc_id, text in rows:
            value = scorer.score(text or "")
            yield doc_id, value, int(value >= 0.5)

    return map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled documents and score the whole corpus."""
    docs = read_corpus(spark, root, "documents")
    scored = score_toxicity(docs, train(docs, read_corpus(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")
