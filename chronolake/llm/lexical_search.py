"""Rank documents for each text of a query set by the words they share, exactly.

A document is a vector with one impact for each query word that it holds: the
word's weight times how much the document is about it. Its score for an item is
the sum of the impacts of the item's words. Most documents cannot reach an
item's best ones, and their vectors' lengths tell: documents are taken in
buckets from the longest vector down, and by Cauchy and Schwarz no score in a
bucket is above the length of its longest vector times that of the item. Inside
a bucket, an item's weightiest words are added up first, and the length of what
is left of a vector bounds the rest. Only documents that stay possible are
scored in full, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows
from chronolake.llm.tables import read_corpus
from chronolake.llm.words import ascii_words
from chronolake.session import materialize

TOP = 50
# How far, in percent, a document's length counts, and how soon repeats of a word stop adding.
LENGTH_SHARE = 50
SATURATION = 20
# Query words sent to the tasks at a time; a larger query set takes several scans.
BLOCK_WORDS = 200_000
BUCKET_DOCS = 2_048
# Share of documents, those with the longest vectors, that set the first thresholds.
HEAD = 0.01

VECTOR = "doc_id long, n_words long, terms array<int>, uses array<int>"


@dataclass
class Corpus:
    """What scores need to know of all documents: their number, their words and the weight of each query word."""

    docs: int
    words: int
    weights: np.ndarray

    def impacts(self, terms: np.ndarray, uses: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * n_words * self.docs // self.words
        return self.weights[terms] * (1_000_000_000 * uses // (1000 * uses + SATURATION * length))


def query_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The distinct items that have a text, in blocks of bounded size."""
    texts = items.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    words = texts.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = math.ceil(words / BLOCK_WORDS)
    for block in range(blocks):
        yield texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()


def word_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document that has words, with their number and the uses of those that have a number."""

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            words = ascii_words(text or "")
            if words:
                found = [(numbers[word], n) for word, n in Counter(words).items() if word in numbers]
                yield doc_id, len(words), [term for term, _ in found], [n for _, n in found]

    return map_rows(docs.select("doc_id", "text"), count, VECTOR)


def weigh(vectors: DataFrame, n_terms: int) -> Corpus:
    """Count documents and words, and weigh each query word by the documents that hold it."""

    def holders(rows: Iterator[tuple]) -> Iterable[tuple]:
        total = np.zeros(n_terms, np.int64)
        for (terms,) in rows:
            total[terms] += 1
        return ((term, int(total[term])) for term in np.flatnonzero(total).tolist())

    docs, words = vectors.agg(F.count("*"), F.sum("n_words")).first()
    found = map_rows(vectors.select("terms"), holders, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    held = np.zeros(n_terms, np.int64)
    for term, n in found.collect():
        held[term] = n
    weights = [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in held.tolist()]
    return Corpus(docs, words or 1, np.array(weights, np.int64))


def with_length(vectors: DataFrame, corpus: Corpus) -> DataFrame:
    """Add ``length``, that of the impact vector; documents without impacts are left out."""

    def measure(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, n_words, terms, uses in rows:
            if terms:
                impacts = corpus.impacts(np.array(terms), np.array(uses, np.int64), np.int64(n_words)).astype(float)
                if length := math.sqrt(impacts @ impacts):
                    yield doc_id, n_words, terms, uses, length

    return map_rows(vectors, measure, f"{VECTOR}, length double")


class Bucket:
    """Impact vectors of similar length, with the documents of each word side by side."""

    def __init__(self, rows: list[tuple], corpus: Corpus):
        self.ids = np.array([row[0] or 0 for row in rows], np.int64)
        self.unnamed = np.array([row[0] is None for row in rows])
        self.lengths = np.array([row[4] for row in rows])
        sizes = [len(row[2]) for row in rows]
        terms = np.concatenate([row[2] for row in rows]).astype(np.int64)
        uses = np.concatenate([row[3] for row in rows]).astype(np.int64)
        impacts = corpus.impacts(terms, uses, np.repeat(np.array([row[1] for row in rows], np.int64), sizes))
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = np.repeat(np.arange(len(rows)), sizes)[order], impacts[order]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(corpus.weights)))])

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold any of the words, and the impacts."""
        spans = [slice(a, b) for a, b in zip(self.ends[terms].tolist(), self.ends[terms + 1].tolist(), strict=True) if a < b]
        if not spans:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.impacts[s] for s in spans])

    def possible(self, terms: np.ndarray, least: int) -> np.ndarray:
        """The documents whose score can be ``least`` or more, judged by the first half of the words."""
        first = terms[: (len(terms) + 1) // 2]
        docs, impacts = self.postings(first)
        impacts = impacts.astype(float)
        n = len(self.lengths)
        added = np.bincount(docs, impacts, n)
        left = np.maximum(0, self.lengths**2 * (1 + 1e-9) - np.bincount(docs, impacts**2, n))
        return (added + np.sqrt((len(terms) - len(first)) * left)) * (1 + 1e-9) >= least

    def scores(self, terms: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The exact scores of the wanted documents, 0 for others."""
        docs, impacts = self.postings(terms)
        chosen = wanted[docs]
        total = np.zeros(len(self.lengths), np.int64)
        np.add.at(total, docs[chosen], impacts[chosen])
        return total


def best_documents(vectors: DataFrame, queries: list[np.ndarray], corpus: Corpus, least: list[int], top: int) -> DataFrame:
    """(item, doc_id, score): for each item the ``top`` documents that score at least ``least``.

    ``queries`` has each item's word numbers, the weightiest first.
    """

    def search(rows: Iterator[tuple]) -> Iterable[tuple]:
        bars = list(least)
        # Per item: score, whether the id is null, and id of the best documents so far.
        best = [np.empty((3, 0), np.int64) for _ in queries]
        while part := list(islice(rows, BUCKET_DOCS)):
            longest = part[0][4] * (1 + 1e-9)
            alive = [i for i, terms in enumerate(queries) if len(terms) and longest * math.sqrt(len(terms)) >= bars[i]]
            if not alive:
                break
            bucket = Bucket(part, corpus)
            for i in alive:
                possible = bucket.possible(queries[i], bars[i])
                if not possible.any():
                    continue
                scores = bucket.scores(queries[i], possible)
                at = np.flatnonzero(scores >= bars[i])
                both = np.concatenate([best[i], [scores[at], bucket.unnamed[at], bucket.ids[at]]], axis=1)
                best[i] = both[:, np.lexsort((both[2], both[1], -both[0]))[:top]]
                if best[i].shape[1] == top:
                    bars[i] = int(best[i][0, -1])
        for i, found in enumerate(best):
            for score, unnamed, doc_id in found.T.tolist():
                yield i, None if unnamed else doc_id, score

    found = map_rows(vectors.sortWithinPartitions(F.desc("length")), search, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_block(spark: SparkSession, docs: DataFrame, items: list[Row], top: int) -> DataFrame:
    """(item, rank, doc_id, score) for a block of items, ``item`` being an item's place in it."""
    words = [sorted(set(ascii_words(item["text"]))) for item in items]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*words)))}
    vectors = materialize(spark, word_vectors(docs, numbers), "word-vectors")
    corpus = weigh(vectors, len(numbers))
    terms = [np.array([numbers[word] for word in own], np.int64) for own in words]
    queries = [own[np.argsort(-corpus.weights[own], kind="stable")] for own in terms]
    vectors = materialize(spark, with_length(vectors, corpus), "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - HEAD)).first()[0] or 0.0
    head = best_documents(vectors.where(F.col("length") >= cut), queries, corpus, [1] * len(items), top)
    bars = {r["item"]: r["score"] for r in head.where(F.col("rank") == top).collect()}
    least = [bars.get(i, 1) for i in range(len(items))]
    # The shortest vector with which any item can still be reached; shorter ones are not read.
    shortest = min((bar / math.sqrt(len(own)) for bar, own in zip(least, queries, strict=True) if len(own)), default=0.0)
    return best_documents(vectors.where(F.col("length") >= shortest * (1 - 1e-9)), queries, corpus, least, top)


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each item the ``top`` documents with the highest scores above 0, as (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text. Ranks count from 1;
    equal scores stand by ascending doc_id, null last. Repeated rows of ``docs``
    are documents of their own, repeated items are one; different texts with
    one item_id are ranked apart. Texts without words match nothing.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    parts = []
    for block in query_blocks(items):
        names = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], f"_item int, item_id {id_type}")
        found = rank_block(spark, docs, block, top)
        parts.append(found.join(F.broadcast(names), F.col("item") == F.col("_item")).select("item_id", "rank", "doc_id", "score"))
    if not parts:
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents of the whole corpus closest to each benchmark item."""
    return rank_documents(spark, read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
