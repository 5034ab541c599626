"""Remove passages that stood in the corpus before, keeping the first place of each.

A passage is a window of consecutive words. Hashing every window of the corpus
would move many times its size, so anchors come first: shorter windows at the
places of a difference cover, a few places in every period. Two equal passages,
wherever they start, have an anchor at the same place of both, so only windows
around anchors that occur twice can be repeated. Those are extended to the whole
passage and put in the order of the corpus, and all but the first go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.batches import BROADCAST_ROWS, map_rows
from chronolake.llm.tables import read_corpus
from chronolake.llm.word_hashes import WordHashes, window_hashes
from chronolake.session import materialize

WINDOW = 20
# Texts whose passages are compared with each other before they are shuffled.
TEXTS_AT_ONCE = 256
# Difference covers by period: every distance between places is one between two of these, modulo the period.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


class Anchors:
    """Where a passage of ``window`` words has anchors, and how long they are."""

    def __init__(self, window: int):
        # Longer periods have fewer anchors, but shorter ones, which unlike passages share more often.
        self.period = max(period for period in COVERS if 3 * period <= 2 * window + 1)
        self.cover = np.array(COVERS[self.period])
        self.window = window
        self.length = window - self.period + 1

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The word at which the anchor of each number starts; anchors are numbered from 0 in each text."""
        return self.period * (numbers // len(self.cover)) + self.cover[numbers % len(self.cover)]

    def of(self, codes: np.ndarray) -> np.ndarray:
        """The hash of every anchor in a text of at least ``window`` words."""
        hashes = window_hashes(codes, self.length)
        places = self.places(np.arange(len(self.cover) * (len(hashes) // self.period + 1)))
        return hashes[places[places < len(hashes)]]

    def windows(self, numbers: np.ndarray, n_words: int) -> np.ndarray:
        """The starts of all windows that hold one of these anchors."""
        places = self.places(numbers)
        change = np.zeros(n_words + 1, np.int32)
        np.add.at(change, np.maximum(0, places - self.period + 1), 1)
        np.add.at(change, places + 1, -1)
        return np.flatnonzero(np.cumsum(change)[: n_words - self.window + 1])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchored(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """(id, node, words_key, anchors) of every document as long as a window. ``words_key`` names its words."""

    def anchor(rows: Iterator[tuple]) -> Iterable[tuple]:
        known = WordHashes()
        for doc_id, node, text in rows:
            words = words_of(text)
            if len(words) >= anchors.window:
                key = hashlib.md5(b" ".join(words)).digest()
                yield doc_id, node, key, anchors.of(known.of(words)).view(np.int64)

    return map_rows(docs.select("id", "node", "text"), anchor, "id long, node long, words_key binary, anchors array<long>")


def later_copies(texts: DataFrame) -> DataFrame:
    """(node): the documents whose words all stand in the same order in an earlier one."""
    order = F.struct(F.col("id").isNull(), "id", "node")
    same = texts.groupBy("words_key").agg(F.min(order).alias("first"), F.max(order).alias("last")).where("first <> last")
    same = same.select(F.col("words_key").alias("_key"), F.col("first.node").alias("_first"))
    return texts.join(same, F.col("words_key") == F.col("_key")).where("node <> _first").select("node").distinct()


def equal_neighbours(df: DataFrame, column: str, first_too: bool) -> DataFrame:
    """The rows of sorted partitions with the same ``column`` as the row before, or after if ``first_too``.

    Rows stream through, however many are equal.
    """
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, repeated = None, False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is not None:
                batch = pa.concat_batches([held, batch])
            values = batch.column(at).to_numpy()
            same = values[1:] == values[:-1]
            keep = np.concatenate([[repeated], same])
            if first_too:
                keep[:-1] |= same
            yield batch.slice(0, len(keep) - 1).filter(pa.array(keep[:-1]))
            held, repeated = batch.slice(len(keep) - 1), bool(keep[-1])
        if repeated:
            yield held

    return df.mapInArrow(run, df.schema)


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(node, numbers): the anchors of each text that occur at another place too."""
    placed = texts.select("node", F.posexplode("anchors").alias("number", "anchor"))
    dealt = placed.repartition("anchor").sortWithinPartitions("anchor")
    return equal_neighbours(dealt, "anchor", first_too=True).groupBy("node").agg(F.collect_list("number").alias("numbers"))


def repeated_windows(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """(node, starts): the windows of each text whose words stood in the same order before.

    ``texts`` has id, node, text and the numbers of its shared anchors.
    """

    def extend(rows: Iterator[tuple]) -> Iterable[tuple]:
        known = WordHashes()
        while part := list(islice(rows, TEXTS_AT_ONCE)):
            part.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
            starts, passages = [], []
            for _, _, text, numbers in part:
                codes = known.of(words_of(text))
                starts.append(anchors.windows(np.array(numbers), len(codes)))
                passages.append(window_hashes(codes, anchors.window)[starts[-1]].view(np.int64))
            # A passage that many texts share leaves the task once. Its later places are known to repeat it.
            again = np.ones(sum(map(len, passages)), bool)
            again[np.unique(np.concatenate(passages), return_index=True)[1]] = False
            for (doc_id, node, _, _), own, passage, later in zip(part, starts, passages, np.split(again, np.cumsum([len(p) for p in passages])[:-1]), strict=True):
                yield doc_id, node, own[~later], passage[~later]
                if later.any():
                    # They go on as repeats of a window of the text's own, before its first word.
                    yield doc_id, node, np.append(-1, own[later]), np.full(later.sum() + 1, node)

    extended = map_rows(texts.select("id", "node", "text", "numbers"), extend, "id long, node long, start array<int>, passage array<long>")
    placed = extended.select("id", "node", F.inline(F.arrays_zip("start", "passage")))
    in_order = placed.repartition("passage").sortWithinPartitions("passage", F.asc_nulls_last("id"), "node", "start")
    return equal_neighbours(in_order, "passage", first_too=False).groupBy("node").agg(F.collect_list("start").alias("starts"))


def with_found(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined to the written table ``found`` by node.

    While the nodes of ``found`` can be sent to every task, only the texts that have one are shuffled.
    """
    found = found.withColumnRenamed("node", "_node")
    same = F.col("node") == F.col("_node")
    if found.count() > BROADCAST_ROWS:
        return docs.join(found, same, how).drop("_node")
    nodes = F.broadcast(found.select("_node"))
    joined = docs.join(nodes, same, "left_semi").join(found, same).drop("_node")
    if how == "inner":
        return joined
    return joined.unionByName(docs.join(nodes, same, "left_anti"), allowMissingColumns=True)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document with the words that no repeated passage covers.

    ``docs`` has doc_id and text; words are what white space parts. A passage of
    ``window`` words is repeated if its words stand in the same order in a
    document with a smaller id, or earlier in the same one. What is repeated is
    judged on the whole texts, not on what is left of them. ``kept`` joins the
    other words by single blanks. Rows without an id come last, different texts
    with one id in any fixed order, and rows equal in id and text count as one.
    Null and empty texts and those shorter than a window lose nothing.
    """
    anchors = Anchors(window)
    docs = docs.select(F.col("doc_id").alias("id"), F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("node"), "text")
    texts = materialize(spark, anchored(docs, anchors), "passage-anchors")
    copies = materialize(spark, later_copies(texts), "passage-copies")
    # All passages of a copy stood before. It need not take part.
    first = texts.join(F.broadcast(copies) if copies.count() <= BROADCAST_ROWS else copies, "node", "left_anti")
    several = not texts.groupBy("node").count().where("count > 1").isEmpty()
    shared = shared_anchors(first.dropDuplicates(["node"]) if several else first)
    candidates = with_found(docs, materialize(spark, shared, "shared-anchors"), "inner")
    candidates = candidates.dropDuplicates(["node"]) if several else candidates
    repeated = repeated_windows(candidates, anchors).unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>")))
    repeated = materialize(spark, repeated.withColumn("found", F.lit(True)), "repeated-passages")

    def cut(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text, starts, found in rows:
            words = words_of(text)
            n_words = len(words)
            if found and starts is None:
                words = []
            elif found:
                change = np.zeros(n_words + 1, np.int32)
                change[starts] += 1
                change[np.array(starts) + window] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:n_words] == 0).tolist()]
            yield doc_id, n_words, n_words - len(words), b" ".join(words).decode("utf-8", "surrogatepass")

    return map_rows(
        with_found(docs, repeated, "left").select("id", "text", "starts", "found"),
        cut,
        "doc_id long, n_words long, n_removed long, kept string",
    )


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stood before."""
    found = remove_repeated_passages(spark, read_corpus(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
