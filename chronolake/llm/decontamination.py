"""Find benchmark passages in a corpus with a distributed positional inverted index.

The index holds, for the words that lookups start from, every place in the
corpus where they stand, with the words around. Each benchmark item is looked up
by its rarest words: an index entry fixes where the item would lie in the
document, and the words around show how far the two agree. A run of agreement as
long as the window is an exact match; several lookup words of an item close to
their expected places are a proximity match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows, sent_if_small
from chronolake.llm.tables import read_corpus
from chronolake.llm.words import ascii_words, common_length
from chronolake.session import materialize

# Words of an item that must stand in a document one after the other; shorter items match as a whole.
WINDOW = 13
# Words by which lookup words may stray from their expected places in a proximity match.
SLACK = 5
# Rarest words of an item that are always looked up: with one of them changed, two are left for a proximity match.
LEAST_LOOKUPS = 3
# Benchmark words sent to the tasks at a time; a larger vocabulary takes several scans of the corpus.
BLOCK_WORDS = 500_000

POSTING = "struct<word:string,at:int,before:array<string>,after:array<string>>"
DOCUMENT = ["doc_id", "_text"]


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item, at, word): the words of each distinct benchmark text, which ``item`` names, from place 0."""

    def split(rows: Iterator[tuple]) -> Iterable[tuple]:
        for item, text in rows:
            for at, word in enumerate(ascii_words(text)):
                yield item, at, word.decode()

    texts = benchmark.where(F.col("text").isNotNull()).select(F.md5("text").alias("item"), "text").dropDuplicates(["item"])
    return map_rows(texts, split, "item string, at int, word string")


def vocabulary_blocks(words: DataFrame) -> Iterator[frozenset[bytes]]:
    """The distinct words of ``words`` in blocks that fit into a task's memory."""
    distinct = words.select("word").distinct()
    blocks = max(1, -(-distinct.count() // BLOCK_WORDS))
    for block in range(blocks):
        own = distinct.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block)
        yield frozenset(r["word"].encode() for r in own.toLocalIterator())


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> DataFrame:
    """(word, n): how often the corpus uses each word of the vocabulary that it has."""

    def count(rows: Iterator[tuple]) -> Iterable[tuple]:
        total: Counter[bytes] = Counter()
        for (text,) in rows:
            total.update(filter(vocabulary.__contains__, ascii_words(text or "")))
        return ((word.decode(), n) for word, n in total.items())

    return map_rows(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def lookups(words: DataFrame, counts: DataFrame) -> DataFrame:
    """The words by which each item is looked up: the rarest one of every window, and the rarest of all that the corpus has.

    Each row has the word, its place, the item's length, and the words before it
    (nearest first) and after it that can share a window with it.
    """
    item = Window.partitionBy("item")
    ahead = item.orderBy("at").rowsBetween(0, WINDOW - 1)
    rarest = F.min(F.struct("n", "word", "at")).over(ahead)["at"]
    rarity = F.row_number().over(item.orderBy(F.col("n") == 0, "n", "word", "at"))
    known = (
        words.join(counts, "word", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("rarity", rarity)
        .withColumn("length", F.count("*").over(item).cast("int"))
        .withColumn("chosen", F.when(F.col("at") <= F.greatest(F.lit(0), F.col("length") - WINDOW), rarest))
        .withColumn("before", F.reverse(F.collect_list("word").over(item.orderBy("at").rowsBetween(1 - WINDOW, -1))))
        .withColumn("after", F.collect_list("word").over(item.orderBy("at").rowsBetween(1, WINDOW - 1)))
        .withColumn("chosen", F.collect_set("chosen").over(item))
    )
    wanted = F.array_contains("chosen", F.col("at")) | (F.col("rarity") <= LEAST_LOOKUPS)
    return known.where(wanted).select("item", "word", "at", "length", "before", "after")


def index_corpus(docs: DataFrame, vocabulary: frozenset[bytes]) -> DataFrame:
    """One row per document: its number of words, and a posting for each place of a vocabulary word."""

    def post(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, key, text in rows:
            words = ascii_words(text or "")
            postings = []
            if not vocabulary.isdisjoint(words):
                for at, word in enumerate(words):
                    if word in vocabulary:
                        before = [w.decode() for w in reversed(words[max(0, at + 1 - WINDOW) : at])]
                        postings.append(
                            {"word": word.decode(), "at": at, "before": before, "after": [w.decode() for w in words[at + 1 : at + WINDOW]]}
                        )
            yield doc_id, key, len(words), postings

    return map_rows(docs.select(*DOCUMENT, "text"), post, f"doc_id long, _text long, n_words long, postings array<{POSTING}>")


def align(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every place where a lookup word of an item stands, with the stretch around it on which both agree.

    ``first`` and ``last`` are the words of that stretch, null where it is
    shorter than a window, or than the whole item if that is shorter.
    """
    posting = index.select(*DOCUMENT, F.explode("postings").alias("p"))
    wanted = wanted.select(*(F.col(c).alias(f"_{c}") for c in wanted.columns))
    joined = posting.join(wanted, F.col("p.word") == F.col("_word"))
    back, on = common_length(F.col("p.before"), F.col("_before")), common_length(F.col("p.after"), F.col("_after"))
    return (
        joined.select(*DOCUMENT, F.col("p.at").alias("at"), F.col("_at").alias("item_at"), F.col("_item").alias("item"), "_length", back.alias("back"), on.alias("on"))
        .withColumn("exact", F.col("back") + F.col("on") + 1 >= F.least("_length", F.lit(WINDOW)))
        .select(
            *DOCUMENT,
            "item",
            "item_at",
            (F.col("at") - F.col("item_at")).alias("shift"),
            F.when(F.col("exact"), F.col("at") - F.col("back")).alias("first"),
            F.when(F.col("exact"), F.col("at") + F.col("on")).alias("last"),
        )
    )


def words_hit(matches: DataFrame) -> DataFrame:
    """Per document the number of words inside any exact match, overlaps counted once."""
    earlier = Window.partitionBy(*DOCUMENT).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(earlier), F.lit(-1))))
    return (
        matches.where("first is not null")
        .select(*DOCUMENT, "first", "last")
        .distinct()
        .withColumn("fresh", fresh)
        .groupBy(*DOCUMENT)
        .agg(F.sum("fresh").cast("long").alias("n_hit"))
    )


def items_found(matches: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the ids of items with an exact match, and the number of items only nearby."""
    in_order = Window.partitionBy(*DOCUMENT, "item").orderBy("shift", "item_at")
    near = (F.col("shift") - F.lag("shift").over(in_order) <= SLACK) & (F.col("item_at") != F.lag("item_at").over(in_order))
    found = (
        matches.withColumn("near", near)
        .groupBy(*DOCUMENT, "item")
        .agg(F.max(F.col("first").isNotNull()).alias("exact"), F.max(F.coalesce("near", F.lit(False))).alias("near"))
        .where("exact or near")
    )
    ids = benchmark.select(F.md5("text").alias("item"), F.col("item_id").cast("string").alias("item_id")).distinct()
    return (
        found.join(ids, "item")
        .groupBy(*DOCUMENT)
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
            F.count_distinct(F.when(~F.col("exact"), F.col("item_id"))).alias("n_near_items"),
        )
    )


def find_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document with the benchmark passages that its whole text holds.

    ``items`` lists the ids of items of which a window stands in the document,
    ``n_hit`` counts the words inside such windows, ``n_near_items`` the items
    found only by proximity. A document is contaminated if a twentieth of its
    words are hit. Null or empty documents have no words and are clean, items
    without words match nothing, equal items all count, and items without an id
    hit words but aren't listed. Repeated rows are each judged alike.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    words = materialize(spark, benchmark_words(benchmark), "benchmark-words")
    counts = reduce(DataFrame.unionByName, [word_counts(docs, block) for block in vocabulary_blocks(words)])
    wanted = materialize(spark, lookups(words, counts), "benchmark-lookups")
    parts = [index_corpus(docs, block).withColumn("_part", F.lit(i)) for i, block in enumerate(vocabulary_blocks(wanted))]
    index = materialize(spark, reduce(DataFrame.unionByName, parts), "word-index")
    matches = materialize(spark, align(index, wanted), "benchmark-matches")

    def same(found: DataFrame, name: str) -> tuple[DataFrame, Column]:
        found = found.withColumnsRenamed({"doc_id": f"_{name}_id", "_text": f"_{name}_text"})
        return found, F.col("doc_id").eqNullSafe(F.col(f"_{name}_id")) & (F.col("_text") == F.col(f"_{name}_text"))

    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.where("_part = 0")
        .select(*DOCUMENT, "n_words")
        .join(*same(words_hit(matches), "hit"), "left")
        .join(*same(items_found(matches, benchmark), "items"), "left")
        .select(
            *DOCUMENT,
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``find_benchmark`` calls contaminated."""
    bad = find_benchmark(spark, docs, benchmark).where("contaminated")
    bad = materialize(spark, bad.select(F.col("doc_id").alias("_bad_id"), F.col("_text").alias("_bad_text")).distinct(), "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("_bad_id")) & (F.xxhash64("text") == F.col("_bad_text"))
    return docs.join(sent_if_small(bad), same, "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole corpus."""
    found = find_benchmark(spark, read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_items",
    )
