"""Join documents whose sets of word n-grams are similar, by MinHash banding and an exact check.

Each text gets a MinHash signature, cut into bands. Two texts that agree in a
whole band are compared; the numbers of bands and rows are chosen so that texts
at the threshold meet with the wanted probability. The comparison counts shared
n-grams exactly. Texts with the same words are compared once, as one text.

Texts that share a band hash form a bucket, and buckets with the same smallest
text form a group. Every two texts of a group are compared inside tasks, in
blocks of bounded size; only each text's number of links and the groups it hangs
together with leave the task, never the pairs.

Where only the classes are wanted, texts that already hang together are not
compared again, so that the work for a large group of near copies grows with the
group and not with its square.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows, sent_if_small
from chronolake.llm.graph import components
from chronolake.llm.tables import read_corpus
from chronolake.llm.words import ascii_words
from chronolake.session import materialize

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.999
MOST_HASHES = 320
# Bounds of one block of a group. A task holds two blocks at a time.
BLOCK_TEXTS = 1_000
BLOCK_WORDS = 1_000_000
# N-grams counted at a time when a block is compared.
COLUMNS = 2_048


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows) by which two texts at the threshold meet with probability ``recall``.

    More rows keep dissimilar texts apart but need more bands for the same
    recall; the largest number of rows within ``most_hashes`` is taken.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("the threshold and recall need more hashes")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngrams(words: list[bytes], n: int = NGRAM) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``n`` words; a shorter text is one run, an empty one has none."""
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    runs = max(1, len(words) - n + 1)
    total = np.full(runs, min(n, len(words)), np.uint64)
    for k in range(min(n, len(words))):
        total = _mixed(total + codes[k : k + runs])
    return np.unique(total)


class Signer:
    """Band hashes of n-gram sets."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.rows = bands, rows
        numbers = np.random.default_rng(5).integers(1, 2**63, size=2 * bands * rows, dtype=np.uint64)
        self.flips, self.factors = numbers[: bands * rows], numbers[bands * rows :] | np.uint64(1)

    def bands_of(self, grams: np.ndarray) -> list[int]:
        least = np.full(self.bands * self.rows, np.iinfo(np.uint64).max)
        for start in range(0, len(grams), 1024):
            part = grams[start : start + 1024, None]
            least = np.minimum(least, (((part ^ self.flips) * self.factors) >> np.uint64(20)).min(axis=0))
        table = least.reshape(self.bands, self.rows)
        total = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            total = _mixed(total + table[:, k])
        return total.view(np.int64).tolist()


def signed_texts(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, node, words_key, n_words, bands) of each row. Rows without an id get a negative one from their text."""

    def sign(batch: Iterator[tuple]) -> Iterable[tuple]:
        signer = Signer(bands, rows)
        for doc_id, node, text in batch:
            words = ascii_words(text or "")
            key = hashlib.md5(b" ".join(words)).digest()
            yield doc_id, node, key, len(words), signer.bands_of(ngrams(words)) if words else []

    return map_rows(docs.select(row_id(), node(), "text"), sign, "id long, node long, words_key binary, n_words long, bands array<long>")


def row_id() -> Column:
    return F.coalesce("doc_id", -F.abs(F.shiftrightunsigned(F.xxhash64("text"), 1)) - 1).alias("id")


def node() -> Column:
    """Names a row by its id and text, as different texts can have the same id."""
    return F.xxhash64(row_id(), "text").alias("node")


def blocks_needed() -> Column:
    """The number of blocks that hold the texts of a group."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_WORDS)).cast("int")


def own_block() -> Column:
    """The block of its group that a text is in."""
    return F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")


def bucket_groups(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(id, group, below, blocks): the groups each text is in.

    A group is named by the smallest text of its buckets. ``below`` lists a
    text's groups with smaller names: two texts that meet in several groups are
    compared in the first only. ``blocks`` is the number of parts of the group.
    """
    banded = texts.select("id", "n_words", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("id").alias("group"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = materialize(spark, buckets, "near-buckets")
    members = materialize(spark, banded.join(buckets, "band").select("id", "n_words", "group").distinct(), "near-members")
    sizes = materialize(spark, members.groupBy("group").agg(blocks_needed().alias("blocks")), "near-groups")
    own = members.groupBy("id").agg(F.collect_set(F.struct("group")).alias("groups"))
    listed = own.select("id", F.explode("groups.group").alias("group"), F.col("groups.group").alias("all"))
    below = F.expr("filter(all, g -> g < `group`)")
    return listed.join(sizes, "group").select("id", "group", below.alias("below"), "blocks")


def compare(grams: list[np.ndarray], below: list[list[int]], block: np.ndarray, threshold: float) -> np.ndarray:
    """Which texts are linked: n-gram Jaccard similarity of at least ``threshold``.

    Left out are texts that already meet in a group below, and, with two blocks
    at hand, texts of the same block.
    """
    n = len(grams)

    def shared(sets: list[np.ndarray]) -> np.ndarray:
        owner = np.repeat(np.arange(n), [len(s) for s in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        new = np.cumsum(uses > 1) - 1
        keep = uses[column] > 1
        owner, column = owner[keep], new[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        total = np.zeros((n, n), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            part = np.zeros((n, min(COLUMNS, int(column[b - 1]) + 1 - start)), np.float32)
            part[owner[a:b], column[a:b] - start] = 1
            total += part @ part.T
        return total

    both = shared(grams)
    sizes = np.array([len(g) for g in grams], np.float32)
    linked = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-3
    np.fill_diagonal(linked, False)
    if any(below):
        linked &= shared([np.array(b, np.int64) for b in below]) == 0
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    return linked


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that it hangs together with."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        if root[start] < 0:
            reached = np.zeros(len(linked), bool)
            edge = reached.copy()
            edge[start] = True
            while edge.any():
                reached |= edge
                edge = linked[edge].any(axis=0) & ~reached
            root[reached] = start
    return root


def verified_links(texts: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root) per text and block comparison; texts without a link are left out.

    ``texts`` has id and text. Each text of a group in b blocks takes part in b
    comparisons: its own block with itself and with each other one.
    """
    meets = (
        texts.join(groups, "id")
        .withColumn("own", own_block())
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "id", "below", "text")
    )
    return compared(meets, threshold)


def compared(meets: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root) of the texts that meet under the same (group, one, two).

    ``meets`` has group, one, two, the block, id, the groups below and the text.
    If ``one`` and ``two`` differ, only texts of different blocks are compared.
    """

    def verify(rows: Iterator[tuple]) -> Iterable[tuple]:
        for (_, one, two), found in groupby(rows, key=lambda row: row[:3]):
            ids, grams, below, blocks = [], [], [], []
            for _, _, _, block, doc_id, lower, text in found:
                ids.append(doc_id)
                blocks.append(block)
                below.append(lower)
                grams.append(ngrams(ascii_words(text)))
            if len(ids) < 2 or (one != two and min(blocks) == max(blocks)):
                continue
            linked = compare(grams, below, np.array(blocks), threshold)
            links = linked.sum(axis=1)
            roots = local_roots(linked)
            yield from ((ids[i], int(links[i]), ids[roots[i]]) for i in np.flatnonzero(links))

    keys = ["group", "one", "two"]
    return map_rows(meets.repartition(*keys).sortWithinPartitions(*keys), verify, "id long, links long, root long")


def first_meetings(members: DataFrame) -> DataFrame:
    """(group, one, two, side, id): every block of a group meets the group's first block.

    ``members`` has id, group, blocks and own. Only texts of the first block meet
    several times, once for each other block.
    """
    start = F.greatest("own", F.least(F.lit(1), F.col("blocks") - 1))
    end = F.when(F.col("own") == 0, F.col("blocks") - 1).otherwise(F.col("own"))
    parted = members.withColumn("one", F.explode(F.sequence(start, end)))
    return parted.select("group", "one", F.col("one").alias("two"), F.lit(0).alias("side"), "id")


def later_meetings(large: DataFrame, loose: DataFrame) -> DataFrame:
    """(group, one, two, side, id): the loose texts of each group meet the group's blocks after the first.

    ``large`` has id, group, blocks and own, ``loose`` also n_words.
    """
    sizes = loose.groupBy(F.col("group").alias("_group")).agg(blocks_needed().alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    asking = loose.join(sizes, F.col("group") == F.col("_group")).select(
        "group", part.alias("one"), F.explode(F.sequence(F.lit(-1), 1 - F.col("blocks"))).alias("two"), F.lit(0).alias("side"), "id"
    )
    asked = large.where("own > 0").join(sizes, F.col("group") == F.col("_group")).select(
        "group", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("one"), (-F.col("own")).alias("two"), F.lit(1).alias("side"), "id"
    )
    return asking.unionByName(asked)


def class_roots(spark: SparkSession, texts: DataFrame, sizes: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """(node, root) of the texts with a link, the same classes as from comparing all texts of each group.

    First every block is compared with the first one of its group. Most texts of
    a large group of near copies then hang together. Loose texts, which do not
    hang together with most of their group, are compared with all of it.
    ``texts`` has id and text, ``sizes`` node and n_words.
    """

    def links(meetings: DataFrame, name: str) -> DataFrame:
        meets = texts.join(meetings, "id").select("group", "one", "two", "side", "id", F.array().cast("array<long>"), "text")
        return materialize(spark, compared(meets, threshold).select(F.col("id").alias("a"), F.col("root").alias("b")), name)

    members = groups.select("id", "group", "blocks", own_block().alias("own"))
    roots = components(spark, links(first_meetings(members), "near-first-links"))
    large = members.where("blocks > 2")
    if large.isEmpty():
        return roots
    placed = (
        large.join(sizes.select(F.col("node").alias("id"), "n_words"), "id")
        .join(roots.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("root", F.coalesce("root", "id"))
    )
    placed = materialize(spark, placed, "near-placed")
    most = placed.groupBy("group", "root").count().groupBy("group").agg(F.max(F.struct("count", "root"))["root"].alias("most"))
    loose = materialize(spark, placed.join(most, "group").where("own > 0 and root <> most"), "near-loose")
    if loose.isEmpty():
        return roots
    later = links(later_meetings(large, loose), "near-later-links")
    return components(spark, later.unionByName(roots.toDF("a", "b")))


def texts_to_compare(spark: SparkSession, docs: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, ...]:
    """The signed rows, their different texts, the groups in which texts may be near, and the whole texts of those."""
    bands, rows = choose_bands(threshold, recall)
    signed = materialize(spark, signed_texts(docs, bands, rows), "signatures")
    texts = signed.groupBy("words_key").agg(F.min(F.struct("id", "node", "n_words", "bands")).alias("first"), F.count("*").alias("copies"))
    texts = materialize(spark, texts.select("words_key", "first.*", "copies"), "distinct-texts")
    groups = materialize(spark, bucket_groups(spark, texts.select(F.col("node").alias("id"), "n_words", "bands")), "near-compared")
    ids = sent_if_small(materialize(spark, groups.select("id").distinct(), "near-compared-ids"))
    source = docs.select(node().alias("id"), "text").join(ids, "id", "left_semi").dropDuplicates(["id"])
    return signed, texts, groups, source


def named_classes(spark: SparkSession, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """``texts`` with the first text of each one's class: ``class_id`` and ``class_node``."""
    firsts = texts.select("id", "node").join(roots, "node").groupBy("root").agg(F.min(F.struct("id", "node")).alias("first"))
    firsts = sent_if_small(materialize(spark, firsts, "near-firsts"))
    members = roots.join(firsts, "root").select(F.col("node").alias("_member"), "first")
    return texts.join(members, F.col("node") == F.col("_member"), "left").select(
        F.col("words_key").alias("_key"),
        F.col("node").alias("_node"),
        "copies",
        F.coalesce("first.id", "id").alias("class_id"),
        F.coalesce("first.node", "node").alias("class_node"),
    )


def join_near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: its class, its number of links, its number of copies, its node and its class's.

    Documents are linked if the sets of five-word runs of their whole texts have
    a Jaccard similarity of at least ``threshold``; linked documents share a
    class, named by its smallest id. ``n_links`` counts the different texts
    linked to this one, ``n_copies`` the other documents with the same words.
    Documents without words are copies of each other only. Rows without an id
    take part under a negative id made from their text, given as ``id``. Where
    different texts have the same id, ``class_node`` tells their classes apart.
    """
    signed, texts, groups, source = texts_to_compare(spark, docs, threshold, recall)
    links = materialize(spark, verified_links(source, groups, threshold), "near-links")
    roots = components(spark, links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy(F.col("id").alias("_linked")).agg(F.sum("links").alias("n_links"))
    classes = (
        named_classes(spark, texts, roots)
        .join(counts, F.col("_node") == F.col("_linked"), "left")
        .select("_key", "class_id", "class_node", F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("copies") - 1).alias("n_copies"))
    )
    return signed.join(classes, F.col("words_key") == F.col("_key")).select(
        "id", "class_id", "n_links", "n_copies", "node", "class_node"
    )


def class_nodes(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(node, class_node) of every row: the classes of ``join_near_duplicates`` without the numbers of links."""
    signed, texts, groups, source = texts_to_compare(spark, docs, threshold, recall)
    classes = named_classes(spark, texts, class_roots(spark, source, texts, groups, threshold))
    return signed.join(classes, F.col("words_key") == F.col("_key")).select("node", "class_node")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id. Of rows equal in id and text one stays."""
    classes = materialize(spark, class_nodes(spark, docs, threshold, recall), "near-classes")
    dropped = materialize(spark, classes.where("node <> class_node").select("node").distinct(), "near-dropped")
    dropped = sent_if_small(dropped.withColumnRenamed("node", "_dropped"))
    repeated = materialize(spark, classes.groupBy("node").count().where("count > 1").select("node"), "repeated-rows")
    repeated = sent_if_small(repeated.withColumnRenamed("node", "_repeated"))
    named = docs.withColumn("_node", node())

    def among(nodes: DataFrame, how: str) -> DataFrame:
        return named.join(nodes, F.col("_node") == F.col(nodes.columns[0]), how)

    once = among(repeated, "left_anti").unionByName(among(repeated, "left_semi").dropDuplicates(["_node"]))
    return once.join(dropped, F.col("_node") == F.col("_dropped"), "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of near-equal documents in the whole corpus."""
    found = join_near_duplicates(spark, read_corpus(spark, root, "documents"))
    return found.drop("node").withColumnRenamed("id", "doc_id")
