"""Place rows on shards by descending a weighted hash tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name,
stretched by its weight, and the highest draw wins. A child's draw depends on
nothing else, so changing a weight moves rows only into or out of the subtrees
whose weights changed; everything below an unchanged node stays where it was.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.tables import read_corpus

# Rows of one numbering bucket; a bucket is the largest group a single task sorts.
BUCKET_ROWS = 100_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A weight of 0 drains the shard."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def standard_tree(shards: int, base: int = 8) -> list[Shard]:
    """``base`` shards as regions of two racks of two shards; each further one is a region of its own.

    A shard added to an existing rack would raise that rack's and region's
    weight, and some of the rows drawn there would land on its neighbours. In a
    region of its own it takes rows only into itself.
    """
    tree = [Shard(i, f"region-{i // 4}", f"rack-{i // 2}") for i in range(min(shards, base))]
    return tree + [Shard(i, f"region-of-{i}", f"rack-of-{i}") for i in range(base, shards)]


def _winner(key: Column, children: Column) -> Column:
    """Name of the child with the highest draw ``ln(u) / weight``, u uniform in (0, 1)."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return F.struct((F.log((bits + 0.5) / F.lit(float(2**53))) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_max(F.transform(children, draw))["name"]


def _children(weights: dict[str, float]) -> Column:
    alive = {name: weight for name, weight in weights.items() if weight > 0}
    return F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in sorted(alive.items())))


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard of ``key``: one draw per level, among the children of the node chosen above.

    A null key is a key like any other and always lands on the same shard.
    """
    regions: dict[str, float] = defaultdict(float)
    racks: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[str, dict[str, float]] = defaultdict(dict)
    for leaf in tree:
        if leaf.weight < 0:
            raise ValueError(f"shard {leaf.shard} has a negative weight")
        rack = f"{leaf.region}/{leaf.rack}"
        regions[leaf.region] += leaf.weight
        racks[leaf.region][rack] += leaf.weight
        leaves[rack][str(leaf.shard)] = leaf.weight
    if not any(regions.values()):
        raise ValueError("the tree has no shard with a weight above 0")

    def below(parent: Column, level: dict[str, dict[str, float]]) -> Column:
        pairs = [x for name, weights in level.items() if any(weights.values()) for x in (F.lit(name), _children(weights))]
        return _winner(key, F.element_at(F.create_map(*pairs), parent))

    return below(below(_winner(key, _children(regions)), racks), leaves).cast("int")


def number_within(df: DataFrame, group: str, order: list[str], rows: int, name: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, whatever the size of a group.

    Rows are spread over hash buckets of the first ``order`` column, a key that
    few rows share, numbered inside their bucket, and shifted by the number of
    rows in earlier buckets. ``rows`` sets only how many buckets there are. Rows
    equal in every ``order`` column are interchangeable.
    """
    buckets = max(1, -(-rows // BUCKET_ROWS))
    spread = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_start_bucket"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        spread.withColumn("_number", F.row_number().over(inside) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_start_bucket")))
        .withColumn(name, F.col("_start") + F.col("_number"))
        .drop("_bucket", "_number", "_group", "_start_bucket", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Each document's shard, its slot there, and the shard it would have with one more.

    Only the id decides the shard, so a document keeps it when its text, its
    source or the rest of the corpus changes. The size is the number of UTF-8
    bytes plus one; a document without text has size 1 and no checksum. Repeated
    rows go to the same shard and get slots of their own.
    """
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), standard_tree(shards)).alias("shard"),
        place(F.col("doc_id"), standard_tree(shards + 1)).alias("grown_shard"),
    )
    numbered = number_within(placed, "shard", ["doc_id", "size", "text_crc32"], docs.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with the shard and slot of each row, as ``shard_documents`` places them."""
    row = F.struct(*docs.columns).alias("_row")
    placed = docs.select("doc_id", row, place(F.col("doc_id"), standard_tree(shards)).alias("shard"))
    numbered = number_within(placed, "shard", ["doc_id"], docs.count())
    return numbered.select("_row.*", F.col("shard").alias("_shard"), F.col("slot").alias("_slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place the whole corpus on eight shards."""
    return shard_documents(read_corpus(spark, root, "documents"))
