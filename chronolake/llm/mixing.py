"""Mix sources to target weights by Pareto order sampling of whole documents.

A source whose target is 2.3 times its size enters with two certain copies of
every document, and each document has a chance of 0.3 of one more. The extra
copies are a sample of fixed size, counted in words: documents are ranked by
their random odds divided by their inclusion odds, and taken from the top while they
fit into the source's remaining words.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.tables import read_corpus
from chronolake.session import materialize

# Average number of documents in one stretch of a source's ranking. Only a stretch
# in which the words run out is looked at document by document, and the search goes on after it.
STRETCH_ROWS = 2_000
# Share of a source's target that may stay unused; no more documents are looked for then.
GAP = 0.001
# A table of one row per source is sent to every task up to this many sources.
BROADCAST_SOURCES = 10_000
PLAN_SCHEMA = "_place int, _source string, _size long, _target double, _certain int, _extra double, _stretches long"
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict[str | None, int], weights: list[float], most: float) -> dict[str | None, float]:
    """Words each source should give, for a mix as large as all sources together.

    Sources in code-point order, null last, take the weights in turn. A target
    stops at ``most`` times its source's size, and what is above is shared again
    by weight among the sources still below, until none is above. Sources
    without words get 0.
    """
    named = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(named)}
    total = float(sum(sizes.values()))
    targets: dict[str | None, float] = {}
    free = set(named)
    while free:
        left = total - sum(targets.values())
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] >= most * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in free}
        targets |= {s: most * sizes[s] for s in full}
        free -= full
    return targets


def _ranked(docs: DataFrame, weight: str | None) -> DataFrame:
    """Add ``_rank``, each row's place from 0 to 1 in the Pareto order, and its stretch.

    With u uniform and p the inclusion chance, documents are ordered by
    q = (u / (1 - u)) / (p / (1 - p)); q / (1 + q) keeps that order.
    """
    u = (F.shiftrightunsigned("_draw", 11) + 0.5) / F.lit(float(2**53))
    chance = F.col("_extra") * (F.coalesce(F.col(weight).cast("double"), F.lit(1.0)) if weight else F.lit(1.0))
    chance = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), chance))
    odds = (u / (1 - u)) / (chance / (1 - chance))
    return docs.withColumn("_rank", odds / (1 + odds)).withColumn("_stretch", F.floor(F.col("_rank") * F.col("_stretches")))


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Take one source's documents in order while they fit into the words left.

    ``rows`` is a stretch that doesn't fit as a whole. What is taken lies between
    the ranks ``_after`` (left out) and ``_upto`` (taken).
    """
    left, after, upto = rows["_left"].iloc[0], [], []
    skipped, open_part = -1.0, False
    for rank, size in rows.groupby("_rank", sort=True)["size"].sum().items():
        if size > left:
            skipped, open_part = rank, False
            continue
        left -= size
        if open_part:
            upto[-1] = rank
        else:
            after.append(skipped)
            upto.append(rank)
            open_part = True
    return pd.DataFrame({"_place": [rows["_place"].iloc[0]], "_after": [after], "_upto": [upto], "_rest": [left]})


def _extra_copies(ranked: DataFrame, budgets: dict[int, tuple[float, float]], stretches: dict[int, int]) -> dict[int, tuple[list, list]]:
    """Which parts of each source's ranking get one more copy: whole stretches, and parts of others.

    ``budgets`` has each source's words left and the words it may leave. A
    document that doesn't fit is skipped for good, so each pass goes on after
    the stretch in which the last one ran out of words.
    """
    spark = ranked.sparkSession
    found: dict[int, tuple[list, list]] = {place: ([], []) for place in budgets}
    waiting = {place: (0, left) for place, (left, least) in budgets.items() if left > least}
    while waiting:
        state = spark.createDataFrame([(place, *rest) for place, rest in waiting.items()], "_at int, _first long, _most double")

        def sent(table: DataFrame) -> DataFrame:
            return F.broadcast(table) if len(waiting) <= BROADCAST_SOURCES else table

        fits = (F.col("_stretch") >= F.col("_first")) & (F.col("size") <= F.col("_most"))
        fitting = ranked.join(sent(state), F.col("_place") == F.col("_at")).where(fits).drop("_at")
        before = Window.partitionBy("_place").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
        ends = (
            fitting.groupBy("_place", "_stretch", "_most")
            .agg(F.sum("size").alias("_words"))
            .withColumn("_left", F.col("_most") - F.coalesce(F.sum("_words").over(before), F.lit(0)))
            .where((F.col("_left") >= 0) & (F.col("_left") < F.col("_words")))
            .select(F.col("_place").alias("_at"), F.col("_stretch").alias("_end"), "_left")
        )
        cut = {r["_at"]: (r["_end"], r["_left"]) for r in ends.collect()}
        rows = spark.createDataFrame([(place, *end) for place, end in cut.items()], "_at int, _end long, _left double")
        filled = (
            fitting.join(sent(rows), (F.col("_place") == F.col("_at")) & (F.col("_stretch") == F.col("_end")))
            .select("_place", "_rank", "size", "_left")
            .groupBy("_place")
            .applyInPandas(_fill, "_place int, _after array<double>, _upto array<double>, _rest double")
        )
        filled = {r["_place"]: r for r in filled.collect()}
        for place, (first, most) in list(waiting.items()):
            whole, parts = found[place]
            end = cut[place][0] if place in cut else stretches[place] + 1
            whole.append((first, end, most))
            del waiting[place]
            if place in cut:
                parts += [(after, upto, most) for after, upto in zip(filled[place]["_after"], filled[place]["_upto"], strict=True)]
                if filled[place]["_rest"] > budgets[place][1]:
                    waiting[place] = (end + 1, filled[place]["_rest"])
    return found


def mix_documents(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most: float = 3.0,
    weight: str | None = None,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times the mix takes each row.

    ``docs`` has the columns source, size (its words) and ``_draw`` (see
    ``with_size``). ``weight`` names a column of relative inclusion weights for
    the extra copies; without it a source's documents have equal chances. No
    row is taken more than ``most`` times, rounded up. Reruns give the same mix.
    Rows equal in id and text are taken alike. An empty table gives an empty mix.

    One row per source passes through Spark's driver.
    """
    columns = [c for c in docs.columns if c != "_draw"]
    narrow = materialize(spark, docs.select("source", "size", "_draw", *([weight] if weight else [])), "mixing-sizes")
    found = narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    targets = source_targets({r["source"]: r["size"] for r in found}, list(weights), most)
    plan, budgets, stretches = [], {}, {}
    for place, row in enumerate(found):
        target, size = targets[row["source"]], row["size"]
        certain = math.floor(target / size) if size else 0
        stretches[place] = -(-row["rows"] // STRETCH_ROWS)
        budgets[place] = (target - certain * size, GAP * target)
        plan.append((place, row["source"], size, target, certain, target / size - certain if size else 0.0, stretches[place]))

    def placed(df: DataFrame, plan: DataFrame) -> DataFrame:
        joined = df.withColumnRenamed("source", "_of").join(plan, F.col("_of").eqNullSafe(F.col("_source")))
        return _ranked(joined, weight)

    extra = _extra_copies(placed(narrow, spark.createDataFrame(plan, PLAN_SCHEMA)), budgets, stretches)
    whole = spark.createDataFrame(
        [(*row, *extra[row[0]]) for row in plan],
        f"{PLAN_SCHEMA}, _whole array<struct<first:long,end:long,most:double>>, _parts array<struct<after:double,upto:double,most:double>>",
    )
    extra = F.expr(
        "exists(_whole, w -> _stretch >= w.first and _stretch < w.end and size <= w.most) "
        "or exists(_parts, p -> _rank > p.after and _rank <= p.upto and size <= p.most)"
    )
    return (
        placed(docs, whole)
        .withColumn("copies", F.col("_certain") + extra.cast("int"))
        .withColumnsRenamed({"_of": "source", "_size": "source_size", "_target": "target"})
        .select(*columns, "source_size", "target", "copies")
    )


def with_size(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``size``, the number of words (none in a null text), and the random draw of each row."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).withColumn(
        "_draw", F.xxhash64("doc_id", "text", F.lit(seed))
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: float = 3.0) -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as it is taken."""
    sized = with_size(docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row")))
    return (
        mix_documents(spark, sized.select("source", "size", "_draw", "_row"), weights, most)
        .where("copies > 0")
        .select("_row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("_row.*")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document."""
    docs = with_size(read_corpus(spark, root, "documents")).select("doc_id", "source", "size", "_draw")
    mixed = mix_documents(spark, materialize(spark, docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
