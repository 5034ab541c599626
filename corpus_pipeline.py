"""From raw documents to training shards: five stages, each over all that the one before kept.

Every stage takes the session, the documents so far and the data folder, and
returns documents. ``run`` writes each stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronolake.llm.decontamination import drop_contaminated
from chronolake.llm.mixing import mixed_documents
from chronolake.llm.near_duplicates import keep_one_of_each_class
from chronolake.llm.quality_rules import keep_good_documents
from chronolake.llm.sharding import sharded_documents
from chronolake.llm.tables import read_corpus
from chronolake.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are unlike their language."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near-equal ones."""
    return keep_one_of_each_class(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return drop_contaminated(spark, docs, read_corpus(spark, root, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and sample documents until the sources' words stand in the wanted proportions."""
    return mixed_documents(spark, docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its training shard and its slot there."""
    return sharded_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of the data folder."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, root), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, root)
