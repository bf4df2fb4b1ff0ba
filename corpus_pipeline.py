"""Prepare a text corpus for training: the stages that `documents` goes through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs.common import materialize
from streamlens.llm.decontaminate import drop_contaminated
from streamlens.llm.jaccard import drop_similar
from streamlens.llm.language import drop_unidentified
from streamlens.llm.line_dedup import dedup_lines
from streamlens.llm.mixing import mix
from streamlens.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages."""
    return drop_unidentified(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand in an earlier one; emptied ones go."""
    left = dedup_lines(docs)
    return left.where("removed_lines = 0 or text rlike '[^\\\\s]'").select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_similar(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample balanced over sources, languages and topics."""
    return mix(docs, ("source", "lang", "topic"))


STAGES = [
    ("language identification", identified),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_similar),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
