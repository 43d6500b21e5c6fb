"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the folder of the
tables. It returns documents with the same columns; the last one returns packed pieces. Between
stages the documents are written as Parquet, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm import decontamination, language, lines, packing, simhash
from tickmart.llm.common import ROW, numbered, saved, small_side
from tickmart.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are null, without letters, or in no language that the corpus is labelled with, go."""
    return language.keep_identified(docs)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines on over 2 % of a source's pages go; the documents stay, even if nothing is left of one."""
    return lines.drop_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one row stays: the one with the smallest id, if any has one."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    groups = simhash.near_duplicate_groups(rows.select(key.alias("doc_id"), "text"), shingle=4, max_bits=4)
    copies = saved(spark, groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id")[ROW].alias(ROW)), "copies")
    return rows.join(small_side(copies), ROW, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go; null and empty ones stay."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_site_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
