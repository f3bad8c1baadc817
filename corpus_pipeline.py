"""From raw documents to packed training sequences, in stages that can each be rerun.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of `documents`; the last returns the packed pieces. Every
result is written as Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm import near_duplicates, packing, quality_classifier, quality_rules
from tickflow.llm.tokenizing import default_tokenizer
from tickflow.session import materialize, release
from tickflow.sources.files import read_landed


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or come from a rejected host."""
    return quality_rules.keep_good_documents(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, learned from `labels`, takes for low quality; without labels, none."""
    return quality_classifier.keep_good_documents(docs, read_landed(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and say where each piece goes in the training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate removal", drop_near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over `documents`; each stage's result is stored, and deleted once that of the next is there."""
    docs = read_landed(spark, data_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
        release(before)
    return docs
