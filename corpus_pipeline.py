"""Documents to training sequences: language, quality, copies, benchmarks, packing.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.llm.contamination import remove_contamination
from sitelens.llm.frames import read_table, remove_folder, written
from sitelens.llm.importance import good_documents, poor_documents, resample
from sitelens.llm.language import in_known_language, language_samples
from sitelens.llm.packing import pack_documents
from sitelens.llm.similarity import keep_one_of_each
from sitelens.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return in_known_language(docs, language_samples(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble well-rated ones."""
    return resample(docs, good_documents(spark, sf_dir), other_ids=poor_documents(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into full windows."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("copies", without_copies),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder.

    Every stage is written to the shared work folder and read back; a stage's table
    is removed once the next one is written. The returned table stays.
    """
    folder = work_dir(spark, "corpus")
    docs, before = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
        if before:
            remove_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
