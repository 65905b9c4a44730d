"""From a raw corpus to training data, stage by stage.

Each stage takes ``(spark, docs, folder)``: what the stage before it kept, and
the folder of stored tables with labels and benchmarks.  :func:`run` writes
every stage's result to shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedlog.llm.common import saved, table
from keyedlog.llm.decontamination import drop_contaminated
from keyedlog.llm.mixing import mix_sources
from keyedlog.llm.near_duplicates import drop_near_duplicates
from keyedlog.llm.privacy import sanitise_documents
from keyedlog.llm.quality import drop_low_quality, good_examples


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are probably bad."""
    return drop_low_quality(good_examples(spark, folder), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return drop_contaminated(spark, docs, table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take personal data out of the texts."""
    return sanitise_documents(spark, docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents so that sources meet their target weights."""
    return mix_sources(spark, docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made from the stored table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, folder), name)
    return docs
