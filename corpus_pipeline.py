"""From raw documents to packed training windows.

Each stage takes (spark, docs, tables), where ``tables`` is the folder of the
labels and the benchmark, and returns a table that is written before the next
stage reads it. All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm import decontamination, near_duplicates, packing, personal_data, text_quality
from reelhouse.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents of low quality, as learnt from the labelled ones."""
    return text_quality.keep_good_documents(docs, text_quality.fit_document_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mask_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the texts into training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data masking", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
