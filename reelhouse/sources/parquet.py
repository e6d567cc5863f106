"""Publishing clean tables as Parquet."""

from __future__ import annotations

import uuid

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelhouse.session import fresh_dir

DEFAULT_CODEC = "snappy"


def write_parquet(df: DataFrame, path: str, codec: str = DEFAULT_CODEC,
                  partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` with an explicit codec; by default the table
    at ``path`` is replaced."""
    writer = df.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def keyed_repartition(df: DataFrame, key, files: int | None = None) -> DataFrame:
    """Hash rows on the key; ``files`` fixes the number of output files,
    otherwise the shuffle partition count applies and adaptive execution may
    merge small partitions."""
    keys = [key] if not isinstance(key, (list, tuple)) else list(key)
    return df.repartition(files, *keys) if files else df.repartition(*keys)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared one and read back. This
    cuts its lineage, and the planner then knows its size: it broadcasts the
    table only if that is small, and splits the hot keys of a join with it."""
    path = fresh_dir(df.sparkSession, purpose)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def write_buckets(df: DataFrame, key: str, buckets: int, table: str, path: str) -> None:
    """Write ``df``, already hashed on ``key`` into ``buckets`` partitions, to ``path``
    as the catalog table ``table`` with a file for each bucket."""
    (df.write.format("parquet").option("compression", DEFAULT_CODEC).bucketBy(buckets, key)
     .option("path", path).saveAsTable(table))


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """As ``stored``, with rows hashed on ``key`` into as many buckets as a shuffle
    has partitions: joins and groupings on that key leave the table where it is."""
    spark, buckets = df.sparkSession, shuffle_width(df.sparkSession)
    table = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    write_buckets(df.repartition(buckets, key), key, buckets, table, fresh_dir(spark, purpose))
    return spark.table(table)


def in_files(df: DataFrame, key: str, files: int) -> DataFrame:
    """``df`` in ``files`` partitions, hashed on ``key`` as a shuffle does it. One
    task writes a whole file, however large. So the rows are laid out by file as
    Parquet first, and the task reads compressed columns, a few times smaller
    than shuffled rows."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "by-file")
    write_parquet(df.withColumn("_file", F.pmod(F.hash(key), F.lit(files))), path, partition_by=["_file"])
    rows = spark.read.schema(StructType([*df.schema, StructField("_file", IntegerType())])).parquet(path)
    parts = [rows.where(F.col("_file") == i).coalesce(1) for i in range(files)]
    # a union of single partitions alone would be a single one; this last part holds no rows
    return reduce(DataFrame.unionByName, [*parts, rows.where(F.col("_file") == files)]).drop("_file")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
