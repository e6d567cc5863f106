"""End-to-end text round trip: dumps out, ingest, publish, read back, analyse.

This is the smallest job that touches every layer: the gzip TSV sink, the
declared-schema TSV reader with the NULL marker, the list decoding, the
Parquet publish, a join and an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.plans import ingest
from reelhouse.plans.analyses import performer_ratings
from reelhouse.session import fresh_dir
from reelhouse.sources import dumps, specs


def performer_ratings_via_text(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """Write people and ratings as gzip TSV dumps into a fresh folder, ingest
    and publish both as Parquet, read the published tables back and return
    performer ratings. The text round trip changes no value."""
    work = work or fresh_dir(spark, "roundtrip")
    tables = (specs.NAME_BASICS, specs.TITLE_RATINGS)
    for spec in tables:
        dumps.write_tsv(dumps.read_raw(spark, raw_dir, spec.raw_name),
                        dumps.tsv_path(f"{work}/dumps", spec.raw_name))
    for spec in tables:
        ingest.publish(dumps.read_raw(spark, f"{work}/dumps", spec.raw_name, fmt="tsv"), spec,
                       f"{work}/published/{spec.name}", files=spec.files)
    names = spark.read.parquet(f"{work}/published/{specs.NAME_BASICS.name}")
    ratings = spark.read.parquet(f"{work}/published/{specs.TITLE_RATINGS.name}")
    return performer_ratings(names, ratings)
