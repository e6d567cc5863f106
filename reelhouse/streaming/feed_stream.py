"""Streaming jobs over the ratings feed.

The feed lands as Parquet files in a folder; each job reads it with
Structured Streaming, keeps its aggregation state in a checkpoint folder and
writes every micro-batch through ``foreachBatch`` into its own
``batch_id=N`` folder of a sink table. A batch replayed after a failure
overwrites the same folder, so the sink never holds a batch twice, and the
checkpoint lets a restarted query carry on where it stopped. Readers take,
per key, the row of the newest batch, which holds the running aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions import cleaning
from reelhouse.plans.feed import late_flag
from reelhouse.session import fresh_dir
from reelhouse.sources import specs
from reelhouse.sources.parquet import write_parquet


def feed_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """The feed files landing in ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(specs.FEED_RAW_DDL).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def snapshot_feed(raw_dir: str) -> str:
    """The feed of a snapshot folder as a stream source: each table in it is one
    Parquet file or a folder of them."""
    return f"{raw_dir.rstrip('/')}/{specs.FEED_RAW_NAME}*.parquet"


def _batch_sink(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{sink}/batch_id={batch_id}")
    return write


def _run(query_df: DataFrame, sink: str, checkpoint: str, every: str | None = None,
         mode: str = "update") -> StreamingQuery | None:
    """Process what has landed and stop (``every`` None), or keep running,
    starting a micro-batch at that interval (for example "5 minutes"), and
    return the running query."""
    writer = (query_df.writeStream.outputMode(mode)
              .foreachBatch(_batch_sink(sink))
              .option("checkpointLocation", checkpoint))
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


# ---------------------------------------------------------------------------
# Latest rating per title


def run_latest_ratings(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                       pattern: str = "*.parquet", files_per_batch: int | None = None,
                       every: str | None = None) -> StreamingQuery | None:
    """Process every feed file not yet seen, keeping per title the version of
    its latest day and, within it, the latest arrival. No watermark drops
    anything: a row landing days late still wins when its day is the latest.
    State holds one row per title."""
    rows = feed_stream(spark, source_dir, pattern, files_per_batch).select(
        "tconst", "dump_day", "landed_at",
        cleaning.typed(specs.DECIMAL, F.col("averageRating")).alias("average_rating"),
        cleaning.typed(specs.INT, F.col("numVotes")).alias("num_votes"))
    latest = rows.groupBy("tconst").agg(
        F.max(F.struct("dump_day", "landed_at", "average_rating", "num_votes")).alias("v"))
    return _run(latest.select("tconst", "v.*"), sink, checkpoint, every)


def latest_ratings(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version per title across all batches written to ``sink``."""
    best = spark.read.parquet(sink).groupBy("tconst").agg(
        F.max(F.struct("dump_day", "landed_at", "average_rating", "num_votes")).alias("v"))
    return best.select("tconst", F.col("v.dump_day").cast("date").alias("dump_day"), "v.landed_at",
                       "v.average_rating", "v.num_votes")


def ratings_feed_stream(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    """Stream the snapshot's feed, then publish the latest values as a table."""
    work = work or fresh_dir(spark, "latest_ratings")
    run_latest_ratings(spark, snapshot_feed(raw_dir), f"{work}/sink", f"{work}/checkpoint", pattern="*")
    write_parquet(latest_ratings(spark, f"{work}/sink"), f"{work}/latest_ratings")
    return spark.read.parquet(f"{work}/latest_ratings")


# ---------------------------------------------------------------------------
# Arrivals per UTC day


def run_arrivals(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                 pattern: str = "*.parquet", files_per_batch: int | None = None,
                 every: str | None = None) -> StreamingQuery | None:
    """Count arrivals per one-day window of ``landed_at`` and title.

    Distinct titles per window need the per-title level; counting it as an
    ordinary keyed aggregate keeps the count exact. There is no watermark:
    files may land in any order, and every row counts. State holds one row per
    day and title, which suits the RocksDB state store."""
    rows = feed_stream(spark, source_dir, pattern, files_per_batch)
    per_title = (rows.groupBy(F.window("landed_at", "1 day").alias("w"), "tconst")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(late_flag(F.col("dump_day"), F.col("landed_at"))).alias("late_rows")))
    return _run(per_title.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                 "tconst", "rows", "late_rows"), sink, checkpoint, every)


def arrivals_per_day(spark: SparkSession, sink: str) -> DataFrame:
    """Rows, distinct titles and late rows per window, from the newest
    running count of each (window, title) in the sink."""
    newest = spark.read.parquet(sink).groupBy("window_start", "window_end", "tconst").agg(
        F.max_by(F.struct("rows", "late_rows"), "batch_id").alias("c"))
    return newest.groupBy("window_start", "window_end").agg(
        F.sum("c.rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("titles"),
        F.sum("c.late_rows").cast("bigint").alias("late_rows"))


def feed_arrivals_per_day(spark: SparkSession, raw_dir: str, work: str | None = None) -> DataFrame:
    work = work or fresh_dir(spark, "arrivals")
    run_arrivals(spark, snapshot_feed(raw_dir), f"{work}/sink", f"{work}/checkpoint", pattern="*")
    return arrivals_per_day(spark, f"{work}/sink")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw feed view

RATINGS_FEED_STREAM_SQL = """
SELECT tconst, dump_day, landed_at AT TIME ZONE 'UTC' AS landed_at,
       CASE WHEN regexp_full_match(averageRating, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN TRY_CAST(averageRating AS DOUBLE) END AS average_rating,
       CASE WHEN regexp_full_match(numVotes, '-?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END AS num_votes
FROM (SELECT DISTINCT * FROM ratings_feed)
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC, landed_at DESC) = 1
"""

FEED_ARRIVALS_PER_DAY_SQL = """
SELECT to_timestamp(epoch_us(landed_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp(epoch_us(landed_at) // 86400000000 * 86400 + 86400) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS rows, count(DISTINCT tconst) AS titles,
       count(*) FILTER (WHERE epoch_us(landed_at) >= (dump_day - DATE '1970-01-01' + 2) * 86400000000) AS late_rows
FROM ratings_feed
GROUP BY ALL
"""
