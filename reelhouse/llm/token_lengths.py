"""What any context limit would cost a corpus, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tokenizer import vocabulary_path, word_ids
from reelhouse.session import shared_dir

#: Lengths per block of the two-level sums, so no task sees the whole histogram.
BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """tokens, documents: how many documents encode to each length. A null text
    counts as empty, with 0 tokens."""
    path = vocabulary_path(vocabulary)

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = word_ids(path)
        for part in texts:
            yield pd.Series([len(ids.encode(text or "")) // 4 for text in part], dtype="int64")

    return (docs.select(tokens(F.col("text").cast("string")).alias("tokens"))
            .groupBy("tokens").agg(F.count(F.lit(1)).alias("documents")))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For every length that occurs, taken as the context limit: documents, how
    many have exactly that length; documents_within, how many fit whole, and
    share_within, their share; longer_documents; tokens_kept, the corpus total
    with every document cut off at the limit; tokens_lost by the cut.

    The share is the quantile function: the smallest limit with a share of at
    least q is the q-quantile of the lengths. Between two lengths that occur,
    tokens_kept grows by longer_documents per token, so the rows answer every
    limit. An empty histogram gives no rows.

    Sums over all longer documents are made of the sums of later blocks and the
    later lengths of the same block."""
    rows = histogram.select("tokens", "documents", F.floor(F.col("tokens") / BLOCK).alias("block"))
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("n"), F.sum(F.col("tokens") * F.col("documents")).alias("t"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("later_n"),
                           F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_t"),
                           F.sum("n").over(Window.partitionBy()).alias("all_n"),
                           F.sum("t").over(Window.partitionBy()).alias("all_t"))
    above = Window.partitionBy("block").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("later_n") + F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.col("later_t") + F.coalesce(F.sum(F.col("tokens") * F.col("documents")).over(above), F.lit(0))
    sums = rows.join(blocks, "block").select("tokens", "documents", "all_n", "all_t", longer.alias("longer_documents"),
                                             longer_tokens.alias("longer_tokens"))
    lost = F.col("longer_tokens") - F.col("longer_documents") * F.col("tokens")
    within = F.col("all_n") - F.col("longer_documents")
    return sums.select("tokens", "documents", within.alias("documents_within"), (within / F.col("all_n")).alias("share_within"),
                       "longer_documents", (F.col("all_t") - lost).alias("tokens_kept"), lost.alias("tokens_lost"))


def document_context_limits(spark: SparkSession, tables: str) -> DataFrame:
    """Every context limit's answers over all documents. The histogram is kept,
    as it is read twice and the texts should be encoded once."""
    shared_dir(spark)
    return context_limits(length_histogram(spark.read.parquet(f"{tables}/documents.parquet")).checkpoint())
