"""Exact nearest vectors by inner product, through global score histograms.

Queries and vectors are dealt into blocks, and each pair of blocks is scored by a
task of its own. Counts of the scores of all tasks, first in coarse and then in fine
bins, locate each query's k-th best score; a last pass returns the vectors that reach
it. So the number of jobs is the same for any number of queries and vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.parquet import stored

SCALE = 1024
NEIGHBOURS = 10
#: About how many queries and vectors meet in one task, and how many of the vectors are scored at once.
QUERY_BLOCK, VECTOR_BLOCK, ROWS = 1024, 32768, 2048
#: Bits dropped from a score to get its bin, pass by pass.
BIN_SHIFTS = (10, 0)
NONE = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Whether all components are there and finite; an empty vector has none to miss."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))


def whole_numbers(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """floor(1024 x) of each component; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return np.floor(SCALE * out)


def _vectors(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.asarray(v, float) for v in column.to_numpy()]


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(vec_ids, scores by query and vector). Scores that cannot be among a query's
    best ones, and that of its own row, are NONE."""
    asked = _vectors(queries["query"])
    width = max(map(len, asked), default=0)
    block, ids, least = whole_numbers(asked, width), queries["query_id"].to_numpy(), queries["least"].to_numpy()
    for at in range(0, vectors.num_rows, ROWS):
        part = vectors.slice(at, ROWS)
        rows, row_ids = whole_numbers([v[:width] for v in _vectors(part["embedding"])], width), part["vec_id"].to_numpy()
        largest = width * np.abs(rows).max(initial=0) * np.abs(block).max(initial=0)
        kind = np.float64 if largest < 2**53 else np.int64  # floats are exact up to there, and fast
        scores = (block.astype(kind) @ rows.astype(kind).T).astype(np.int64)
        scores[(ids[:, None] == row_ids) | (scores < least[:, None])] = NONE
        yield row_ids, scores


def _table(columns: list[np.ndarray], names: str) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=names.split())


def _histogram(k: int, shift: int) -> Callable:
    """(query_id, bin, n): how many scores of a block lie in each bin. Bins below
    the block's own k-th best score are left out, so a query has ``k`` at most."""
    def count(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        bins = [np.zeros((0, 3), np.int64)]
        best = np.full((queries.num_rows, k), NONE)
        for _, scores in _scores(queries, vectors):
            best = np.partition(np.concatenate([best, scores], axis=1), -k, axis=1)[:, -k:]
            query, row = np.nonzero((scores != NONE) & (scores >> shift >= best.min(axis=1)[:, None] >> shift))
            pairs, n = np.unique(np.stack([query, scores[query, row] >> shift], axis=1), axis=0, return_counts=True)
            bins.append(np.column_stack([pairs, n]))
        query, place, n = np.concatenate(bins).T
        keep = place >= best.min(axis=1)[query] >> shift
        return _table([queries["query_id"].to_numpy()[query[keep]], place[keep], n[keep]], "query_id bin n")

    return count


def _reaching(k: int) -> Callable:
    """The vectors of a block that reach each query's k-th best score; of ties, the
    k smallest ids."""
    def select(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        kept = np.zeros((0, 3), np.int64)
        for ids, scores in _scores(queries, vectors):
            query, row = np.nonzero(scores != NONE)
            kept = np.concatenate([kept, np.stack([query, scores[query, row], ids[row]], axis=1)])
            kept = kept[np.lexsort((kept[:, 2], -kept[:, 1], kept[:, 0]))]
            first = np.searchsorted(kept[:, 0], kept[:, 0])
            kept = kept[np.arange(len(kept)) - first < k]
        return _table([queries["query_id"].to_numpy()[kept[:, 0]], kept[:, 2], kept[:, 1]], "query_id vec_id score")

    return select


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each query the ``k``
    vectors with the highest inner products of floor(1024 x), ties to the
    smaller vec_id, or all vectors if there are fewer. Both tables hold vec_id
    and embedding.

    A query's own vec_id is no candidate. Rows without an id, and vectors that
    are null or hold a null or non-finite component, take no part. Vectors of
    different lengths compare as if the shorter ended in zeros. Of queries with
    one id, one is asked. Scores must fit a 64-bit integer."""
    ready = lambda table: table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), "embedding")
    asked, rows = ready(queries).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id"), ready(vectors)
    across, down = max(1, -(-asked.count() // QUERY_BLOCK)), max(1, -(-rows.count() // VECTOR_BLOCK))
    own = lambda column, blocks: F.pmod(F.xxhash64(column), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    right = rows.withColumn("i", every(across)).withColumn("j", own("vec_id", down)).groupBy("i", "j")

    def scored(least: DataFrame | None, work: Callable, schema: str) -> DataFrame:
        known = asked.withColumn("least", F.lit(int(NONE))) if least is None else asked.join(least, "query_id", "left")
        left = known.select("query_id", F.col("embedding").alias("query"), F.coalesce("least", F.lit(int(NONE))).alias("least"),
                            own("query_id", across).alias("i")).withColumn("j", every(down))
        return left.groupBy("i", "j").cogroup(right).applyInArrow(work, schema)

    least = None
    for shift in BIN_SHIFTS:
        bins = scored(least, _histogram(k, shift), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        least = stored(bins.withColumn("reached", above).where(F.col("reached") >= k).groupBy("query_id")
                       .agg(F.call_function("shiftleft", F.max("bin"), F.lit(shift)).alias("least")), "score-bounds")
    found = scored(least, _reaching(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
