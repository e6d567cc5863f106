"""Exact ranking of documents by the terms they share with short queries.

A document is a sparse vector with a weight per term, and a query one with counts,
so a score is their inner product. Each task arranges its documents in ball trees: a
ball holds documents near a centre, and none of them can score more than the centre
does plus the radius times the query's length, both measured in each term's spread
within the ball. Balls are opened from the most
promising one on, until none can reach a query's results so far. Documents in an
opened leaf are scored exactly, in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.parquet import stored

RESULTS = 20
#: Documents of one tree, and of one leaf.
TREE, LEAF = 8192, 128
#: Queries that a task holds at once.
QUERY_BLOCK = 4096
#: Keeps ASCII letters, in lower case, and digits; all else in ASCII separates terms. Other characters stay.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in UTF-8, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


@dataclass(frozen=True)
class Rows:
    """Sparse rows: the terms and values of all rows one after the other."""

    terms: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def sums(self, of_term: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """Each row's inner product with ``of_term``, which has a value per term.
        No row is empty."""
        starts = self.starts[first:(len(self.starts) - 1 if last is None else last) + 1]
        part = slice(starts[0], starts[-1])
        return np.add.reduceat(self.values[part] * of_term[self.terms[part]], starts[:-1] - starts[0])

    def take(self, rows: np.ndarray) -> Rows:
        lengths = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], lengths)
        return Rows(self.terms[at], self.values[at], starts)

    def mean(self, width: int) -> np.ndarray:
        return np.bincount(self.terms, self.values, width) / (len(self.starts) - 1)


class BallTree:
    """Documents in the order of the leaves, and for each ball its centre, the
    spread of each term around it, its radius in units of that spread, and the
    documents or the two balls inside.

    With one unit for all terms, texts lie so far apart that no ball could be left
    out. A term's own spread is small where the ball's documents agree on it, and
    zero where none holds it."""

    def __init__(self, ids: np.ndarray, docs: Rows, weights: np.ndarray):
        self.centres, self.spreads, self.radii, self.inside = [], [], [], []
        space = Rows(docs.terms, docs.values * weights[docs.terms].astype(float), docs.starts)
        order: list[np.ndarray] = []
        self._placed = 0
        self._build(np.arange(len(ids)), space, len(weights), order)
        order = np.concatenate(order)
        self.ids, self.docs = ids[order], docs.take(order)
        self.centres, self.variances, self.radii = np.array(self.centres), np.square(self.spreads), np.array(self.radii)

    def _build(self, members: np.ndarray, space: Rows, width: int, order: list[np.ndarray]) -> int:
        own = space.take(members)
        squared = Rows(own.terms, own.values ** 2, own.starts)
        centre, square = own.mean(width), squared.mean(width)
        spread = np.sqrt(np.maximum(square - centre ** 2, 0) + 1e-9 * square)
        unit = np.divide(1, spread ** 2, out=np.zeros(width), where=spread > 0)
        lengths, shared, middle = squared.sums(unit), own.sums(centre * unit), centre ** 2 @ unit
        distances = np.maximum(lengths - 2 * shared + middle, 0)
        ball = len(self.radii)
        self.centres.append(centre)
        self.spreads.append(spread)
        # rounding grows with the numbers subtracted, not with the distance that is left
        self.radii.append(math.sqrt(distances.max() + 1e-12 * (lengths.max() + 2 * shared.max() + middle)))
        self.inside.append(None)
        if len(members) <= LEAF:
            self.inside[ball] = (self._placed, self._placed + len(members))
            self._placed += len(members)
            order.append(members)
            return ball
        # divide between the document farthest from the centre and the one farthest from that
        dense = lambda row: np.bincount(own.take(np.array([row])).terms, own.take(np.array([row])).values, width)
        squares = squared.sums(np.ones(width))
        one = dense((squares - 2 * own.sums(centre)).argmax())
        other = dense((squares - 2 * own.sums(one)).argmax())
        half = np.argsort(own.sums(one - other), kind="stable")
        near, far = members[half[:len(half) // 2]], members[half[len(half) // 2:]]
        self.inside[ball] = [self._build(near, space, width, order), self._build(far, space, width, order)]
        return ball

    def search(self, queries: np.ndarray, weights: np.ndarray, best: list[Best]) -> None:
        """Add this tree's documents to the ``best`` ones of each query, a row of
        ``queries`` with its count of each term."""
        most = queries @ self.centres.T + np.sqrt(np.square(queries) @ self.variances.T) * self.radii
        most = most * (1 + 1e-9) + 1
        for query, bounds, found in zip(queries, most, best, strict=True):
            value = query.astype(np.int64) * weights
            waiting = [(-bounds[0], 0)]
            while waiting and -waiting[0][0] >= found.least:
                _, ball = heapq.heappop(waiting)
                if isinstance(inside := self.inside[ball], list):
                    for child in inside:
                        heapq.heappush(waiting, (-bounds[child], child))
                else:
                    found.add(self.ids[slice(*inside)], self.docs.sums(value, *inside))


class Best:
    """The ``k`` highest scores above 0 so far, ties to smaller ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        reach = scores >= self.least
        if reach.any():
            ids, scores = np.concatenate([self.ids, ids[reach]]), np.concatenate([self.scores, scores[reach]])
            top = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[top], scores[top]
            if len(top) == self.k:
                self.least = self.scores[-1]


def _sparse(numbers: dict[bytes, int]) -> Callable:
    """Documents as their number of terms, and the terms that queries ask for with
    their counts."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                asked = Counter(filter(None, map(numbers.get, words)))
                lengths.append(len(words))
                terms.append(np.fromiter(asked.keys(), np.int32, len(asked)))
                counts.append(np.fromiter(asked.values(), np.int32, len(asked)))
            lists = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, lists), pa.array(counts, lists)],
                                             names=["doc_id", "length", "terms", "counts"])

    return read


def _search(queries: list[Counter], weights: np.ndarray, documents: int, all_terms: int, k: int) -> Callable:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(queries), len(weights)))
        for row, query in zip(counts, queries, strict=True):
            row[list(query)] = list(query.values())
        best = [Best(k) for _ in queries]

        def add(table: pa.Table) -> None:
            terms, tf = table["terms"].combine_chunks(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            lengths = np.diff(terms.offsets.to_numpy())
            share = 100 - 25 + (25 * table["length"].to_numpy() * documents) // all_terms
            values = (1_000_000_000 * tf) // (1000 * tf + 12 * np.repeat(share, lengths))
            starts = np.concatenate([[0], np.cumsum(lengths)])
            BallTree(table["doc_id"].to_numpy(), Rows(terms.flatten().to_numpy(), values, starts), weights).search(counts, weights, best)

        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                waiting.append(batch.slice(at, TREE))
                rows += waiting[-1].num_rows
                if rows >= TREE:
                    add(pa.Table.from_batches(waiting))
                    waiting, rows = [], 0
        if rows:
            add(pa.Table.from_batches(waiting))
        query = np.repeat(np.arange(len(queries)), [len(b.ids) for b in best])
        columns = [query, np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """For each query the ``k`` documents with the highest scores above 0, or all
    if fewer: item_id, rank (from 1), doc_id and score, equal scores by doc_id.
    ``docs`` holds doc_id and text, ``queries`` item_id and text.

    Terms are runs of letters and digits, and of any characters beyond ASCII. A
    rare term counts more; a term repeated in a document counts less each time,
    and less in a long document. A term repeated in a query counts each time.

    Null and empty texts have no terms. Documents without an id take no part.
    Rows repeated in ``docs`` are ranked each; those repeated in ``queries`` are
    asked once. Other columns are ignored. Queries are held in blocks, and the
    documents' vectors are read once for each block."""
    spark = docs.sparkSession
    asked = [(row.item_id, Counter(terms_of(row.text))) for row in queries.select("item_id", "text").distinct().collect()]
    # numbers start from 1, so that none of them is false
    numbers = {term: i for i, term in enumerate(sorted({t for _, query in asked for t in query}), 1)}
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    vectors = stored(texts.mapInArrow(_sparse(numbers), "doc_id long, length long, terms array<int>, counts array<int>")
                     .where("length > 0"), "document-vectors")
    documents, all_terms = vectors.agg(F.count(F.lit(1)), F.sum("length")).first()
    weights = np.zeros(len(numbers) + 1, np.int64)
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    found = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    vectors = vectors.where(F.size("terms") > 0)
    for at in range(0, len(asked), QUERY_BLOCK):
        block = asked[at:at + QUERY_BLOCK]
        counts = [Counter({numbers[t]: n for t, n in query.items()}) for _, query in block]
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query long, item_id long")
        rows = vectors.mapInArrow(_search(counts, weights, documents, all_terms, k), "query long, doc_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.append(top.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
