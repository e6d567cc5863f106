"""Groups of nearly equal documents.

A document is the bag of its five-word shingles, each with its count. BagMinHash
signatures agree in a component with a probability equal to the weighted
Jaccard similarity of two bags. Documents that agree in a whole band of
components are candidates, and only pairs whose bags really overlap enough are
linked. Linked documents form a class.

Within a band's bucket, every document is first compared with one hub, the
document that meets most others. A group of n near copies then needs n
comparisons, not n squared. Documents of one hub that these links leave in
different classes are compared with each other afterwards, so a hub that is
like neither of two documents hides no link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.rows import unused_name
from reelhouse.operators.graph import link_components
from reelhouse.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair at similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, ROWS = 32, 5
COMPONENTS = BANDS * ROWS
#: One bit of each component: two documents at similarity 0.8 differ in 16 of 160 bits on average, and in more than 38 once
#: in ten million times.
MOST_DIFFERING = 38
#: Expected number of empty components after the first span of time is exp(-SLACK).
SLACK = 6.0
#: Documents in a block of a group.
BLOCK = 256
#: Shingles handled at once.
CHUNK = 1 << 18
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Splitmix finaliser: spreads every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class WordHashes(dict):
    """Hash of a word in lower case without punctuation; 0 if nothing is left.
    Starts afresh when it has grown too large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 16:
            self.clear()
        plain = "".join(filter(str.isalnum, word.lower()))
        self[word] = value = xxhash.xxh3_64_intdigest(plain) or 1 if plain else 0
        return value


HASHES = WordHashes()


def word_hashes(text: str) -> np.ndarray:
    words = text.split()
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    return hashes[hashes != 0]


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it is shorter."""
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return words
    out = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out * STEP + words[i:len(words) - width + 1 + i])
    return out


def bag_signatures(features: np.ndarray, counts: np.ndarray, docs: np.ndarray, n: int, size: int = COMPONENTS) -> np.ndarray:
    """BagMinHash signatures, one row per document 0 to n - 1, of the bags given
    as (document, feature, count) entries.

    Every feature has a Poisson process over time and weight, the same in all
    documents. A document sees the points below its count, and each component
    keeps the earliest point assigned to it. The weight axis is cut into the
    levels [0, 1), [1, 2), [2, 4), ..., each with a process of its own, so only
    levels that a count reaches are generated. Points are generated up to the
    time by which all components of a document are probably filled, and twice
    as far for the documents where some are not."""
    out = np.full(n * size, np.inf)
    totals = np.bincount(docs, counts, n)
    horizon = np.divide(size * (np.log(size) + SLACK), totals, where=totals > 0, out=np.zeros(n))
    entries = np.arange(len(features))
    while len(entries):
        level = 0
        while len(reach := entries[counts[entries] > (low := (1 << level) >> 1)]):
            state = _mixed(features[reach] + np.uint64((level + 1) * int(STEP) % 2**64))
            doc, count, rate = docs[reach], counts[reach], max(1, low)
            time = np.zeros(len(reach))
            while len(state):
                state = state + STEP
                point = _mixed(state)
                time = time - np.log(_uniform(point)) / rate
                near = time <= horizon[doc]
                state, doc, count, time, point = state[near], doc[near], count[near], time[near], point[near]
                place = _mixed(point + STEP)
                component = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
                seen = low + rate * ((place >> np.uint64(32)).astype(np.float64) * 2.0**-32) < count
                np.minimum.at(out, (doc * size + component)[seen], time[seen])
            level += 1
        missing = np.isinf(out.reshape(n, size)).any(axis=1) & (totals > 0)
        entries = entries[missing[docs[entries]]]
        horizon[missing] *= 2
    return out.reshape(n, size).astype(np.float32)  # rounding hides last-bit differences between processors


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_key, shingles, bands and sketch of each document."""

    def sketched(ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
        bags = [np.unique(shingles(w), return_counts=True) for w in words]
        sizes = np.array([counts.sum() for _, counts in bags])
        docs = np.repeat(np.arange(len(bags)), [len(features) for features, _ in bags])
        signature = bag_signatures(np.concatenate([b[0] for b in bags]), np.concatenate([b[1] for b in bags]), docs, len(bags))
        bits = _mixed(signature.view(np.uint32).astype(np.uint64) + STEP)
        bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(bags), BANDS))
        for row in range(ROWS):
            bands = _mixed(bands * STEP + bits[:, row::ROWS])
        sketch = np.packbits((bits & np.uint64(1)).astype(bool), axis=1)
        sketch = np.pad(sketch, ((0, 0), (0, -sketch.shape[1] % 8))).view(np.int64)
        lists = lambda table: pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32),
                                                       pa.array(table.ravel(), pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([xxhash.xxh3_128_digest(w.tobytes()) for w in words], pa.binary()),
             pa.array(sizes, pa.int64()), lists(bands.view(np.int64)), lists(sketch)],
            names=["doc_id", "text_key", "shingles", "bands", "sketch"])

    for batch in batches:
        ids, words, held = [], [], 0
        for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            ids.append(doc_id)
            words.append(word_hashes(text or ""))
            held += len(words[-1])
            if held >= CHUNK:
                yield sketched(ids, words)
                ids, words, held = [], [], 0
        if ids:
            yield sketched(ids, words)


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and bag: the shingles of a text, each occurrence numbered, so that the
    overlap of two bags is the overlap of two sets."""
    for batch in batches:
        bags = []
        for text in batch.column("text").to_pylist():
            features, counts = np.unique(shingles(word_hashes(text or "")), return_counts=True)
            first = np.repeat(np.cumsum(counts) - counts, counts)
            occurrence = (np.arange(len(first)) - first).astype(np.uint64)
            bags.append(_mixed(np.repeat(features, counts) + occurrence * STEP).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(bags, pa.list_(pa.int32()))], names=["node", "bag"])


def similar(a: str, b: str, similarity: float) -> Column:
    """Whether two columns of bags have a weighted Jaccard similarity of at least
    ``similarity``, told by the least overlap that bags of their sizes need."""
    needed = (F.size(a) + F.size(b)) * (similarity / (1 + similarity))
    return F.size(F.array_intersect(a, b)) >= needed - 1e-6


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs`` with an id: doc_id, class_id (the smallest
    doc_id of its class) and class_documents.

    Documents are of one class when a chain of pairs with a weighted Jaccard
    similarity of at least ``similarity`` (0.8 or more) connects them. Case,
    punctuation and white space do not count. Texts of fewer than five words
    are alike only when equal; null texts count as empty, and all texts without
    a word are equal. Rows without an id take no part. Columns other than
    doc_id and text are ignored."""
    shared_dir(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = texts.mapInArrow(_sketches, "doc_id long, text_key binary, shingles long, bands array<long>, "
                                           "sketch array<long>").checkpoint()
    # copies share all but their id, so one of them stands for all
    nodes = sketches.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("shingles").alias("shingles"),
                                             F.first("bands").alias("bands"), F.first("sketch").alias("sketch")).checkpoint()
    banded = nodes.where("shingles > 0").select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = banded.join(sizes, "band").checkpoint()
    # of a text and its edited copies, the least edited one meets the others most often, and is like most of them
    met = members.groupBy("node").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "node").groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    # most buckets of a group have the same hub, so a document is in few hubs' groups and not once more for every band
    groups = members.join(hubs, "band").select("hub", "node").distinct().checkpoint()
    spokes = groups.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))

    involved = members.select("node").distinct()
    bags = (texts.withColumnRenamed("doc_id", "node").join(involved, "node").select("node", "text")
            .mapInArrow(_bags, "node long, bag array<int>").dropDuplicates(["node"]).checkpoint())

    bag = lambda side: bags.select(F.col("node").alias(side), F.col("bag").alias(f"bag_{side}"))
    links = (spokes.join(bag("a"), "a").join(bag("b"), "b").where(similar("bag_a", "bag_b", similarity))
             .select("a", "b").checkpoint())
    links = links.unionByName(_remaining_links(groups, nodes, bags, link_components(links), similarity)).checkpoint()
    labels = link_components(links).withColumnRenamed("label", "class_id")
    classes = nodes.select("text_key", "node").join(labels, "node", "left").select(
        "text_key", F.coalesce("class_id", "node").alias("class_id"))
    classed = sketches.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "class_id")
    sizes = classed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_documents"))
    return classed.join(sizes, "class_id").select("doc_id", "class_id", "class_documents")


def _remaining_links(groups: DataFrame, nodes: DataFrame, bags: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Links within a hub's group between documents that the links so far leave in
    different classes. Members of a group's largest class are compared with the
    others only, never with each other. Both sides are dealt into blocks, so a
    large group makes many small comparisons of two blocks.

    Signatures first tell which documents have a possible partner at all; only
    those are compared by their bags. Both comparisons are join conditions, so
    pairs that fail them are never rows."""
    labelled = groups.join(labels, "node", "left").select("hub", "node", F.coalesce("label", "node").alias("label"))
    mixed = (labelled.groupBy("hub", "label").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("hub").agg(F.max(F.struct("n", "label")).alias("largest"), F.sum("n").alias("n"))
             .where("n > largest.n")
             .select("hub", F.col("largest.label").alias("largest"), F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("few_blocks"),
                     F.ceil(F.col("n") / BLOCK).alias("all_blocks")))
    hubs = groups.groupBy("node").agg(F.sort_array(F.collect_list("hub")).alias("hubs"))  # one for each band at most
    rows = (labelled.join(mixed, "hub").join(hubs, "node").join(nodes.select("node", "shingles", "sketch"), "node").checkpoint())
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    few = rows.where("label != largest").withColumn("i", own("few_blocks")).withColumn("j", every("all_blocks"))
    whole = rows.withColumn("i", every("few_blocks")).withColumn("j", own("all_blocks"))
    differing = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(-(-COMPONENTS // 64)))
    # a pair that meets in several groups is compared in the first of them
    possible = ((F.col("a.hub") == F.col("b.hub")) & (F.col("a.i") == F.col("b.i")) & (F.col("a.j") == F.col("b.j"))
                & (F.col("a.label") != F.col("b.label"))
                & (F.least("a.shingles", "b.shingles") >= F.greatest("a.shingles", "b.shingles") * similarity)
                & (differing <= MOST_DIFFERING) & (F.get(F.array_intersect("a.hubs", "b.hubs"), F.lit(0)) == F.col("a.hub")))
    # few bytes make much work here, so the number of tasks is given and not left to the size of the data
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = lambda table: table.repartition(tasks, "hub", "i", "j")
    partnered = lambda side, others: cells(cells(side).alias("a").join(cells(others).alias("b"), possible, "left_semi").join(bags, "node"))
    once = (F.col("b.label") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    return (partnered(few, whole).alias("a").join(partnered(whole, few).alias("b"), possible & once & similar("a.bag", "b.bag", similarity))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest id. Rows are
    told apart by id and text together, so of repeated rows one stays, and texts
    that share an id, or have none, are judged each for itself."""
    row, check = unused_name(docs, "row"), unused_name(docs, "check")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text")).withColumn(check, F.xxhash64(F.lit(1), "text", "doc_id"))
    classes = near_duplicate_classes(rows.select(F.col(row).alias("doc_id"), "text"), similarity).where("class_documents > 1")
    members = (classes.select(F.col("doc_id").alias("row"), "class_id").distinct()
               .join(rows.select(F.col(row).alias("row"), F.col(check).alias("check"), "doc_id").distinct(), "row").checkpoint())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = members.groupBy("class_id").agg(first.alias("row"))
    # among billions of rows, a few unrelated ones share a 64-bit hash; which of them is the copy is unknown, so all stay
    shared = members.groupBy("row").agg(F.min("check").alias("a"), F.max("check").alias("b")).where("a != b")
    surplus = members.join(kept, "row", "left_anti").join(shared, "row", "left_anti").select(F.col("row").alias(row))
    return rows.join(surplus, row, "left_anti").dropDuplicates([row, check]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet"))
