"""Finding benchmark passages in documents, with Spark's own functions only.

A passage is looked for in windows as long as a benchmark item. Only a window
that shares a run of five words with an item can be similar to one, so windows
are placed where such runs line up. Each window gets a SimHash fingerprint; an
index over blocks of the fingerprint finds every item within a Hamming radius;
and the exact similarity of the five-word shingles, each with its count,
decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.rows import unused_name

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints at most 23 bits apart differ in at most two bits of one of their eight blocks. Passages that are
#: similar enough are about 9 bits apart, and the radius is nearly five standard deviations more.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS, RADIUS = 8, 8, 2, 23


def words_of(text: Column) -> Column:
    """Words in lower case; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words, in order."""
    run = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)])
    return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS), run)
                  ).otherwise(F.array().cast("array<bigint>"))


def fingerprint_of(words: Column) -> Column:
    """64-bit SimHash: each bit is the majority of that bit over the words' hashes."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def with_bit(value: Column, bit: Column) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1))
        return value.bitwiseOR(F.when(ones * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
                               .otherwise(F.lit(0).cast("bigint")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), with_bit)


def block_of(fingerprint: Column, block: Column | int) -> Column:
    block = F.lit(block) if isinstance(block, int) else block
    return F.call_function("shiftrightunsigned", fingerprint, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))


def first_near_block(differing: Column) -> Column:
    """The first block in which two fingerprints with these ``differing`` bits are near."""
    return F.coalesce(*[F.when(F.bit_count(block_of(differing, b)) <= BLOCK_RADIUS, F.lit(b)) for b in range(BLOCKS)])


def numbered(shingles: Column) -> Column:
    """Shingles with each repeat told apart, so that sets compare as bags."""
    ordered = F.array_sort(shingles)
    return F.transform(ordered, lambda s, i: F.xxhash64(s, i - F.array_position(ordered, s)))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id, words and shingles of the items of at least five words."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    return items.where(F.size("words") >= SHINGLE_WORDS).select("item_id", "words", shingles_of(F.col("words")).alias("shingles"))


def short_items(benchmark: DataFrame) -> DataFrame:
    """item_id and words of the items of one to four words. Such a phrase inside
    other text is no evidence."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    return items.where(F.size("words").between(1, SHINGLE_WORDS - 1)).distinct()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, every_pair: bool = False) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id,
    start (words before the most similar window) and similarity (weighted
    Jaccard, ``similarity`` or more; equal ones take the first window).

    Whole texts are searched. Case, punctuation and white space do not count.
    Items of fewer than five words are found only in documents that hold nothing
    else. Documents without an id, and empty or null texts, have no matches. Rows
    repeated with one id give one row. Other columns are ignored.

    With ``every_pair`` no fingerprints are used: each window is compared with
    every item whose runs placed it, however far apart the fingerprints are."""
    items = benchmark_items(benchmark).withColumn("item", F.xxhash64("item_id", "words"))  # an item may lack an id
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", words_of(F.col("text")).alias("words"))

    runs = items.select("item", F.size("words").alias("length"), F.posexplode("shingles").alias("offset", "shingle")).distinct()
    placed = (texts.select("doc_id", F.posexplode(shingles_of(F.col("words"))).alias("at", "shingle")).join(runs, "shingle")
              .select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "length", "item"))
    windows = placed.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "item") if every_pair else
                                                         F.struct("start", "length")).alias("windows"))
    cut = lambda w: F.struct(w.alias("place"), F.slice(F.col("words"), w["start"] + 1, w["length"]).alias("words"))
    # one document may hold very many items, so its windows are dealt to all tasks
    windows = (texts.join(windows, "doc_id").select("doc_id", F.explode(F.transform("windows", cut)).alias("w"))
               .select("doc_id", "w.place.*", "w.words").repartition("doc_id", "start"))
    marked = windows.withColumn("bag", numbered(shingles_of(F.col("words"))))
    bags = items.select("item", "item_id", numbered(F.col("shingles")).alias("item_bag"))
    if not every_pair:
        blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
        near = [sum(1 << bit for bit in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        index = (items.select("item", fingerprint_of(F.col("words")).alias("item_print")).withColumn("block", blocks)
                 .withColumn("flips", F.explode(F.array(*map(F.lit, near))))
                 .select("item", "item_print", "block", block_of(F.col("item_print"), F.col("block")).bitwiseXOR(F.col("flips")).alias("value")))
        asked = (marked.withColumn("print", fingerprint_of(F.col("words"))).drop("words").withColumn("block", blocks)
                 .withColumn("value", block_of(F.col("print"), F.col("block"))))
        differing = F.col("print").bitwiseXOR(F.col("item_print"))
        # a pair near in several blocks is taken in the first of them
        marked = (asked.join(index, ["block", "value"])
                  .where((F.bit_count(differing) <= RADIUS) & (first_near_block(differing) == F.col("block"))))
    common = F.size(F.array_intersect("bag", "item_bag"))
    scored = marked.join(bags, "item").select(
        "doc_id", "item_id", "start", (common / (F.size("bag") + F.size("item_bag") - common)).alias("similarity"))
    whole = texts.where(F.size("words").between(1, SHINGLE_WORDS - 1)).join(short_items(benchmark), "words").select(
        "doc_id", "item_id", F.lit(0).alias("start"), F.lit(1.0).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before")))
    return (scored.where(F.col("similarity") >= similarity).unionByName(whole).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage. Rows are told apart
    by id and text together, so texts that share an id, or have none, are judged
    each for itself."""
    row = unused_name(docs, "row")
    # 128 bits, so that no two of any number of documents are taken for one
    rows = docs.withColumn(row, F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(1), "text", "doc_id").alias("b")))
    found = benchmark_matches(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(row)).distinct()
    return rows.join(found, row, "left_anti").select(*docs.columns)


def document_benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return benchmark_matches(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
