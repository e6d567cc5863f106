"""Document quality from the shape of the text: a regularised quadratic
discriminant over document statistics.

Each label gets a normal distribution of the statistics. A document's score is
the calibrated difference of the two log densities. Training gathers only sums
over the labelled documents, so its cost on the driver does not depend on how
many there are; scoring is one pass over the texts.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

STATISTICS = ("log_chars", "word_length", "upper", "digits", "marks", "symbols", "repeated_words", "repeated_pairs",
              "line_length", "closed_lines", "common_character")
#: Share of the pooled covariance in each label's, and of its diagonal in both.
POOLED, DIAGONAL = 0.2, 0.05
THRESHOLD = 0.3
#: Labelled documents that a discriminant is fitted to, about; of more, an even sample is taken.
FITTED_DOCUMENTS = 50_000
#: Ordinary prose added to every text before shares are taken, so that a few odd characters in a short text say little.
TYPICAL_CHARS, TYPICAL_WORDS = 120, 20
UPPER, LETTER, DIGIT, SPACE, MARK, SYMBOL = range(6)
#: Marks of ordinary prose; every other mark is a symbol.
PROSE_MARKS = ".,;:!?'\"()-¿¡«»„“”‘’–—…"


@functools.cache
def _character_classes() -> np.ndarray:
    """Class of every character up to U+FFFF; later ones count as the last."""
    def kind(code: int) -> int:
        char = chr(code)
        category = unicodedata.category(char)
        if char.isspace():
            return SPACE
        if category[0] in "LM":
            return UPPER if category == "Lu" else LETTER
        return DIGIT if category[0] == "N" else MARK if char in PROSE_MARKS else SYMBOL

    return np.fromiter(map(kind, range(1 << 16)), np.uint8, 1 << 16)


def document_statistics(text: str) -> np.ndarray:
    """STATISTICS of one whole text, on scales where they spread evenly: the
    logarithm of counts, the square root of shares. An empty text has zeros."""
    if not text or text.isspace():
        return np.zeros(len(STATISTICS))
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = np.bincount(_character_classes()[np.minimum(codes, 0xFFFF)], minlength=6)
    visible = max(1, len(codes) - classes[SPACE])
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    common = np.bincount(np.minimum(codes, 0xFFFF), minlength=33)
    common[[9, 10, 13, 32]] = 0
    share = lambda count, typical=0.0: np.sqrt((count + typical * TYPICAL_CHARS) / (visible + TYPICAL_CHARS))
    repeated = lambda items: np.sqrt((len(items) - len(set(items))) / (len(items) + TYPICAL_WORDS))
    closed = sum(line.rstrip()[-1] in ".!?…\"'" for line in lines)
    return np.array([
        np.log1p(len(codes)), np.log((visible + TYPICAL_CHARS) / (len(words) + TYPICAL_WORDS)),
        share(classes[UPPER], 0.03), share(classes[DIGIT]), share(classes[MARK], 0.03), share(classes[SYMBOL]),
        repeated(words), repeated(list(zip(words, words[1:], strict=False))),
        np.log((len(codes) + TYPICAL_CHARS) / (len(lines) + 1)), np.sqrt((closed + 1) / (len(lines) + 1)),
        share(common.max(), 0.12)])


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield pd.Series([document_statistics(text or "") for text in part], dtype=object)


@dataclass(frozen=True)
class Density:
    """A normal density with the Cholesky factor of its covariance inverted
    once, so that a row's Mahalanobis distance is one product."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Density:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))

    def log(self, rows: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((rows - self.mean) @ self.whitening.T).sum(axis=1)


@dataclass(frozen=True)
class Discriminant:
    """Scores rows of statistics from 0 to 1; higher means label 1 is likelier."""

    prior: float
    densities: tuple[Density, Density] | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.densities is None:
            return np.full(len(rows), self.prior)
        low, high = self.densities
        # statistics of one text are not independent measurements: per statistic, the evidence counts once
        evidence = (high.log(rows) - low.log(rows)) / np.sqrt(len(STATISTICS)) + np.log(self.prior / (1 - self.prior))
        return 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))


def fit_quality(labelled: DataFrame, pooled: float = POOLED, diagonal: float = DIAGONAL) -> Discriminant:
    """Fit to ``labelled``: text, and quality 0 or 1; rows with another or no
    label are left out. With a label missing altogether, every score is the
    share of label 1, or 0.5 without any label."""
    d = len(STATISTICS)
    rows = (labelled.where(F.col("quality").isin(0, 1))
            .select(F.col("quality").cast("int").alias("label"), statistics(F.col("text").cast("string")).alias("x")))
    x = [F.col("x")[i] for i in range(d)]
    products = [F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1)]
    sums = {r[0]: np.array(r[1:], float) for r in
            rows.groupBy("label").agg(F.count(F.lit(1)), *map(F.sum, x), *products).collect()}
    total = sum(s[0] for s in sums.values())
    if len(sums) < 2:
        return Discriminant(sums[1][0] / total if 1 in sums else 0.0 if 0 in sums else 0.5, None)
    means, covariances = [], []
    for label in (0, 1):
        n, mean = sums[label][0], sums[label][1:d + 1] / sums[label][0]
        second = np.zeros((d, d))
        second[np.tril_indices(d)] = sums[label][d + 1:] / n
        means.append(mean)
        covariances.append(second + np.tril(second, -1).T - np.outer(mean, mean))
    shared = sum(sums[label][0] * covariances[label] for label in (0, 1)) / total
    densities = []
    for mean, own in zip(means, covariances, strict=True):
        mixed = (1 - pooled) * own + pooled * shared
        mixed = (1 - diagonal) * mixed + diagonal * np.diag(np.diag(mixed)) + 1e-4 * np.eye(d)
        densities.append(Density.of(mean, mixed))
    return Discriminant(sums[1][0] / total, tuple(densities))


def quality_score(text: Column, model: Discriminant) -> Column:
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            rows = np.array([document_statistics(text or "") for text in part]).reshape(-1, len(STATISTICS))
            yield pd.Series(model.score(rows))

    return score(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never used for training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_document_quality(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS) -> Discriminant:
    """Fit to the labelled documents that are not held out, or to an even sample of
    about ``documents`` of them, chosen by id. Documents with null ids have no label.

    The sample is small whatever the corpus holds, so it is sent to the documents
    and no text is moved."""
    train = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    if (found := train.count()) > documents:
        train = train.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(documents / found * (1 << 30)))
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(train), "doc_id"))


def score_documents(docs: DataFrame, model: Discriminant) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted (1
    when the score reaches THRESHOLD). Null and empty texts are scored like any
    other text, as having no characters."""
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good_documents(docs: DataFrame, model: Discriminant) -> DataFrame:
    """The rows of ``docs`` whose score reaches THRESHOLD, unchanged."""
    return docs.where(quality_score(F.col("text"), model) >= THRESHOLD)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs, fit_document_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")))
