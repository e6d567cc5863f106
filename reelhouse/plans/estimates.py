"""Estimates: approximate distinct counts and quantiles, and a rating model.

The sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style
summaries for quantiles) are Spark's built-in aggregates: each task builds a
fixed-size sketch of its rows and only the sketches are shuffled and merged,
so memory per group does not grow with the group.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Bucketizer, CountVectorizer, Imputer, OneHotEncoder, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import ingest
from reelhouse.plans.feed import DAY_MICROS, typed_feed
from reelhouse.sources import dumps, specs
from reelhouse.sources.parquet import stored

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_people_per_category(credits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per credit category: estimated distinct people and exact credit rows."""
    return (credits.where(F.col("category").isNotNull())
            .groupBy("category").agg(
                F.approx_count_distinct("nconst", rsd).cast("double").alias("people"),
                F.count(F.lit(1)).alias("credits")))


def approx_runtime_quantiles(titles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per title type: runtime count and approximate 50th, 90th and 99th
    percentiles, each an observed runtime within a small rank error."""
    q = F.percentile_approx("runtime_minutes", list(QUANTILES), accuracy)
    per_type = (titles.where(F.col("runtime_minutes").isNotNull())
                .groupBy("title_type").agg(F.count(F.lit(1)).alias("titles"), q.alias("q")))
    return per_type.select("title_type", "titles", *[F.col("q")[i].cast("int").alias(name)
                                                     for i, name in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------------------
# Rating model

# The only title attributes the model may learn from.
FEATURE_COLUMNS = ("title_type", "is_adult", "start_year", "runtime_minutes", "genres")
# Decade edges for the start year and minute edges for the runtime; values
# outside fall into the first or last bucket.
YEAR_EDGES = [-float("inf")] + list(range(1900, 2040, 10)) + [float("inf")]
RUNTIME_EDGES = [-float("inf"), 15, 30, 45, 60, 75, 90, 105, 120, 150, 180, float("inf")]


def rating_features(titles: DataFrame) -> DataFrame:
    """Model inputs from title attributes only, with missing values made
    explicit so every title gets a prediction."""
    return titles.select("tconst", *FEATURE_COLUMNS).select(
        "tconst",
        F.coalesce("title_type", F.lit("(none)")).alias("f_type"),
        F.when(F.col("is_adult"), 1.0).otherwise(0.0).alias("f_adult"),
        F.col("start_year").cast("double").alias("f_year"),
        F.col("runtime_minutes").cast("double").alias("f_runtime"),
        F.when(F.col("start_year").isNull(), 1.0).otherwise(0.0).alias("f_year_missing"),
        F.when(F.col("runtime_minutes").isNull(), 1.0).otherwise(0.0).alias("f_runtime_missing"),
        F.coalesce(F.array_distinct(F.array_remove("genres", "")), F.array().cast("array<string>"))
        .alias("f_genres"))


def rating_model_stages() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="f_type", outputCol="f_type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["f_type_idx"], outputCols=["f_type_vec"], handleInvalid="keep"),
        Imputer(inputCols=["f_year", "f_runtime"], outputCols=["f_year_i", "f_runtime_i"], strategy="median"),
        Bucketizer(splitsArray=[YEAR_EDGES, RUNTIME_EDGES], inputCols=["f_year_i", "f_runtime_i"],
                   outputCols=["f_decade", "f_runtime_band"]),
        OneHotEncoder(inputCols=["f_decade", "f_runtime_band"], outputCols=["f_decade_vec", "f_runtime_vec"],
                      handleInvalid="keep"),
        CountVectorizer(inputCol="f_genres", outputCol="f_genre_vec", binary=True, minDF=1.0),
        VectorAssembler(inputCols=["f_type_vec", "f_adult", "f_year_missing", "f_runtime_missing",
                                   "f_decade_vec", "f_runtime_vec", "f_genre_vec"],
                        outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0,
                         maxIter=50),
    ])


def labelled(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    labels = ratings.where(F.col("average_rating").isNotNull()).select(
        "tconst", F.col("average_rating").alias("label"))
    return rating_features(titles).join(labels, "tconst")


def fit_rating_model(titles: DataFrame, ratings: DataFrame) -> PipelineModel:
    """Fit the rating model on every rated title. Training is MLlib's
    distributed least squares; only the small coefficient vector and the
    category vocabularies come back to the driver."""
    return rating_model_stages().fit(labelled(titles, ratings))


def predict_ratings(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """A prediction for every title, kept within the 1 to 10 scale."""
    scored = model.transform(rating_features(titles))
    clipped = F.least(F.lit(10.0), F.greatest(F.lit(1.0), F.col("prediction")))
    return scored.select("tconst", clipped.alias("predicted_rating"))


def rating_prediction(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    return predict_ratings(fit_rating_model(titles, ratings), titles)


def rmse(predictions: DataFrame, truth: DataFrame, column: str = "predicted_rating") -> float:
    row = (predictions.join(truth.select("tconst", F.col("average_rating").alias("y")), "tconst")
           .where(F.col("y").isNotNull())
           .agg(F.sqrt(F.avg((F.col(column) - F.col("y")) ** 2)).alias("e")).first())
    return float(row.e)


# ---------------------------------------------------------------------------
# Ratings that stand out

#: Parts that titles are dealt into; the model for one part learns from the others.
FOLDS = 5
MIDDLE_RATING = 5.5


def unexpected_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """How far each rated title lies above or below what its type, genres, start
    year and runtime suggest: tconst, average_rating, expected_rating, surprise.

    Unknown attributes, and titles missing from ``titles``, count as unknown and
    are a value of their own. No title's own rating shapes its expectation: least
    squares for a part of the titles is fitted to the other parts. Where no other
    part has a title, the middle of the scale is expected."""
    rated = ratings.where(F.col("average_rating").isNotNull()).select("tconst", F.col("average_rating").alias("label"))
    known = titles.select("tconst", "title_type", "start_year", "runtime_minutes", "genres", F.lit(None).cast("boolean").alias("is_adult"))
    rows = rating_features(rated.join(known, "tconst", "left")).join(rated, "tconst")
    # missing numbers have a mark of their own, so any value serves in their place
    rows = rows.withColumns({"f_year": F.coalesce("f_year", F.lit(2000.0)), "f_runtime": F.coalesce("f_runtime", F.lit(60.0)),
                             "f_genres": F.when(F.size("f_genres") > 0, F.col("f_genres")).otherwise(F.array(F.lit("(none)"))),
                             "fold": F.pmod(F.xxhash64("tconst"), F.lit(FOLDS)).cast("int")})
    rows = stored(rows, "rated-titles")
    sizes = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    expected = rows.withColumn("prediction", F.lit(MIDDLE_RATING))
    if len(sizes) > 1:
        features = Pipeline(stages=rating_model_stages().getStages()[:-1]).fit(rows).transform(rows)
        features = stored(features.select("tconst", "label", "fold", "features"), "rated-features")
        line = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01)
        parts = [line.fit(features.where(F.col("fold") != fold)).transform(features.where(F.col("fold") == fold)) for fold in sorted(sizes)]
        expected = parts[0]
        for part in parts[1:]:
            expected = expected.unionByName(part)
    rating = F.least(F.lit(10.0), F.greatest(F.lit(1.0), F.col("prediction")))
    return expected.select("tconst", F.col("label").alias("average_rating"), rating.alias("expected_rating"),
                           (F.col("label") - rating).alias("surprise"))


# ---------------------------------------------------------------------------
# Votes to come

#: Days whose growth tells how fast a title gains votes now.
GROWTH_DAYS = 14
#: Feed rows land up to this many days late.
LATE_DAYS = 10


def vote_forecast(ratings: DataFrame, feed: DataFrame, now: dt.date, target: dt.date) -> DataFrame:
    """Votes of each title as known at the start of day ``now`` (UTC), and those
    expected at the end of day ``target``: tconst, latest_votes, forecast_votes.

    The gain is a share of the votes gained in the last GROWTH_DAYS days plus a
    share of all votes. Both shares are fitted to an equally long stretch of days
    that ended early enough for its late rows to have landed. Rows that land from
    ``now`` on have no influence. Titles whose votes are unknown are left out."""
    ahead = target - now
    then = now - ahead - dt.timedelta(LATE_DAYS)

    def votes(landed: dt.date, last_day: dt.date | None = None):
        """Newest version of a title among rows landed before a day."""
        rows = F.unix_micros("landed_at") < F.unix_date(F.lit(landed)).cast("bigint") * DAY_MICROS
        rows = rows & (F.col("dump_day") <= F.lit(last_day)) if last_day else rows
        return F.max(F.when(rows, F.struct("dump_day", "landed_at", "num_votes")))

    growth = dt.timedelta(GROWTH_DAYS)
    moments = {"latest": votes(now), "before": votes(now, now - growth), "past": votes(then), "past_before": votes(then, then - growth),
               "outcome": votes(now, then + ahead)}
    known = feed.groupBy("tconst").agg(*[version.alias(name) for name, version in moments.items()])
    published = ratings.select("tconst", F.col("num_votes").alias("published"))
    stand = lambda name: F.when(F.col(name).isNotNull(), F.col(f"{name}.num_votes")).otherwise(F.col("published")).alias(name)
    titles = stored(known.join(published, "tconst", "full_outer").select("tconst", *[stand(name) for name in moments]), "votes")

    gain = lambda after, before: F.coalesce(F.col(after) - F.col(before), F.lit(0)).cast("double")
    fit = titles.where("past is not null and outcome is not null").select(
        gain("past", "past_before").alias("x"), F.col("past").cast("double").alias("y"), gain("outcome", "past").alias("z"))
    xx, xy, yy, xz, yz = (value or 0.0 for value in fit.agg(*[F.sum(F.col(a) * F.col(b)) for a, b in ("xx", "xy", "yy", "xz", "yz")]).first())
    of_gain, of_votes = np.linalg.lstsq(np.array([[xx, xy], [xy, yy]]), np.array([xz, yz]), rcond=None)[0].tolist()
    return titles.where(F.col("latest").isNotNull()).select(
        "tconst", F.col("latest").alias("latest_votes"),
        (F.col("latest") + of_gain * gain("latest", "before") + of_votes * F.col("latest")).alias("forecast_votes"))


# ---------------------------------------------------------------------------
# Jobs over a snapshot folder


def approx_distinct_people_per_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_people_per_category(
        ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"])


def approx_runtime_quantiles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_runtime_quantiles(ingest.published_tables(spark, raw_dir, ["title_basics"])["title_basics"])


def rating_prediction_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["title_basics", "title_ratings"])
    return rating_prediction(t["title_basics"], t["title_ratings"])


def unexpected_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Surprising ratings in the newer dumps of a snapshot folder."""
    titles, ratings = (ingest.clean(ingest.next_dump(spark, raw_dir, spec), spec) for spec in (specs.TITLE_BASICS, specs.TITLE_RATINGS))
    return unexpected_ratings(titles, ratings)


def vote_forecast_job(spark: SparkSession, raw_dir: str, now: str = "2026-03-18", target: str = "2026-03-31") -> DataFrame:
    """Votes expected two weeks ahead, from a snapshot's ratings and feed."""
    ratings = ingest.published_tables(spark, raw_dir, ["title_ratings"])["title_ratings"]
    return vote_forecast(ratings, typed_feed(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME)),
                         dt.date.fromisoformat(now), dt.date.fromisoformat(target))
