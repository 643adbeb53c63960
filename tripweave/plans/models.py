"""Predictive jobs: booking propensity of searches and daily booking demand.

Both run on Spark: the propensity model is a Spark ML pipeline (indexing,
one-hot encoding and a logistic regression trained with distributed
gradient steps), and the forecast is a set of grouped aggregates over dense
daily series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions import utc_date
from tripweave.operators.enrich import guarded_broadcast
from tripweave.operators.tables import stored_once
from tripweave.plans import mart
from tripweave.plans.analytics import with_booked_flag
from tripweave.session import fresh_workspace

CATEGORICAL_FEATURES = ("market", "direction_type", "environment", "price_currency")
NUMERIC_FEATURES = (
    "passengers", "children", "log_price", "flight_count", "lead_days", "trip_days", "search_hour",
    "anonymous", "price_missing",
)


def search_features(search_clean: DataFrame, *kept: Column) -> DataFrame:
    """Model inputs per clean search and the ``kept`` columns; missing values become explicit indicator features."""
    price = F.when(~F.isnan("cheapest_price") & (F.col("cheapest_price") >= 0), F.col("cheapest_price"))
    search_day = utc_date("created_at")
    return search_clean.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL_FEATURES],
        F.coalesce(F.col("passenger_adult") + F.col("passenger_child") + F.col("passenger_infant"), F.lit(1)).cast("double").alias("passengers"),
        F.coalesce(F.col("passenger_child") + F.col("passenger_infant"), F.lit(0)).cast("double").alias("children"),
        F.coalesce(F.log1p(price), F.lit(0.0)).alias("log_price"),
        F.coalesce(F.col("flight_count"), F.lit(0)).cast("double").alias("flight_count"),
        F.coalesce(F.datediff("departure_date", search_day), F.lit(0)).cast("double").alias("lead_days"),
        F.coalesce(F.datediff("return_date", "departure_date"), F.lit(0)).cast("double").alias("trip_days"),
        F.coalesce(F.floor(F.unix_seconds("created_at") / 3600) % 24, F.lit(0)).cast("double").alias("search_hour"),
        F.col("user_id").isNull().cast("double").alias("anonymous"),
        price.isNull().cast("double").alias("price_missing"),
        *kept,
    )


def labelled_searches(search_clean: DataFrame, booking_clean: DataFrame) -> DataFrame:
    """Search features with ``label`` 1.0 when a clean booking carries the search's request id."""
    flagged = with_booked_flag(search_clean, booking_clean)
    return search_features(flagged, F.col("_booked").cast("double").alias("label"))


def propensity_pipeline(max_iter: int = 50, reg: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES] + list(NUMERIC_FEATURES), outputCol="features"
    )
    model = LogisticRegression(maxIter=max_iter, regParam=reg, standardization=True, labelCol="label")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_propensity(training: DataFrame, model_dir: str) -> PipelineModel:
    """Fit the pipeline, store the model in ``model_dir`` and load it back.

    A fitted model keeps its training summary and through it the session, which
    can't be sent to executors once any write was observed. A loaded one holds
    only coefficients and vocabularies.
    """
    model = propensity_pipeline().fit(training)
    model.write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def score_searches(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """``request_id, booked, booking_probability`` for every given search."""
    return model.transform(labelled).select(
        "request_id",
        F.col("label").cast("boolean").alias("booked"),
        vector_to_array("probability")[1].alias("booking_probability"),
    )


def conversion_propensity(search_clean: DataFrame, booking_clean: DataFrame, model_dir: str) -> DataFrame:
    """Train on every clean search, store the model in ``model_dir`` and score each search."""
    labelled = labelled_searches(search_clean, booking_clean)
    training = labelled.persist()
    try:
        model = train_propensity(training, model_dir)
    finally:
        training.unpersist()
    return score_searches(model, labelled)


# Forecast settings: days ahead, and the trailing weeks whose weekday means
# give the forecast.
FORECAST_DAYS = 28
HISTORY_WEEKS = 8
FORECAST_DDL = (
    "provider_id bigint, provider_name string, market string, forecast_date date, "
    "forecast_bookings double, history_days bigint"
)


def booking_counts(booking_enriched: DataFrame) -> DataFrame:
    """Clean bookings per provider, market and UTC booking day (days with bookings only).

    A booking's market is its matched search's market (NULL without one).
    """
    return (
        booking_enriched.where(F.col("booking_created_at").isNotNull())
        .groupBy("provider_id", "market", utc_date("booking_created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def _series_match(prefix: str):
    return F.col("provider_id").eqNullSafe(F.col(f"{prefix}p")) & F.col("market").eqNullSafe(F.col(f"{prefix}m"))


def seasonal_forecast(counts: DataFrame, last_day, horizon: int = FORECAST_DAYS, weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Per series, each weekday's mean over the trailing ``weeks`` weeks, for ``horizon`` days after ``last_day``.

    Days without bookings count as zeros: the trailing window is made dense
    per series before averaging.
    """
    end = F.lit(last_day).cast("date")
    start = F.date_sub(end, 7 * weeks - 1)
    series = counts.groupBy("provider_id", "market").agg(F.min("day").alias("_first"))
    window_days = series.select(
        "provider_id", "market", F.explode(F.sequence(F.greatest(F.col("_first"), start), end)).alias("day")
    )
    observed = counts.where(F.col("day") >= start).select(
        F.col("provider_id").alias("_cp"), F.col("market").alias("_cm"), F.col("day").alias("_cd"), "bookings"
    )
    dense = window_days.join(observed, _series_match("_c") & (F.col("day") == F.col("_cd")), "left").select(
        "provider_id", "market", "day", F.coalesce(F.col("bookings"), F.lit(0)).alias("bookings")
    )
    profile = dense.groupBy("provider_id", "market", F.dayofweek("day").alias("dow")).agg(
        F.avg("bookings").alias("forecast_bookings"), F.count(F.lit(1)).alias("history_days")
    ).select(F.col("provider_id").alias("_fp"), F.col("market").alias("_fm"), "dow", "forecast_bookings", "history_days")
    ahead = series.select(
        "provider_id", "market", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date")
    )
    joined = ahead.join(profile, _series_match("_f") & (F.dayofweek("forecast_date") == F.col("dow")), "left")
    return joined.select(
        "provider_id",
        "market",
        "forecast_date",
        F.coalesce(F.col("forecast_bookings"), F.lit(0.0)).alias("forecast_bookings"),
        F.coalesce(F.col("history_days"), F.lit(0)).cast("long").alias("history_days"),
    )


def booking_demand_forecast(booking_enriched: DataFrame, provider_clean: DataFrame) -> DataFrame:
    """Daily clean bookings forecast per provider and market for the next four weeks."""
    names = guarded_broadcast(
        provider_clean.where(F.col("provider_name").isNotNull())
        .groupBy(F.col("provider_id").alias("_pid"))
        .agg(F.min("provider_name").alias("provider_name"))
    )
    counts = stored_once(booking_counts(booking_enriched), "booking-counts")
    last_day = counts.agg(F.max("day")).first()[0]
    if last_day is None:
        return booking_enriched.sparkSession.createDataFrame([], FORECAST_DDL)
    forecast = seasonal_forecast(counts, last_day)
    return forecast.join(names, F.col("provider_id") == F.col("_pid"), "left").select(
        "provider_id", "provider_name", "market", "forecast_date", "forecast_bookings", "history_days"
    )


def conversion_propensity_model_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking probability of every clean search, from a model trained on clean searches."""
    t = mart.clean_inputs(spark, source_dir)
    return conversion_propensity(t["search_clean"], t["booking_clean"], fresh_workspace(spark, "propensity-model"))


def booking_demand_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-week daily booking forecast per provider and market."""
    t = mart.clean_inputs(spark, source_dir)
    return booking_demand_forecast(mart.booking_enriched_from(t), t["provider_clean"])
