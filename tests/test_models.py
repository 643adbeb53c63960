import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripweave.operators.tables import write_counted
from tripweave.plans import mart, models


def test_propensity_beats_chance_on_held_out_searches(spark, sf01, scratch_dir):
    # An observed write must not keep the model from being sent to executors.
    assert write_counted(spark.range(3), f"{scratch_dir}/observed") == 3
    t = mart.clean_inputs(spark, sf01)
    labelled = models.labelled_searches(t["search_clean"], t["booking_clean"]).cache()
    train, held_out = labelled.randomSplit([0.7, 0.3], seed=11)
    model = models.train_propensity(train, f"{scratch_dir}/model")
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.5


def test_propensity_scores_every_clean_search_once(spark, sf001, scratch_dir):
    t = mart.clean_inputs(spark, sf001)
    scored = models.conversion_propensity(t["search_clean"], t["booking_clean"], scratch_dir)
    assert scored.count() == t["search_clean"].count()
    assert scored.select("request_id").distinct().count() == scored.count()
    bounds = scored.agg(F.min("booking_probability"), F.max("booking_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_seasonal_forecast_repeats_weekday_means_with_zero_days(spark):
    start = dt.date(2026, 1, 5)  # a Monday
    rows = [(1, "TR", start + dt.timedelta(days=d), 2) for d in range(0, 56, 7)]  # Mondays only
    rows += [(1, "TR", start + dt.timedelta(days=55), 0)]
    counts = spark.createDataFrame(rows, "provider_id bigint, market string, day date, bookings bigint").where("bookings > 0")
    last_day = start + dt.timedelta(days=55)
    out = models.seasonal_forecast(counts, last_day).collect()
    assert len(out) == models.FORECAST_DAYS
    by_weekday = {r["forecast_date"].weekday(): r["forecast_bookings"] for r in out}
    assert by_weekday[0] == 2.0 and by_weekday[3] == 0.0


def test_demand_forecast_has_four_weeks_per_series(spark, sf001):
    out = models.booking_demand_forecast_query(spark, sf001)
    per_series = out.groupBy("provider_id", "market").count().select("count").distinct().collect()
    assert [r[0] for r in per_series] == [models.FORECAST_DAYS]
    assert out.where(F.col("forecast_bookings") < 0).count() == 0


def test_propensity_scores_a_search_without_request_id(spark, odd):
    t = mart.clean_inputs(spark, odd)
    labelled = models.labelled_searches(t["search_clean"], t["booking_clean"])
    assert t["search_clean"].where("request_id IS NULL").count() == 1
    assert labelled.where("request_id IS NULL").count() == 1
    assert labelled.count() == t["search_clean"].count()
