"""Models the expected reserve per claim type to detect reserves with an extra or missing digit."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit

from claimdesk.functions.dates import day, parse_date_param
from claimdesk.functions.numbers import money
from claimdesk.jobs.models.training import (
    SPLIT_DATE,
    fit_and_save,
    normalize_categoricals,
)
from claimdesk.jobs.run import Run
from claimdesk.sinks.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

OUTLIER_FACTOR = 10


def expected_reserve_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DATE,
) -> DataFrame:
    """Predicts reserves for claims assigned on or after ``split_day`` and flags those off by more than 10x.

    Fits a ridge regression of log reserve on cover and line-of-business effects, using the earlier rows.
    Saves the model, the predictions and the holdout error. With no training data, the prediction is one peso.
    """
    is_before_split = col("assigned_on") < parse_date_param("split_day", split_day)
    run = Run(spark, input_dir, output_dir)
    features = run.read("claim_intake").select(
        "row_no",
        money("reserve").alias("reserve"),
        day("assigned_date").alias("assigned_on"),
        *normalize_categoricals(cover=col("cover"), line=col("line_name")),
    )
    dataset = checkpoint_to_scratch(features.filter(col("reserve") > 0))
    training = dataset.filter(is_before_split)
    holdout = dataset.filter(~is_before_split)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", lit(0.0))
    else:
        labelled = training.withColumn("label", F.log("reserve"))
        regression = LinearRegression(solver="normal", regParam=0.01)
        predict = fit_and_save(
            run,
            "expected_reserve_model",
            labelled,
            regression,
            ["cover", "line"],
            prior_rows=0.25,
        )
        predictions = predict(holdout)

    reserve = col("reserve")
    expected = exp("prediction")
    is_outlier = (reserve > expected * OUTLIER_FACTOR) | (
        reserve < expected / OUTLIER_FACTOR
    )
    saved = run.save(
        "expected_reserves",
        predictions.select(
            "row_no", "reserve", expected.alias("expected"), is_outlier.alias("suspect")
        ),
    )
    mean_log_error = avg(F.abs(F.log(reserve / col("expected")))).alias(
        "mean_log_error"
    )
    metrics = run.save(
        "expected_reserve_quality", saved.agg(count("*").alias("rows"), mean_log_error)
    ).first()
    log.info(
        "held-out mean absolute log error over %d rows: %s",
        metrics.rows,
        metrics.mean_log_error,
    )
    return saved
