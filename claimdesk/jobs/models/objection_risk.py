"""Predicts the probability that a new claim will be denied (objected to)."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from claimdesk.functions.dates import day, days_between, parse_date_param
from claimdesk.jobs.models.training import (
    SPLIT_DATE,
    fit_and_save,
    normalize_categoricals,
)
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_by_name
from claimdesk.session import literal_rows
from claimdesk.sinks.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)


def build_claim_features(intake: DataFrame, objections: DataFrame) -> DataFrame:
    """Return one row per registered claim, with features from its first intake row and an ``objected`` flag."""
    intake_record = struct(
        "row_no", "assigned_date", "loss_date", "notice_date", "cover", "line_name"
    ).alias("entry")
    claims = (
        union_by_name(
            intake.select("claim_no", intake_record), objections.select("claim_no")
        )
        .filter(col("claim_no").isNotNull())
        .groupBy("claim_no")
        .agg(
            F.min("entry").alias("entry"),
            bool_or(col("entry").isNull()).alias("objected"),
        )
        .select("claim_no", "objected", "entry.*")
    )
    delay = days_between("loss_date", "notice_date")
    delay_bin = (
        when(delay < 0, "before the loss")
        .when(delay > 730, "after two years")
        .when(delay >= 0, "in time")
    )
    return claims.select(
        "claim_no",
        "objected",
        day("assigned_date").alias("assigned_on"),
        *normalize_categoricals(
            cover=col("cover"), line=col("line_name"), notice=delay_bin
        ),
        log1p(greatest(delay, lit(0))).alias("delay"),
    ).filter(col("assigned_on").isNotNull())


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return a single row with the claim count and ROC AUC. The AUC is null unless both classes are present."""
    claim_count, positive_count = predictions.agg(
        count("*"), count_if("objected")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    labeled_df = predictions.withColumn("label", col("objected").cast("double"))
    auc = evaluator.evaluate(labeled_df) if 0 < positive_count < claim_count else None
    return literal_rows(
        predictions.sparkSession, [(claim_count, auc)], "claims bigint, auc double"
    )


def objection_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = SPLIT_DATE,
) -> DataFrame:
    """Train on claims assigned before ``split_day`` and predict the objection risk of the remaining claims.

    Fits a logistic regression on cover, line of business and notice delay, then saves the model, the
    scores and the holdout ROC AUC. If the training set is empty, every risk defaults to 0.5.
    """
    is_train = col("assigned_on") < parse_date_param("split_day", split_day)
    run = Run(spark, input_dir, output_dir)
    claims = checkpoint_to_scratch(
        build_claim_features(*run.read_all("claim_intake", "claim_objections"))
    )
    train_df = claims.filter(is_train)
    test_df = claims.filter(~is_train)
    if train_df.isEmpty():
        predictions = test_df.withColumn("risk", lit(0.5))
    else:
        predict = fit_and_save(
            run,
            "objection_risk_model",
            train_df.withColumn("label", col("objected").cast("double")),
            LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4),
            ["cover", "line", "notice"],
            ["delay"],
            prior_rows=20,
        )
        predictions = predict(test_df).withColumn(
            "risk", 1 - vector_to_array(col("probability"))[0]
        )
    saved = run.save(
        "objection_risks", predictions.select("claim_no", "objected", "risk")
    )
    metrics = run.save("objection_risk_quality", compute_roc_auc(saved)).first()
    log.info(
        "held-out area under the ROC curve over %d claims: %s",
        metrics.claims,
        metrics.auc,
    )
    return saved
