"""Shared training utilities: categorical feature encoding, the train/test split date and model persistence."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, rtrim, upper

from claimdesk.functions.text import normalize_whitespace
from claimdesk.jobs.run import Run
from claimdesk.operators.joins import lookup

# Claims assigned before this date form the training set; the rest are scored.
SPLIT_DATE = "01/08/2024"


def normalize_categoricals(**columns: Column) -> list[Column]:
    """Normalize case, whitespace and trailing periods, and alias each column to its keyword. Nulls become ``""``."""
    normalized = {
        name: rtrim(upper(normalize_whitespace(col.cast("string"))), lit("."))
        for name, col in columns.items()
    }
    return [coalesce(col, lit("")).alias(name) for name, col in normalized.items()]


def fit_target_encoding(
    train_df: DataFrame, categorical_cols: Sequence[str], prior_rows: float
) -> DataFrame:
    """Return ``(trait, value, effect)``, where ``effect`` is a category's mean ``label`` minus the global mean.

    ``prior_rows`` is the smoothing weight: a pseudo-count that shrinks rare categories toward the global mean.
    """
    global_mean = train_df.agg(avg("label")).first()[0]
    effect = F.sum(F.col("label") - global_mean) / (count("*") + prior_rows)
    unpivoted_df = train_df.unpivot("label", list(categorical_cols), "trait", "value")
    return unpivoted_df.groupBy("trait", "value").agg(effect.alias("effect"))


def fit_and_save(
    run: Run,
    model_name: str,
    train_df: DataFrame,
    estimator: Estimator,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str] = (),
    *,
    prior_rows: float,
) -> Callable[[DataFrame], DataFrame]:
    """Fit the estimator on target-encoded categorical features and numeric features, and return a scoring function.

    The encodings and the model are both saved, and scoring uses the saved copies. Encodings are joined
    from a lookup table, so feature cardinality is not limited. Unseen categories are encoded as 0.
    """
    encodings = run.save(
        f"{model_name}_effects",
        fit_target_encoding(train_df, categorical_cols, prior_rows),
    )

    def encode_features(df: DataFrame) -> DataFrame:
        encoded_df = df
        for name in categorical_cols:
            lookup_df = (
                encodings.filter(F.col("trait") == name)
                .select("value", "effect")
                .toDF(name, f"{name}_effect")
            )
            encoded_df = lookup(
                encoded_df,
                lookup_df,
                name,
                spread_by=df.columns[0],
                measure=False,
                skewed_like=df,
            )
        return encoded_df.fillna(0.0, feature_cols)

    feature_cols = [*(f"{name}_effect" for name in categorical_cols), *numeric_cols]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    )
    saved = run.table(model_name).commit(
        run.run_id, lambda path: pipeline.fit(encode_features(train_df)).save(path)
    )
    model = PipelineModel.load(saved.path)
    return lambda df: model.transform(encode_features(df))
