"""Shared training utilities: a time-based holdout split and logistic regression over named SQL features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from tillflow.functions.utc import utc_midnight


def get_holdout_start(events: DataFrame, days: int) -> int:
    """Return the UTC midnight that starts the last ``days`` calendar days of ``events``, in epoch microseconds."""
    (start_micros,) = events.select(
        unix_micros(utc_midnight("max(event_timestamp)", days - 1))
    ).first()
    return start_micros or 0


def log_odds_sql(successes: str, trials: str) -> str:
    """Return SQL for the log odds of success, with add-one smoothing to stabilize small samples."""
    return f"ln(({successes} + 1) / ({trials} - {successes} + 1))"


def history_confidence_sql(trials: str) -> str:
    """Return SQL for a confidence weight that grows from 0 towards 1 with the number of trials."""
    return f"{trials} / ({trials} + 2)"


def safe_log1p_sql(expression: str) -> str:
    """Return SQL for ln(1 + x), treating null, negative and non-finite values as 0."""
    return f"if({expression} > 0 AND {expression} < double('Infinity'), log1p({expression}), 0D)"


def build_feature_stages(
    features: Mapping[str, str], output: str = "features"
) -> list[SQLTransformer | VectorAssembler]:
    """Build stages that compute SQL ``features``. They are saved with the model to prevent training-serving skew."""
    columns = ", ".join(
        f"double({expression}) AS _{name}" for name, expression in features.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=[f"_{name}" for name in features], outputCol=output),
    ]


def fit_classifier(
    examples: DataFrame, features: Mapping[str, str], label: str, location: str
) -> PipelineModel:
    """Fit a logistic regression on the boolean ``label`` and save it to ``location``, which must not exist yet."""
    transformer, assembler = build_feature_stages(features)
    labelled = transformer.transform(examples).select(
        *assembler.getInputCols(), expr(f"double({label}) AS label")
    )
    # One all-zero example per class keeps the fit well-defined when real examples are few or all of one class.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        *["0D"] * len(features), "double(id)"
    )
    fitted = Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.01, tol=1e-4)]
    ).fit(labelled.union(pseudo_examples))
    model = PipelineModel([transformer, *fitted.stages])
    model.save(location)
    return model


def with_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability from a fitted or loaded classifier."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
