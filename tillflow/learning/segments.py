"""Cluster paying customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow.learning.training import build_feature_stages, safe_log1p_sql
from tillflow.reports.shoppers import paying_customers
from tillflow.schemas import ORDER_EVENTS
from tillflow.sources.scratch import materialize, new_scratch_path
from tillflow.sources.tables import read_table

RFM_COLUMNS = ("recency_days", "orders", "revenue")


def fit_segments(
    customers: DataFrame, location: str, n_segments: int = 5
) -> PipelineModel:
    """Fit k-means on log-transformed, standardized RFM features, and save the pipeline including its scaler."""
    stages = [
        *build_feature_stages(
            {column: safe_log1p_sql(column) for column in RFM_COLUMNS},
            output="measures",
        ),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct customers than segments.
        KMeans(
            k=n_segments,
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
            seed=0,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(customers)
    model.save(location)
    return model


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Assign each customer the ``segment`` of the nearest centroid, including those not seen in training."""
    return model.transform(customers).select(*customers.columns, "segment")


def customer_segments(orders: DataFrame, model_location: str) -> DataFrame:
    """Return every paying customer with their RFM metrics and one of five segments."""
    customers = materialize(paying_customers(orders).select("user_id", *RFM_COLUMNS))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    return assign_segments(fit_segments(customers, model_location), customers)


def query_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers in five segments."""
    return customer_segments(
        read_table(spark, data_dir, ORDER_EVENTS),
        new_scratch_path(spark, "segment-model"),
    )
