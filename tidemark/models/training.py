"""Fitting a mortgage-interest model on looked-up features.

Rows are a spine with features looked up as of each row's time; the label
is whether the row's target is the mortgage target.  The model is a Spark ML
pipeline (vector assembly, logistic regression), trained on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def holdout_split(df: DataFrame, id_col: str = "customer_id", test_percent: int = 20):
    """Deterministic split by id hash, so one customer never sits on both sides."""
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(100))
    return df.where(bucket >= test_percent), df.where(bucket < test_percent)


def fit_interest_model(train: DataFrame, features: Sequence[str], label_col: str = "label") -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_holdout(model: PipelineModel, test: DataFrame, keep: Sequence[str]) -> DataFrame:
    scored = model.transform(test)
    return scored.select(*keep, vector_to_array("probability")[1].alias("score"))
