"""The mortgage-interest scorer: a Spark ML Transformer.

The shipped model is a placeholder that reads no feature: it appends a
uniform value in [0, 1) derived from the customer id.  Any other
``pyspark.ml.Transformer`` producing the same output column can replace it,
in batch and in streams alike.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tidemark.functions.scoring import hash_uniform

SCORE_COLUMN = "ai_user_interested_in_mortgage_estimation"


class UniformInterestScorer(Transformer):
    """Appends ``SCORE_COLUMN``: the id's hash-based uniform value."""

    def __init__(self, id_col: str = "customer_id", seed: int = 10, output_col: str = SCORE_COLUMN):
        super().__init__()
        self.id_col = id_col
        self.seed = seed
        self.output_col = output_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.output_col, hash_uniform(self.id_col, self.seed))


class TrainedInterestScorer(Transformer):
    """Appends ``SCORE_COLUMN``: the chance that a fitted model gives a row."""

    def __init__(self, model: PipelineModel, output_col: str = SCORE_COLUMN):
        super().__init__()
        self.model = model
        self.output_col = output_col

    @classmethod
    def load(cls, path: str) -> TrainedInterestScorer:
        """The scorer for a model saved at ``path``."""
        return cls(PipelineModel.load(path))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        chance = vector_to_array("probability")[1].alias(self.output_col)
        return self.model.transform(dataset).select(*dataset.columns, chance)
