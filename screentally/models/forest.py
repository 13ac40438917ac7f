"""Train, persist and apply the random forest regressor used for account scoring.

An *example* holds one account's features as of an *origin* date, together with its outcome over
the following days. Examples at the cutoff date are scored. Examples at earlier origins, chosen so
that their outcomes are fully observed by the cutoff, form the training set.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    transform,
)

from screentally.functions.days import day_literal, shift_day
from screentally.sources.files import list_child_names, move_folder
from screentally.workspace import Scratch, Workspace

DAYS_BETWEEN_ORIGINS = 25
EXAMPLES_PER_TASK = 50_000
RANDOM_FOREST_PARAMS = {
    "numTrees": 24,
    "maxDepth": 6,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.6",
    "seed": 1,
}


def explode_forecast_origins(
    cutoff: str, horizon_days: int, first_day: Column
) -> Column:
    """Explode to one row for the cutoff and one per earlier origin whose outcome is known by then.

    Origins are evenly spaced back through the account's full history, which begins on ``first_day``.
    """
    latest_origin = day_literal(shift_day(cutoff, -horizon_days))
    max_age = greatest(datediff(latest_origin, first_day), lit(0))
    ages = sequence(lit(0), max_age, lit(DAYS_BETWEEN_ORIGINS))
    training_origins = transform(ages, lambda age: date_sub(latest_origin, age))
    return explode(array_append(training_origins, day_literal(cutoff)))


def model_path(workspace: Workspace, name: str, cutoff: str, *inputs: object) -> str:
    """Return a model path keyed by ``cutoff`` and a hash of ``inputs``, so changes trigger retraining."""
    digest = hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return workspace.path("models", name, f"{cutoff}-{digest}")


@dataclass(frozen=True)
class PersistedRandomForest:
    """A random forest trained on the ``features`` columns and persisted in ``folder``.

    It predicts the mean label of similar examples, so labels of 0 and 1 give a probability.
    """

    folder: str
    features: Sequence[str]

    def learn_and_score(
        self, examples: DataFrame, cutoff: str, label: Column, prior: float
    ) -> DataFrame:
        """Add ``prediction`` to the examples at the cutoff, training first if no model is saved.

        If there is neither a saved model nor any training data, all predictions default to ``prior``.
        """
        is_training = col("origin") < cutoff
        scratch = Scratch(examples.sparkSession)
        examples, counts = scratch.store_observed(examples, past=count_if(is_training))
        scoring_df = examples.where(~is_training)
        if not list_child_names(examples.sparkSession, self.folder):
            if not counts["past"]:
                return scoring_df.withColumn("prediction", lit(prior))
            self.train(examples.where(is_training), label, counts["past"])
        return self.score(scoring_df)

    def train(self, examples: DataFrame, label: Column, num_examples: int) -> None:
        """Fit the random forest on ``examples`` and save it.

        Bootstrap sampling depends on row order, so rows are partitioned and sorted by their values.
        This makes training deterministic for a given set of examples.
        """
        training_df = examples.select(
            *self.features, label.cast("double").alias("label")
        )
        partitioned_df = training_df.repartition(
            1 + num_examples // EXAMPLES_PER_TASK, *training_df.columns
        )
        model = RandomForestRegressor(**RANDOM_FOREST_PARAMS).fit(
            self._assembled(partitioned_df.sortWithinPartitions(*training_df.columns))
        )
        temp_path = f"{self.folder}-{uuid.uuid4().hex}"
        model.save(temp_path)
        move_folder(examples.sparkSession, temp_path, self.folder)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the saved model."""
        model = RandomForestRegressionModel.load(self.folder)
        return model.transform(self._assembled(examples)).drop("features")

    def _assembled(self, examples: DataFrame) -> DataFrame:
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        return assembler.transform(examples)
