"""How the linear models are trained, and what a fit reports about itself."""

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FitSummary:
    """How long a model trained, and whether it settled. One with nothing to learn takes no step."""

    iterations: int = 0
    converged: bool = True

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Both figures, for an accuracy report."""
        return {prefix + name: F.lit(value) for name, value in vars(self).items()}


@dataclass(frozen=True)
class TrainingConfig:
    """Settings that hold for input of any size.

    Title words are hashed to 2 ** `hash_bits` weights. A fit ends when its loss has settled to
    within `tolerance`; one that reaches `max_iterations` first is reported as not converged.
    """

    hash_bits: int = 18
    tolerance: float = 1e-4
    max_iterations: int = 1000

    def fit(self, estimator: Estimator, train: DataFrame) -> tuple[Model, FitSummary]:
        """Train a linear or logistic regression. The model comes without its training summary."""
        model = (
            estimator.setTol(self.tolerance).setMaxIter(self.max_iterations).fit(train)
        )
        iterations = model.summary.totalIterations
        # The summary would take the session along to the executors, and a session that has
        # observed metrics, as workbook exports do, cannot be serialized.
        model._java_obj.setSummary(train.sparkSession._jvm.scala.Option.empty())
        return model, FitSummary(iterations, iterations < self.max_iterations)
