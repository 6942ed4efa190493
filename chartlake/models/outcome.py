"""Model training and evaluation results."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.constants import collection_literal
from chartlake.sources.lake import Lake
from chartlake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Holdout predictions, their evaluation scores, and the model if one could be trained."""

    predictions: DataFrame
    scores: dict[str, float | None] = field(default_factory=dict)
    model: Any = None

    def reported(self, lake: Lake, model_name: str) -> DataFrame:
        """Log the scores, append them to ``model_scores``, and return the predictions."""
        table = model_scores(lake)
        scores = F.explode(
            collection_literal(self.scores, "map<string, double>")
        ).alias("score", "value")
        columns = (
            F.lit(model_name).alias("model"),
            scores,
            F.current_timestamp().alias("scored_at"),
        )
        table.append(lake.spark.range(1, numPartitions=1).select(*columns))
        log.info(
            "%s on held-out dates: %s, kept in %s", model_name, self.scores, table.path
        )
        return self.predictions


def model_scores(lake: Lake) -> Table:
    """Return the audit table of all holdout scores, used to track model quality over time."""
    schema = "model STRING, score STRING, value DOUBLE, scored_at TIMESTAMP"
    return lake.table("audit", "model_scores", schema)
