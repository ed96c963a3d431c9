"""Score a stream of feature rows with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from churnloom.config import KEY, LABEL, OPERATING_THRESHOLD, SCORE
from churnloom.evaluation.thresholds import flag_above_threshold
from churnloom.models.churn_model import ChurnModel
from churnloom.sources.folders import Folder
from churnloom.streaming.sinks import AppendSink


def start_scoring_stream(
    features_df: DataFrame,
    model_folder: Folder,
    sink: AppendSink,
    threshold: float = OPERATING_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that appends a score for each incoming row. Nothing is refitted."""
    model = ChurnModel.load(model_folder)
    model.spec.require(features_df)
    passthrough_columns = [
        name
        for name in (KEY, *model.spec.names("detail"), LABEL)
        if name in features_df.columns
    ]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.score(batch_df).select(
            *passthrough_columns,
            SCORE,
            flag_above_threshold(threshold).alias("flagged"),
        )

    return sink.start(features_df, score_batch, every)
