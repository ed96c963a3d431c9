"""Label and score distribution statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from churnloom.config import LABEL, SCORE
from churnloom.evaluation.usable import filter_valid_scores
from churnloom.functions.numbers import percent, unit_bin
from churnloom.functions.sketches import approx_quantiles
from churnloom.operators.quantiles import exact_quantiles

HISTOGRAM_BINS = 50
QUARTILES = {"score_q1": 0.25, "score_median": 0.5, "score_q3": 0.75}


def class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's row counts and the percentage of its labelled rows that churned."""
    counts = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(col(LABEL).isin(0, 1)).alias("labelled"),
        count_if(col(LABEL) == 1).alias("positives"),
    )
    return counts.withColumn(
        "percent_positive", percent(col("positives"), col("labelled"))
    )


def compute_quantiles(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of each group's scores."""
    probabilities = {"score_min": 0.0, **QUARTILES, "score_max": 1.0}
    return exact_quantiles(filter_valid_scores(scores), SCORE, probabilities, by)


def estimate_quantiles(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `compute_quantiles` statistics in one pass, approximating the quartiles with a sketch."""
    approx_quartiles = approx_quantiles(SCORE, list(QUARTILES.values()))
    return (
        filter_valid_scores(scores)
        .groupBy(*by)
        .agg(
            count("*").alias("row_count"),
            F.min(SCORE).alias("score_min"),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(SCORE).alias("score_max"),
        )
    )


def compute_histogram(
    scores: DataFrame, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute score density in equal-width bins, including empty bins, overall ('all') and per label."""
    label_str = when(col(LABEL).isin(0, 1), col(LABEL).cast("string"))
    group_counts = (
        filter_valid_scores(scores)
        .withColumn("bin", unit_bin(col(SCORE), bins))
        .withColumn("label_group", explode(array(lit("all"), label_str)))
        .filter(col("label_group").isNotNull())
        .groupBy(*by, "label_group", "bin")
        .count()
        .groupBy(*by, "label_group")
        .agg(
            F.sum("count").alias("total"),
            map_from_entries(collect_list(struct("bin", "count"))).alias("counts"),
        )
    )
    bin_row_count = coalesce(try_element_at("counts", "bin"), lit(0))
    return group_counts.withColumn(
        "bin", explode(sequence(lit(0), lit(bins - 1)))
    ).select(
        *by,
        "label_group",
        "bin",
        bin_row_count.alias("row_count"),
        (bin_row_count / (col("total") * (1 / bins))).alias("density"),
    )
