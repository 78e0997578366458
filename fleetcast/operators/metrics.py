"""Classification metrics computed as one distributed aggregation.

The counts come from a single pass of ``count_if`` aggregates; the ratios are column arithmetic on
the resulting one-row DataFrame. A zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds of the fixed rule used as a baseline for the model.
RULE_SENSOR_ABOVE = 60.0
RULE_DELAY_ABOVE = 40.0


def _exceeds(c: str, limit: float) -> Column:
    """True when the value is a number above ``limit``; NULL and NaN never exceed."""
    v = F.col(c)
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & (v > limit), F.lit(False))


def fixed_rule(sensor: str = "sensorvalue", delay: str = "delayedminutes") -> Column:
    """1 when the sensor mean is above 60 or the delay minutes above 40, else 0."""
    return F.when(_exceeds(sensor, RULE_SENSOR_ABOVE) | _exceeds(delay, RULE_DELAY_ABOVE),
                  1).otherwise(0)


def confusion_aggs(prediction: str, label: str) -> list[Column]:
    p, y = F.col(prediction), F.col(label)
    return [
        F.count_if((p == 1) & (y == 1)).cast("bigint").alias("tp"),
        F.count_if((p == 1) & (y == 0)).cast("bigint").alias("fp"),
        F.count_if((p == 0) & (y == 1)).cast("bigint").alias("fn"),
        F.count_if((p == 0) & (y == 0)).cast("bigint").alias("tn"),
    ]


def confusion_counts(df: DataFrame, prediction: str = "prediction",
                     label: str = "maintenance") -> DataFrame:
    """One row ``tp, fp, fn, tn``; other prediction or label values are not counted."""
    return df.agg(*confusion_aggs(prediction, label))


def ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den)


def metric_columns() -> list[Column]:
    """Accuracy, recall and precision of both classes, and test error, from ``tp, fp, fn, tn``."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    accuracy = ratio(tp + tn, tp + tn + fp + fn)
    return [
        accuracy.alias("accuracy"),
        ratio(tp, tp + fn).alias("recall_pos"),
        ratio(tn, tn + fp).alias("recall_neg"),
        ratio(tp, tp + fp).alias("precision_pos"),
        ratio(tn, tn + fn).alias("precision_neg"),
        (F.lit(1.0) - accuracy).alias("test_error"),
    ]


def evaluation(counts: DataFrame) -> DataFrame:
    """Adds the metric columns to a DataFrame of confusion counts."""
    return counts.select("*", *metric_columns())


def evaluate(df: DataFrame, prediction: str = "prediction",
             label: str = "maintenance") -> DataFrame:
    """Counts and metrics of predictions against labels, in one row."""
    return evaluation(confusion_counts(df, prediction, label))


def with_rule(matrix: DataFrame) -> DataFrame:
    return matrix.withColumn("prediction", fixed_rule())


def evaluation_by_aircraft(matrix: DataFrame) -> DataFrame:
    """Per aircraft: the fixed rule's counts and accuracy against the matrix label."""
    return (
        with_rule(matrix)
        .groupBy("aircraftid")
        .agg(*confusion_aggs("prediction", "maintenance"), F.count(F.lit(1)).alias("_rows"))
        .select("aircraftid", "tp", "fp", "fn", "tn",
                ratio(F.col("tp") + F.col("tn"), F.col("_rows")).alias("accuracy"))
    )


def fixed_rule_sql(matrix_sql: str) -> str:
    """DuckDB SQL of the fixed rule's predictions over a matrix query."""
    return f"""
SELECT *, CASE WHEN (sensorvalue > 60 AND NOT isnan(sensorvalue))
                 OR (delayedminutes > 40 AND NOT isnan(delayedminutes)) THEN 1 ELSE 0 END
          AS prediction
FROM ({matrix_sql}) m
"""


def confusion_sql(predictions_sql: str) -> str:
    return f"""
SELECT CAST(COUNT(*) FILTER (WHERE prediction = 1 AND maintenance = 1) AS BIGINT) AS tp,
       CAST(COUNT(*) FILTER (WHERE prediction = 1 AND maintenance = 0) AS BIGINT) AS fp,
       CAST(COUNT(*) FILTER (WHERE prediction = 0 AND maintenance = 1) AS BIGINT) AS fn,
       CAST(COUNT(*) FILTER (WHERE prediction = 0 AND maintenance = 0) AS BIGINT) AS tn
FROM ({predictions_sql}) p
"""


def evaluation_sql(counts_sql: str) -> str:
    return f"""
SELECT tp, fp, fn, tn,
       CAST(tp + tn AS DOUBLE) / NULLIF(tp + tn + fp + fn, 0) AS accuracy,
       CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0) AS recall_pos,
       CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0) AS recall_neg,
       CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0) AS precision_pos,
       CAST(tn AS DOUBLE) / NULLIF(tn + fn, 0) AS precision_neg,
       1.0 - CAST(tp + tn AS DOUBLE) / NULLIF(tp + tn + fp + fn, 0) AS test_error
FROM ({counts_sql}) c
"""
