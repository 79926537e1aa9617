"""Support ticket volume forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.aggregates import (
    alias_columns,
    coalesce_zero,
    total,
    global_window,
)
from holdfast.functions.dates import days_between
from holdfast.models.staging import distinct_tickets
from holdfast.operators.reshape import union_all
from holdfast.sources.literals import literal_rows
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import PRIORITIES

DEFAULT_TRAIN_THROUGH = date(2024, 12, 3)

# Weekly exponential decay factors. Day-of-week seasonality changes more slowly than volume.
VOLUME_DECAY, PATTERN_DECAY = 0.8, 0.97

# Fraction of the estimated weekly trend that is projected forward.
TREND_DAMPING = 0.5


def support_workload_forecast(
    spark: SparkSession,
    source: Source,
    train_through: date = DEFAULT_TRAIN_THROUGH,
    days: int = 28,
) -> DataFrame:
    """Forecast daily tickets per priority, alongside actuals and a baseline from the last training week.

    Weekly volume per priority uses Brown's linear exponential smoothing with a damped trend. It is allocated
    to days using day-of-week seasonality pooled across priorities, as rare priorities have too few tickets
    for their own estimate. The history covers all complete weeks since the first ticket, including empty ones.
    """
    start_date = train_through + timedelta(1)
    end_date = train_through + timedelta(days)
    tickets = RawTables(spark, source).support_tickets
    tickets = tickets.filter(
        F.col("priority").isin(*PRIORITIES) & (F.col("submitted_at") <= end_date)
    )
    unique_tickets = distinct_tickets(
        tickets, "priority", F.col("submitted_at").alias("day")
    )
    date_spine = literal_rows(
        spark, [(priority,) for priority in PRIORITIES], "priority string"
    ).withColumn("day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date))))
    age_days = days_between("day", train_through)
    history_weeks = F.greatest(
        F.floor((F.max(age_days).over(global_window()) + 1) / 7), F.lit(1)
    )
    daily_counts = (
        union_all([unique_tickets.withColumn("tickets", F.lit(1)), date_spine])
        .groupBy("priority", "day")
        .agg(total("tickets").alias("tickets"))
        .withColumns({"weeks_ago": F.floor(age_days / 7), "known_weeks": history_weeks})
    )
    last_week = F.when(F.col("weeks_ago") == 0, F.col("tickets"))
    return daily_counts.select(
        "priority",
        *alias_columns(
            forecast_date=F.col("day"),
            actual_tickets=F.col("tickets"),
            baseline_tickets=coalesce_zero(
                F.sum(last_week).over(Window.partitionBy("priority", F.weekday("day")))
            ),
            forecast_tickets=F.greatest(
                _forecast_weekly_volume() * _weekday_share(), F.lit(0.0)
            ),
        ),
    ).filter(F.col("forecast_date") >= start_date)


def _weighted_tickets(decay: float) -> Column:
    """Apply exponentially decaying weekly weights to daily ticket counts. Weights sum to 1 over the training weeks."""
    weight = F.pow(decay, "weeks_ago") * (1 - decay) / (1 - F.pow(decay, "known_weeks"))
    return F.when(
        F.col("weeks_ago").between(0, F.col("known_weeks") - 1),
        F.col("tickets") * weight,
    )


def _forecast_weekly_volume() -> Column:
    """Fit a weighted least squares line to each priority's weekly totals and extrapolate to the row's week.

    The slope's denominator is the variance of week ages for an infinite history rather than the observed one.
    The two converge for long histories; for short ones, this shrinks the noisy trend estimate towards zero.
    """
    priority_window = Window.partitionBy("priority")
    weighted_tickets = _weighted_tickets(VOLUME_DECAY)
    tail_weight = F.pow(VOLUME_DECAY, "known_weeks")
    mean_age = VOLUME_DECAY / (1 - VOLUME_DECAY) - F.col(
        "known_weeks"
    ) * tail_weight / (1 - tail_weight)
    age_variance = VOLUME_DECAY / (1 - VOLUME_DECAY) ** 2
    slope = (
        F.sum(weighted_tickets * (mean_age - F.col("weeks_ago"))).over(priority_window)
        / age_variance
    )
    return F.sum(weighted_tickets).over(priority_window) + slope * (
        mean_age - TREND_DAMPING * F.col("weeks_ago")
    )


def _weekday_share() -> Column:
    weighted_sum = F.sum(_weighted_tickets(PATTERN_DECAY))
    return F.try_divide(
        weighted_sum.over(Window.partitionBy(F.weekday("day"))),
        weighted_sum.over(global_window()),
    )
