"""Screening candidate features before they go into a churn model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.aggregates import alias_columns, total, sum_if
from holdfast.operators.reshape import stack, union_all
from holdfast.operators.running import distributed_running_totals
from holdfast.prediction.churn import DEFAULT_LAST_CUTOFF
from holdfast.prediction.examples import month_end_examples
from holdfast.sources.literals import literal_rows
from holdfast.sources.raw import RawTables, Source
from holdfast.sources.schemas import USAGE_MEASURES
from holdfast.sources.warehouse import Warehouse

SIGNALS = (
    *USAGE_MEASURES,
    "beta_events",
    "tickets",
    "urgent_tickets",
    "high_tickets",
    "escalations",
)


def churn_signal_screening(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    last_cutoff: date = DEFAULT_LAST_CUTOFF,
) -> DataFrame:
    """Store the churn examples, and measure how sparse each signal is and how well it alone foretells churn.

    ``auc`` is the exact share of the pairs of a churned and a retained example in which the churned one has
    the greater value, ties counting half. It follows from running counts per value, so no pairs are formed.
    """
    described = month_end_examples(RawTables(spark, source), last_cutoff)
    examples = Warehouse(spark, warehouse).rebuild("churn_examples", described)
    value = F.col("value")
    churned = F.col("churned")
    retained = F.col("retained")
    counts = (
        examples.select(
            "label", stack({"signal": name, "value": F.col(name)} for name in SIGNALS)
        )
        .groupBy("signal", "value")
        .agg(*alias_columns(churned=F.sum("label"), retained=F.sum(1 - F.col("label"))))
    )
    ranked = distributed_running_totals(
        counts, ["signal"], ["value"], {"retained_so_far": retained}
    )
    every_signal = literal_rows(spark, zip(SIGNALS), "signal string")
    pairs = F.sum(churned).cast("double") * F.sum(retained)
    measures = alias_columns(
        examples=total(churned + retained),
        churned_examples=total(churned),
        zero_share=F.try_divide(
            sum_if(value == 0, churned + retained), F.sum(churned + retained)
        ),
        mean_churned=F.try_divide(
            F.sum(value.cast("double") * churned), F.sum(churned)
        ),
        mean_retained=F.try_divide(
            F.sum(value.cast("double") * retained), F.sum(retained)
        ),
        auc=F.try_divide(
            F.sum(churned * (F.col("retained_so_far") - retained / 2)), pairs
        ),
    )
    return union_all([ranked, every_signal]).groupBy("signal").agg(*measures)
