"""SCD Type 2 history: one row per validity interval in which a key's attributes were unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.dedupe import deduplicate_by_day


def get_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the sorted distinct extract dates. Safe to collect, as there is at most one per day."""
    return sorted(
        day for (day,) in extracts.select("extract_date").distinct().collect()
    )


def build_scd2_versions(
    snapshots: DataFrame,
    key: str,
    attributes: Sequence[str],
    all_extract_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Collapse consecutive snapshots with equal attributes into SCD2 versions, using null-safe equality.

    A snapshot is a key's row in the extract for ``extract_date``, and ``valid_from`` is the earliest known
    effective date of its values. If ``all_extract_dates`` is given (sorted and complete), a version is also
    closed at the first extract missing its key; otherwise a missing key has no effect.
    """
    key_window = Window.partitionBy(key).orderBy("extract_date")
    next_snapshot_date = F.lead("extract_date").over(key_window)
    values = F.struct(*attributes)
    valid_to = next_snapshot_date
    version_continues = F.lead(values).over(key_window) == values
    if all_extract_dates is not None:
        date_array = F.lit(list(all_extract_dates)).cast("array<date>")
        valid_to = F.get(
            date_array, F.array_position(date_array, F.col("extract_date")).cast("int")
        )
        version_continues &= next_snapshot_date == valid_to
    # Keep only each version's last snapshot. A version starts at the first snapshot after the previous version.
    last_snapshots = (
        deduplicate_by_day(snapshots, key, "extract_date")
        .withColumns(
            {
                "_first_valid_from": F.first("valid_from").over(key_window),
                "_seen_next": next_snapshot_date,
                "_goes_on": F.coalesce(version_continues, F.lit(False)),
                "valid_to": valid_to,
            }
        )
        .filter("NOT _goes_on")
    )
    return last_snapshots.select(
        key,
        F.coalesce(F.lag("_seen_next").over(key_window), "_first_valid_from").alias(
            "valid_from"
        ),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *attributes,
    )
