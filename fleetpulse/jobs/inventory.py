"""Incremental maintenance of validity periods (SCD Type 2) for server text attributes."""

from pyspark.sql import DataFrame

from fleetpulse.catalog import Catalog
from fleetpulse.functions.times import day_of
from fleetpulse.jobs.revisions import apply_row_changes
from fleetpulse.operators.inventory import (
    ATTRIBUTE_KEY,
    build_attribute_periods,
    extract_attribute_readings,
)
from fleetpulse.operators.periods import collect_time_ranges
from fleetpulse.operators.timeline import with_day
from fleetpulse.session import materialized
from fleetpulse.sources.store import Store, WriteResult
from fleetpulse.sources.tables import ATTRIBUTE_PERIODS, ATTRIBUTE_READINGS

_READING_COLUMNS = [*ATTRIBUTE_KEY, "attribute_value"]
_PERIOD_KEY = [*ATTRIBUTE_KEY, "valid_from"]


def update_inventory(store: Store, dumps: DataFrame, catalog: Catalog) -> None:
    """Merge the attributes in `dumps` into their validity periods, skipping polls already stored.

    A stored period is represented by its two endpoints. Its readings are reloaded only if a
    late-arriving poll with a different value falls inside it.
    """
    readings = materialized(extract_attribute_readings(dumps, catalog))
    inserted = store.insert_new(ATTRIBUTE_READINGS, readings)
    if not inserted:
        return
    points = inserted.rows.selectExpr(*_READING_COLUMNS, "ts", "1L AS polls")
    stored_periods = store.read(ATTRIBUTE_PERIODS).join(
        points.select(ATTRIBUTE_KEY).distinct(), ATTRIBUTE_KEY
    )
    if store.has_files(ATTRIBUTE_PERIODS):
        invalidated = materialized(_find_invalidated_periods(stored_periods, inserted))
        stored_readings = store.read_during(
            ATTRIBUTE_READINGS,
            collect_time_ranges(invalidated, "valid_from", "last_seen"),
        )
        reloaded_readings = _join_containing_periods(
            stored_readings.join(inserted.rows, [*ATTRIBUTE_KEY, "ts"], "anti"),
            invalidated,
        )
        endpoints = stored_periods.join(invalidated, _PERIOD_KEY, "anti").selectExpr(
            *_READING_COLUMNS,
            "stack(2, valid_from, polls, last_seen, 0L) AS (ts, polls)",
        )
        points = points.union(
            reloaded_readings.selectExpr(*_READING_COLUMNS, "ts", "1L")
        ).union(endpoints)
    apply_row_changes(
        store,
        ATTRIBUTE_PERIODS,
        stored_periods,
        build_attribute_periods(points),
        apart="valid_to IS NULL",
    )


def _find_invalidated_periods(periods: DataFrame, inserted: WriteResult) -> DataFrame:
    start_sql = f"timestamp_micros({min(inserted.spans)[0]}L)"
    periods = periods.filter(f"last_seen > {start_sql}").withColumnRenamed(
        "attribute_value", "held"
    )
    late_readings = _join_containing_periods(
        inserted.rows, periods, f"greatest(valid_from, {start_sql})"
    )
    return (
        late_readings.filter("attribute_value <> held")
        .select(*_PERIOD_KEY, "last_seen")
        .distinct()
    )


def _join_containing_periods(
    readings: DataFrame, periods: DataFrame, start_sql: str = "valid_from"
) -> DataFrame:
    """Join each reading to the period that contains it.

    The join key includes the day to reduce skew from high-volume sources.
    """
    days_sql = f"explode(sequence({day_of(start_sql)}, {day_of('last_seen')})) AS _day"
    joined = with_day(readings).join(
        periods.selectExpr("*", days_sql), [*ATTRIBUTE_KEY, "_day"]
    )
    return joined.filter("ts BETWEEN valid_from AND last_seen")
