"""Classify sensor readings against their healthy bands. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    posexplode,
    shiftright,
    transform,
    when,
)

from axlewatch.functions.core import (
    json_literal,
    first_match,
    with_pushdown_barrier,
    string_array_literal,
)
from axlewatch.functions.numbers import finite
from axlewatch.profiles import INPUT_FIELDS, is_numeric_type

# A reading is an alert if it falls outside its band by more than this fraction of the band's width.
ALERT_SHARE = 0.25
VERDICTS = ("ok", "watch", "alert")


def verdict(
    reading: Column, low: Column, high: Column, outcomes: Sequence = VERDICTS
) -> Column:
    """Classify a reading as ``ok``, ``watch`` or ``alert``, or the corresponding ``outcomes`` value. Nulls stay null."""
    ok, watch, alert = outcomes
    width = when(high == low, 1.0).otherwise(high - low)
    is_alert = greatest(low - reading, reading - high) / width > ALERT_SHARE
    return first_match(
        [
            (reading.between(low, high), ok),
            (is_alert, alert),
            (reading.isNotNull(), watch),
        ]
    )


class SensorBands:
    """The ``sensor_ranges`` rows for numeric inputs, in display order, embedded in the query plan as literals.

    Sensor keys are unique, so there is at most one row for each input field.
    """

    def __init__(self, ranges_df: DataFrame):
        numeric_fields = [
            name for name, dtype in INPUT_FIELDS.items() if is_numeric_type(dtype)
        ]
        rows = (
            ranges_df.filter(col("sensor_key").isin(numeric_fields))
            .limit(len(numeric_fields))
            .collect()
        )
        self.rows = sorted(rows, key=lambda band: (band.sort_no, band.sensor_key))
        self._row_type = ranges_df.schema.simpleString()

    def at(self, position: Column) -> Column:
        """Return the band at ``position`` in display order, as a struct."""
        return get(
            json_literal(
                [band.asDict() for band in self.rows], f"array<{self._row_type}>"
            ),
            position,
        )

    def _values(self, get_field: Callable[[str], Column]) -> Column:
        """Build an array with one reading per band, null unless the profile matches and the value is finite."""
        profile_name = col("profile_name")
        values = [
            when(profile_name == band.profile_name, finite(get_field(band.sensor_key)))
            for band in self.rows
        ]
        return array(*values).cast("array<double>")

    def _of_banded_profiles(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(
            col("profile_name").isin(sorted({band.profile_name for band in self.rows}))
        )

    def readings(self, log_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Explode the log to one row per reading: ``position``, ``band``, ``sensor_key``, ``reading`` and ``verdict``."""
        values = self._values(col("inputs").getField)
        band = self.at(col("position"))
        reading = col("reading")
        return (
            self._of_banded_profiles(log_df)
            .select(*passthrough_cols, posexplode(values).alias("position", "reading"))
            .filter(reading.isNotNull())
            .withColumns({"band": band, "sensor_key": band["sensor_key"]})
            .withColumn("verdict", verdict(reading, band["ok_low"], band["ok_high"]))
        )

    def with_counts(
        self, df: DataFrame, get_field: Callable[[str], Column] = col
    ) -> DataFrame:
        """Add the readings as ``values`` and, per verdict, a count (e.g. ``ok_count``) and a bitmask of band positions
        (e.g. ``ok_bands``). A single pass over the readings computes all three bitmasks, packed into one long.
        """
        num_bands = len(self.rows)

        def encode_verdict_bit(reading: Column, position: Column) -> Column:
            band = self.at(position)
            verdict_index = verdict(
                reading, band["ok_low"], band["ok_high"], range(len(VERDICTS))
            )
            return when(reading.isNull(), 0).otherwise(
                call_function(
                    "shiftleft",
                    lit(1).cast("long"),
                    position + num_bands * verdict_index,
                )
            )

        packed = aggregate(
            transform("values", encode_verdict_bit),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        bitmasks = {
            verdict_name: shiftright("packed", num_bands * index)
            .bitwiseAND(2**num_bands - 1)
            .cast("int")
            for index, verdict_name in enumerate(VERDICTS)
        }
        return (
            df.withColumn("values", self._values(get_field))
            .withColumn("packed", with_pushdown_barrier(packed))
            .withColumns(
                {
                    f"{verdict_name}_bands": mask
                    for verdict_name, mask in bitmasks.items()
                }
            )
            .withColumns(
                {
                    f"{verdict_name}_count": bit_count(mask)
                    for verdict_name, mask in bitmasks.items()
                }
            )
            .drop("packed")
        )

    def judged(self, log_df: DataFrame) -> DataFrame:
        """Apply ``with_counts`` to the log and keep the rows with at least one reading."""
        counts_df = self.with_counts(
            self._of_banded_profiles(log_df), col("inputs").getField
        )
        return counts_df.filter(
            sum(col(f"{verdict_name}_count") for verdict_name in VERDICTS) > 0
        )

    def names(self, *verdicts: str) -> Column:
        """Return the comma-separated, lowercase labels of a ``judged`` row's bands that have the given verdicts.

        Each byte of the bitmask indexes a lookup table of pre-joined labels, covering eight bands at a time.
        """
        parts = []
        for verdict_name, start in product(verdicts, range(0, len(self.rows), 8)):
            labels = [
                band.sensor_label.lower() for band in self.rows[start : start + 8]
            ]
            subsets = [
                [label for bit, label in enumerate(labels) if byte >> bit & 1]
                for byte in range(256)
            ]
            label_lookup = string_array_literal(
                ", ".join(subset) if subset else None for subset in subsets
            )
            parts.append(
                get(
                    label_lookup,
                    shiftright(f"{verdict_name}_bands", start).bitwiseAND(255),
                )
            )
        return concat_ws(", ", *parts)
