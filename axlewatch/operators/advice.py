"""Render band verdicts as text: a sentence per reading, and a headline and a summary per request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, concat, get, lit, lower, when

from axlewatch.functions.core import first_match
from axlewatch.functions.numbers import plain_decimal
from axlewatch.functions.text import upper_first
from axlewatch.operators.bands import SensorBands

# Keywords in a model's status that indicate an anomaly.
ANOMALY_PATTERN = "anomaly|fault|warning|required|attention"

# Message templates for headlines and summaries.
HEADLINE_NOMINAL = "All sensors nominal"
HEADLINE_MODEL_ONLY = "Model flagged anomaly · sensors look in-band"
HEADLINE_ONE = "Pay attention to %s"
HEADLINE_MANY = "Multiple readings out of band: %s"
SUMMARY_NOMINAL = "%s are all reading within their normal ranges. No action needed."
SUMMARY_MODEL_ONLY = (
    "The model flagged an anomaly even though every input is inside its healthy band. "
    "This usually means a subtle multi-feature pattern — log a maintenance check to be safe."
)
SUMMARY_ONE = "%s look healthy, but %s"
SUMMARY_MANY = "%s look fine, but %s other readings are outside their healthy bands — see details below."
SUMMARY_ALL = "%s readings are outside their healthy bands — see details below."
SENTENCE_TEMPLATE = "%s (%s%s) — %s."


def _format_template(template: str, *values: Column) -> Column:
    first, *rest = map(lit, template.split("%s"))
    return concat(
        first,
        *[
            part
            for value, text in zip(values, rest)
            for part in (value.cast("string"), text)
        ],
    )


def sentence(reading: Column, band: Column) -> Column:
    advice = first_match(
        [
            (reading < band["ok_low"], band["text_low"]),
            (reading > band["ok_high"], band["text_high"]),
        ],
        band["text_ok"],
    )
    return _format_template(
        SENTENCE_TEMPLATE,
        band["sensor_label"],
        plain_decimal(reading),
        band["unit"],
        advice,
    )


def _build_headline(flagged_count: Column, has_model_anomaly: Column) -> Column:
    return first_match(
        [
            (flagged_count == 1, _format_template(HEADLINE_ONE, col("flagged_names"))),
            (flagged_count > 1, _format_template(HEADLINE_MANY, col("flagged_names"))),
            (has_model_anomaly, HEADLINE_MODEL_ONLY),
        ],
        HEADLINE_NOMINAL,
    )


def _build_summary(
    flagged_count: Column, has_model_anomaly: Column, finding: Column
) -> Column:
    healthy_names = upper_first(col("ok_names"))
    any_healthy = col("ok_count") > 0
    return first_match(
        [
            (
                (flagged_count == 1) & any_healthy,
                _format_template(SUMMARY_ONE, healthy_names, lower(finding)),
            ),
            (flagged_count == 1, upper_first(finding)),
            (
                (flagged_count > 1) & any_healthy,
                _format_template(SUMMARY_MANY, healthy_names, flagged_count),
            ),
            (flagged_count > 1, _format_template(SUMMARY_ALL, flagged_count)),
            (has_model_anomaly, SUMMARY_MODEL_ONLY),
        ],
        _format_template(SUMMARY_NOMINAL, healthy_names),
    )


def with_advice(log_df: DataFrame, bands: SensorBands) -> DataFrame:
    """Filter to log rows with readings and add verdict counts, ``ok_names``, ``flagged_names`` (alerts first),
    ``headline`` and ``summary``."""
    flagged_count = col("alert_count") + col("watch_count")
    has_model_anomaly = col("status").rlike(f"(?i){ANOMALY_PATTERN}")
    # When exactly one band is flagged, its position is the number of trailing zeros in the bitmask.
    position = bit_count(col("alert_bands") + col("watch_bands") - 1)
    finding = when(
        flagged_count == 1,
        sentence(get("values", col("position")), bands.at(col("position"))),
    )
    return (
        bands.judged(log_df)
        .withColumns(
            {
                "ok_names": bands.names("ok"),
                "flagged_names": bands.names("alert", "watch"),
            }
        )
        .withColumn("position", position)
        .withColumn("finding", finding)
        .withColumn("headline", _build_headline(flagged_count, has_model_anomaly))
        .withColumn(
            "summary", _build_summary(flagged_count, has_model_anomaly, col("finding"))
        )
        .drop("position", "finding")
    )
