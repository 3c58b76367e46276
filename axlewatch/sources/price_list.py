"""Load the workshop's repair prices, with a fallback to built-in defaults."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from axlewatch.functions.services import TRIGGER_PRIORITY, Price
from axlewatch.sources.tables import read_table

logger = logging.getLogger(__name__)

# Defaults used when the workshop has no price list: service, cost range in dollars, labour hours range, notes.
BUILT_IN_PRICES = {
    "brake_worn": Price(
        "Brake pad replacement",
        180,
        450,
        1.0,
        2.5,
        "Front or rear pads; includes labor",
    ),
    "brake_worn_severe": Price(
        "Brake rotor + pad service",
        350,
        800,
        2.0,
        4.0,
        "When rotors also need resurfacing or replacement",
    ),
    "battery_weak": Price(
        "Battery replacement", 120, 320, 0.3, 1.0, "Standard 12V; premium/AGM higher"
    ),
    "tire_worn": Price(
        "Tire replacement (set of 4)",
        500,
        1400,
        1.0,
        2.0,
        "Includes mounting and balancing",
    ),
    "tire_mild": Price(
        "Tire rotation & alignment", 80, 180, 0.5, 1.5, "Preventive maintenance"
    ),
    "high_mileage_routine": Price(
        "Oil & filter change", 40, 110, 0.5, 1.0, "Conventional to full synthetic"
    ),
    "high_mileage_trans": Price(
        "Transmission fluid service", 180, 400, 1.0, 2.0, "Manual or automatic"
    ),
    "engine_age": Price(
        "Spark plug replacement", 120, 380, 1.0, 2.5, "Set of 4-8 depending on engine"
    ),
    "routine": Price(
        "Air filter replacement", 25, 90, 0.3, 0.8, "Engine or cabin filter"
    ),
    "engine_age_high": Price(
        "Timing belt service", 450, 1200, 3.0, 6.0, "Major interval service"
    ),
    "battery_weak_severe": Price(
        "Alternator replacement", 400, 900, 1.5, 3.5, "If battery drains persist"
    ),
    "age_high": Price("Suspension inspection", 80, 200, 0.5, 1.5, "Diagnostic only"),
    "multiple_flags": Price(
        "Full inspection (multi-point)",
        100,
        250,
        1.0,
        2.0,
        "Recommended when several signals flag",
    ),
    "default": Price(
        "General service & diagnostic", 90, 260, 0.8, 2.0, "Fallback estimate"
    ),
}


def get_latest_prices(costs_df: DataFrame) -> dict[str, Price]:
    """Return the latest price for each selectable trigger code, ordered by each code's first entry.

    Only the codes in ``TRIGGER_PRIORITY`` and the first code in the table can be selected, so at most
    ``len(TRIGGER_PRIORITY) + 1`` rows are collected to the driver, regardless of table size.
    """
    price_rows = (
        costs_df.filter(col("trigger_code").isNotNull())
        .groupBy("trigger_code")
        .agg(
            F.min("cost_id").alias("first_entry"),
            max_by(struct(*Price._fields), "cost_id").alias("price"),
        )
        .orderBy(col("trigger_code").isin(*TRIGGER_PRIORITY).desc(), "first_entry")
        .limit(len(TRIGGER_PRIORITY) + 1)
        .collect()
    )
    return {
        row.trigger_code: Price(*row.price)
        for row in sorted(price_rows, key=lambda row: row.first_entry)
    }


def load_prices(spark: SparkSession, data_dir: str) -> dict[str, Price]:
    """Load prices from ``repair_costs``, using the built-in prices if it is unreadable or has no trigger codes."""
    try:
        return (
            get_latest_prices(read_table(spark, data_dir, "repair_costs"))
            or BUILT_IN_PRICES
        )
    except (PySparkException, Py4JJavaError) as error:
        logger.warning(
            "the price list is unreadable, so built-in prices apply: %s", error
        )
        return BUILT_IN_PRICES
