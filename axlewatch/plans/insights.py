"""Jobs that explain logged predictions: feature impacts, service cost estimates and sensor band checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from axlewatch.functions import impacts, services
from axlewatch.functions.times import utc_date
from axlewatch.functions.vin import UNKNOWN_MAKE
from axlewatch.operators.advice import sentence, with_advice
from axlewatch.operators.bands import VERDICTS, SensorBands, verdict
from axlewatch.operators.intake import makes_by_vin
from axlewatch.operators.ordering import first_per_group
from axlewatch.profiles import VEHICLE
from axlewatch.session import repartition_if_small
from axlewatch.sources.price_list import load_prices
from axlewatch.sources.tables import read_table

_MIN_DIVISOR = 1e-4
_DISPLAY_DECIMALS = 4


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_vehicle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).filter(col("profile_name") == VEHICLE.name)


def _bands(spark: SparkSession, data_dir: str) -> SensorBands:
    return SensorBands(read_table(spark, data_dir, "sensor_ranges"))


def feature_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions for each vehicle prediction, ranked by magnitude within the prediction."""
    max_magnitude = greatest(
        F.abs(col("impacts")[0]["contribution"]), lit(_MIN_DIVISOR)
    )
    return (
        repartition_if_small(_read_vehicle_log(spark, data_dir))
        .select("log_id", impacts.rule_inputs(col("inputs")).alias("values"))
        .withColumn("impacts", impacts.rank_impacts(col("values")))
        .select(
            "log_id",
            "values",
            max_magnitude.alias("strongest"),
            posexplode_outer("impacts").alias("position", "impact"),
        )
        .select(
            "log_id",
            "impact.feature",
            impacts.value_text(col("impact.feature"), col("values")).alias(
                "value_text"
            ),
            "impact.contribution",
            (col("position") + 1).alias("impact_rank"),
            (F.abs("impact.contribution") / col("strongest")).alias("share"),
        )
    )


def top_impacts(
    spark: SparkSession, data_dir: str, top_n: int = impacts.TOP_REASONS
) -> DataFrame:
    """Return the ``top_n`` contributions per vehicle prediction, rounded to four decimals, with their direction."""
    return (
        feature_impacts(spark, data_dir)
        .filter(col("impact_rank") <= top_n)
        .select(
            "log_id",
            "impact_rank",
            "feature",
            "value_text",
            F.round("contribution", _DISPLAY_DECIMALS).alias("strength"),
            impacts.direction(col("contribution")).alias("direction"),
        )
    )


def pick_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a service for each vehicle prediction, with its cost and labour ranges from the price list."""
    prices = load_prices(spark, data_dir)
    inputs = col("inputs")
    return (
        _read_vehicle_log(spark, data_dir)
        .select(
            "log_id",
            services.flag_count(inputs).alias("flag_count"),
            services.trigger_code(inputs, col("score"), prices).alias("trigger_code"),
        )
        .withColumn("price", services.price_of(col("trigger_code"), prices))
        .select("log_id", "flag_count", "trigger_code", "price.*")
    )


def fleet_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and labour by make and service for vehicles whose latest prediction is positive.

    The log and the decodes are each deduplicated by VIN before the join, so hot VINs do not cause join skew.
    """
    prices = load_prices(spark, data_dir)
    trigger_code = services.trigger_code(col("inputs"), col("score"), prices).alias(
        "trigger_code"
    )
    predictions_df = (
        _read_vehicle_log(spark, data_dir)
        .filter(col("vin").isNotNull())
        .select("vin", "ts", "log_id", "label", trigger_code)
    )
    service_due_df = first_per_group(
        predictions_df, ["vin"], [desc("ts"), desc("log_id")]
    ).filter(col("label") == 1)
    price = services.price_of(col("trigger_code"), prices)
    return (
        service_due_df.join(
            makes_by_vin(read_table(spark, data_dir, "vin_decodes")), "vin", "left"
        )
        .fillna({"make": UNKNOWN_MAKE})
        .groupBy("make", "trigger_code")
        .agg(count("*").alias("vehicles"))
        .select(
            "make",
            "trigger_code",
            price["service"].alias("service"),
            "vehicles",
            *[
                (price[field] * col("vehicles")).alias(field)
                for field in services.AMOUNT_FIELDS
            ],
        )
    )


def band_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged sensor reading against its healthy band and add a one-sentence description."""
    readings_df = _bands(spark, data_dir).readings(
        repartition_if_small(_log(spark, data_dir)), "log_id"
    )
    description = sentence(col("reading"), col("band")).alias("sentence")
    return readings_df.select("log_id", "sensor_key", "reading", "verdict", description)


def interpret_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each request's sensor verdicts and model status as counts and a headline."""
    advice_df = with_advice(
        repartition_if_small(_log(spark, data_dir)), _bands(spark, data_dir)
    )
    return advice_df.select(
        "log_id",
        "alert_count",
        "watch_count",
        "ok_count",
        "ok_names",
        "flagged_names",
        "headline",
    )


def reading_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain-language recommendation displayed under each headline."""
    return with_advice(
        repartition_if_small(_log(spark, data_dir)), _bands(spark, data_dir)
    ).select("log_id", "summary")


def vehicle_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdict counts, last alert time, and latest reading and verdict per vehicle and sensor.

    Partial aggregation emits one row per task for each vehicle and sensor, even for a hot VIN such as a test bench.
    """
    bands = _bands(spark, data_dir)
    band = bands.at(col("position"))
    # Pack the timestamp and log ID into one number: a struct key would force a sort-based aggregation of all readings.
    recency = expr(f"cast(unix_micros(ts) AS decimal(18)) * {2**64} + log_id")
    log_df = (
        repartition_if_small(_log(spark, data_dir))
        .filter(col("vin").isNotNull())
        .withColumn("recency", recency)
    )
    return (
        bands.readings(log_df, "vin", "ts", "recency")
        .groupBy("vin", "position")
        .agg(
            *[
                count_if(col("verdict") == verdict_name).alias(f"{verdict_name}_count")
                for verdict_name in VERDICTS
            ],
            F.max(when(col("verdict") == "alert", col("ts"))).alias("last_alert_at"),
            max_by("reading", "recency").alias("latest_reading"),
        )
        .withColumn(
            "latest_verdict",
            verdict(col("latest_reading"), band["ok_low"], band["ok_high"]),
        )
        .withColumn("position", band["sensor_key"])
        .withColumnRenamed("position", "sensor_key")
    )


def model_band_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement between model labels and sensor band checks per profile and day."""
    classified_df = _bands(spark, data_dir).judged(
        _log(spark, data_dir).filter(col("label").isNotNull())
    )
    model_flagged = col("label") == 1
    band_flagged = col("alert_count") + col("watch_count") > 0
    return classified_df.groupBy(
        "profile_name", utc_date(col("ts")).alias("log_date")
    ).agg(
        count_if(model_flagged & band_flagged).alias("both_count"),
        count_if(model_flagged & ~band_flagged).alias("model_only_count"),
        count_if(~model_flagged & band_flagged).alias("band_only_count"),
        count_if(~model_flagged & ~band_flagged).alias("neither_count"),
        (count_if(model_flagged == band_flagged) / count("*")).alias("agreement"),
    )
