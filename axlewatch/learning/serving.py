"""Score typed prediction requests with a saved model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from axlewatch.functions.core import string_array_literal
from axlewatch.learning.classifiers import SCORES_COLUMN
from axlewatch.learning.families import LogisticSettings
from axlewatch.learning.model import MODEL_FILE, Model
from axlewatch.learning.preparation import encode_all
from axlewatch.profiles import Profile
from axlewatch.sources.prediction_log import FORM, REQUEST, build_inputs_struct
from axlewatch.sources.tables import read_records
from axlewatch.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Baseline model served until a profile has had a full training run. Fitting it takes few passes over the records.
STARTER_SETTINGS = LogisticSettings(tolerance=1e-3, standardize=True)
_IDENTITY_COLUMNS = {
    REQUEST: ("request_id", "received_at"),
    FORM: ("form_id", "submitted_at"),
}


def serving_model(
    workspace: Workspace,
    data_dir: str,
    profile: Profile,
    prefer_published: bool = False,
) -> Model:
    """Load a profile's latest saved model. With ``prefer_published``, the published release takes precedence over
    any newer model that was rejected or never evaluated.

    If no saved model exists, a baseline model is trained and saved first.
    """
    spark = workspace.spark
    release = workspace.published(profile.name) if prefer_published else None
    run = release or workspace.newest_with(profile.name, MODEL_FILE)
    if run is None:
        logger.info(
            "%s: no saved model yet, so a starter model is trained", profile.name
        )
        run = workspace.start_run(profile.name)
        Model.train(
            STARTER_SETTINGS,
            encode_all(read_records(spark, data_dir, profile), profile),
        ).save(spark, run)
    return Model.load(spark, run)


def score_requests(requests: DataFrame, model: Model, profile: Profile) -> DataFrame:
    """Add ``score`` (predicted class index), ``predicted_type`` (class name), ``label``, ``status``
    and ``probability`` (of class 1). Every class except the first maps to label 1."""
    label = (col("prediction") >= 1).cast("int")
    output_columns = {
        "probability": col(SCORES_COLUMN)[1],
        "predicted_type": model.class_name(col("prediction")),
        "score": col("prediction").cast("double"),
        "label": label,
        "status": get(string_array_literal(profile.statuses), label),
    }
    return (
        model.predict(requests)
        .withColumns(output_columns)
        .drop(SCORES_COLUMN, "prediction")
    )


def log_entries(answers: DataFrame, origin: str = REQUEST) -> DataFrame:
    """Convert scored rows to prediction log entries, using the ID and timestamp of the source request or form."""
    id_column, timestamp_column = _IDENTITY_COLUMNS[origin]
    return answers.select(
        col(id_column).alias("log_id"),
        col(timestamp_column).alias("ts"),
        "profile_name",
        "vin",
        build_inputs_struct(answers).alias("inputs"),
        "score",
        "label",
        "status",
    )
