"""Test helpers for building input tables and comparing results."""

import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from axlewatch.sources.tables import SCHEMAS


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder, **tables):
    """Append one Parquet file to each named table, from an Arrow table or dicts (missing keys become null)."""
    for name, rows in tables.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(rows, SCHEMAS[name])
        )
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(folder)


def read_arrow(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts, converting timestamps to naive UTC datetimes."""
    return [
        {
            name: (
                value.astimezone(UTC).replace(tzinfo=None)
                if isinstance(value, datetime)
                else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    approx_columns = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float | list)
    }

    def sort_key(row):
        return [
            repr(value) for name, value in row.items() if name not in approx_columns
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate a column expression on each value and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), f"position int, value {data_type}")
    return [
        row[1]
        for row in df.select("position", expression(df.value))
        .orderBy("position")
        .collect()
    ]


def pairwise_auc(labels, scores):
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def class_f1(y_true, y_pred, label=1):
    y_true = np.asarray(y_true) == label
    y_pred = np.asarray(y_pred) == label
    return 2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1)


def weighted_f1(y_true, y_pred):
    labels, counts = np.unique(y_true, return_counts=True)
    return np.average(
        [class_f1(y_true, y_pred, label) for label in labels], weights=counts
    )


def robust_scale(values, train_values=None):
    q1, median, q3 = np.quantile(
        values if train_values is None else train_values, [0.25, 0.5, 0.75], axis=0
    )
    return (values - median) / np.where(q3 > q1, q3 - q1, 1)


def load_cleaned_records(data_dir, profile):
    """Return a profile's records, cleaned with pandas and indexed by record id."""
    records = (
        read_arrow(data_dir, profile.collection)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    records = records.replace([np.inf, -np.inf], np.nan).drop_duplicates()
    return records.fillna(
        {name: "0" if name in profile.text_columns else 0 for name in records.columns}
    )


def assert_stratified_split(pdf):
    """Assert that the test split is 20% of a pandas DataFrame, and of each label to within one row."""
    is_test = pdf.split == "test"
    assert set(pdf.split) == {"train", "test"}
    assert is_test.sum() == math.ceil(len(pdf) / 5)
    for _, group in is_test.groupby(pdf.label):
        assert abs(group.sum() - len(group) * is_test.mean()) < 1


def fit_logistic_weights(features, labels):
    """Fit L2-regularized logistic regression (C=1); return the coefficients, then the unpenalized intercept."""
    design = np.column_stack([features, np.ones(len(features))]).astype(float)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + penalty, gradient
        )
    return weights


def run_and_count_jobs(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
