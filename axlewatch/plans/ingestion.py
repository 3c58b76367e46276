"""Jobs that ingest and validate source CSV files and document exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from axlewatch.functions import json_text
from axlewatch.functions.numbers import PARSERS
from axlewatch.operators import validation
from axlewatch.profiles import COLLECTIONS, PROFILES, VEHICLE, Profile
from axlewatch.session import run_concurrently, repartition_if_small
from axlewatch.sources import deliveries
from axlewatch.sources.collections import Collections, load_report
from axlewatch.sources.feature_store import (
    CSV,
    describe_deliveries,
    feature_store,
    rows_of_deliveries,
    rows_of_file,
    stored_records,
)
from axlewatch.sources.quarantine import AREA_COLUMN, accepted, with_area
from axlewatch.sources.tables import read_table
from axlewatch.sources.workspace import Workspace

_MAX_CONCURRENT_TABLES = 32


def _read_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "stored_files"))


def _read_csv_files(
    spark: SparkSession, data_dir: str, profiles: Sequence[Profile]
) -> DataFrame:
    return deliveries.csv_files(
        _read_stored_files(spark, data_dir),
        [profile.collection for profile in profiles],
    )


def sync_csv_collections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    allow_list: Sequence[str] = COLLECTIONS,
    dry_run: bool = False,
) -> DataFrame:
    """Append each source CSV file to the collection named by its file stem, and return a per-file load report.

    An empty ``allow_list`` allows every stem. A ``dry_run`` returns the same report without writing anything.
    Records with more fields than the header are quarantined; malformed file content never fails the job.
    """
    files = _read_stored_files(spark, data_dir)
    documents = deliveries.csv_documents(files, allow_list)
    if not dry_run:
        documents = Collections(Workspace(spark, out_dir)).append(documents)
    return load_report(files, documents, allow_list).drop("modified_at")


def ingest_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    collections: Sequence[str] = COLLECTIONS,
) -> DataFrame:
    """Upsert each delivery into the feature store from its CSV file, falling back to its export, and summarize it.

    The store is partitioned by collection, with rows clustered by batch. A redelivery replaces the
    previous version.
    """
    rows = rows_of_deliveries(read_table(spark, data_dir, "stored_files"), collections)
    summary = describe_deliveries(feature_store(Workspace(spark, out_dir)).upsert(rows))
    column_names = sort_array(array_distinct("header")).alias("column_names")
    return summary.select("batch", "collection", "source", "row_count", column_names)


def ingest_file(
    workspace: Workspace,
    collection: str,
    batch: str,
    column_types: Mapping[str, str],
    csv_path: str | None = None,
    export_path: str | None = None,
) -> DataFrame:
    """Upsert one delivery of any size into the feature store from its CSV file or, if that is missing or empty, from
    its document export. Return the stored records, parsed according to ``column_types``, with their ``source``.

    CSV has no native null, so the default missing-value markers become null. Strings from exports are preserved.
    """
    stored = feature_store(workspace).upsert(
        rows_of_file(workspace.spark, collection, batch, csv_path, export_path)
    )
    cells = col("cells")
    typed_columns = [
        (
            column
            if dtype in PARSERS
            else when(col("source") == CSV, column).otherwise(cells[name]).alias(name)
        )
        for (name, dtype), column in zip(
            column_types.items(), deliveries.declared_columns(cells, column_types)
        )
    ]
    return stored_records(stored).select("source", *typed_columns)


def validate_source_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profiles: Sequence[Profile] = PROFILES,
) -> DataFrame:
    """Validate each source CSV file's header against its profile, and write the report.

    Invalid files are listed in the report's quarantine partition and excluded from training.
    """
    validated = validation.check_headers(
        _read_csv_files(spark, data_dir, profiles), profiles
    )
    report = validated.select(
        "file_path", "collection", *validation.SchemaReport._fields
    )
    report_with_reason = report.withColumn(
        "reason", when(~col("validation_status"), col("message"))
    )
    table = Workspace(spark, out_dir).table(
        "file_validation", partition_by=[AREA_COLUMN]
    )
    return table.replace(with_area(report_with_reason)).select(report.columns)


def resolve_target_and_features(
    spark: SparkSession, data_dir: str, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Resolve the target and feature columns of each source file, tolerating differences in header formatting."""
    resolved = validation.resolve_columns(
        _read_csv_files(spark, data_dir, profiles).filter(size("header") > 0), profiles
    )
    return resolved.select("file_path", "target_column", "matched_by", "features")


def read_csv_typed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: Profile = VEHICLE,
    extra_missing: Sequence[str] = (),
) -> DataFrame:
    """Read a profile's source CSV files using its declared schema, and quarantine records with too many fields.

    ``extra_missing`` extends the default missing-value markers.
    """
    records = deliveries.typed_records(
        _read_stored_files(spark, data_dir), profile, extra_missing
    )
    table = Workspace(spark, out_dir).table(
        f"typed_{profile.collection}", partition_by=[AREA_COLUMN]
    )
    return accepted(table.replace(with_area(records))).drop("line")


def csv_column_quality(
    spark: SparkSession,
    data_dir: str,
    profiles: Sequence[Profile] = PROFILES,
    extra_missing: Sequence[str] = ("na",),
) -> DataFrame:
    """For each declared column, count the files that lack it, its missing values and its type mismatches."""
    return validation.column_quality(
        _read_csv_files(spark, data_dir, profiles), profiles, extra_missing
    )


def read_document_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the document exports into one table per collection, and return per-field statistics.

    Documents are first staged as maps, and malformed lines are quarantined. Each collection is then written to a
    table with one column per field, with no limit on the number of fields.
    """
    workspace = Workspace(spark, out_dir)
    typed_fields = transform_values(
        "fields",
        lambda _, value: struct(
            json_text.value_kind(value).alias("kind"),
            json_text.value_text(value).alias("text"),
        ),
    )
    parsed_lines = deliveries.export_documents(
        _read_stored_files(spark, data_dir)
    ).withColumn("fields", typed_fields)
    documents = accepted(
        workspace.table(
            "export_documents", partition_by=[AREA_COLUMN, "collection"]
        ).replace(with_area(parsed_lines))
    )
    report = workspace.table("export_fields").replace(_describe_fields(documents))

    def write_collection_table(
        collection: str, field_types: Sequence[tuple[str, str]]
    ) -> None:
        rows = _with_field_columns(
            documents.filter(col("collection") == collection), dict(field_types)
        )
        workspace.table(f"exports/of_{quote(collection, safe='')}").replace(rows)

    # Each row is one table's schema. Iterate in batches to limit driver memory use.
    schemas = report.groupBy("collection").agg(
        sort_array(collect_list(struct("field", "value_kind")))
    )
    for schema_batch in batched(schemas.toLocalIterator(), _MAX_CONCURRENT_TABLES):
        run_concurrently(
            spark, [partial(write_collection_table, *schema) for schema in schema_batch]
        )
    return report


def _describe_fields(documents: DataFrame) -> DataFrame:
    value_type = col("value.kind")
    non_null_count = col("filled_count")
    inferred_type = (
        when(non_null_count == 0, "empty")
        .when(col("numbers") == non_null_count, "number")
        .when(col("texts") == non_null_count, "text")
    )
    return (
        documents.select("collection", explode("fields").alias("field", "value"))
        .groupBy("collection", "field")
        .agg(
            count(value_type).alias("filled_count"),
            count_if(value_type == "number").alias("numbers"),
            count_if(value_type == "text").alias("texts"),
        )
        .join(
            documents.groupBy("collection").agg(count("*").alias("row_count")),
            "collection",
        )
        .select(
            "collection",
            "field",
            "row_count",
            non_null_count,
            (col("row_count") - non_null_count).alias("null_count"),
            inferred_type.otherwise("mixed").alias("value_kind"),
        )
    )


def _with_field_columns(
    documents: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Select one column per field. Spark column names are case-insensitive, so colliding names get a suffix.

    Columns are built as SQL expressions so that each takes a single JVM call. Field names are hex-encoded in the SQL.
    """
    column_names = []
    select_exprs = []
    used_names = {"", "commit"}
    for field, field_type in field_types.items():
        name = field
        text_expr = f"fields[string(X'{field.encode().hex()}')].text"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names.append(name)
        select_exprs.append(
            f"try_cast({text_expr} AS double)" if field_type == "number" else text_expr
        )
    return documents.selectExpr(*select_exprs).toDF(*column_names)
