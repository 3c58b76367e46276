"""DuckDB SQL equivalents of the ingestion jobs."""

from axlewatch.functions.csv_text import MISSING_TOKENS
from axlewatch.plans.common_sql import parse_double, sql_string_list, parse_integer
from axlewatch.profiles import COLLECTIONS, PROFILES, VEHICLE

_LINES = (
    r"list_filter(regexp_split_to_array(file_text, '\r?\n'), lambda line: line <> '')"
)
_CELLS = r"""list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%'
            THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE cell END)"""
_DECLARED_COLUMNS = ", ".join(
    f"({sql_string_list([profile.collection, name, dtype])}, {name in profile.required_columns}, {name in profile.features})"
    for profile in PROFILES
    for name, dtype in profile.columns.items()
)

DELIVERY_CTES = rf"""
WITH declared(collection, column_name, kind, required, is_input) AS (VALUES {_DECLARED_COLUMNS}),
delivered AS (
    SELECT *, split_part(file_path, '/', 2) AS batch, {_LINES} AS lines,
           regexp_extract(file_path, '([^/]+)\.[a-z]+$', 1) AS collection, file_path LIKE '%.csv' AS is_csv
    FROM stored_files WHERE regexp_full_match(file_path, 'data/[^/]+/[^/]+\.(csv|jsonl)')),
csv_lines AS (
    SELECT file_path, line_no - 1 AS row_no, {_CELLS} AS cells
    FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM delivered WHERE is_csv)),
csv_files AS (
    SELECT d.file_path, batch, collection, modified_at, file_text, coalesce(cells, []) AS header
    FROM delivered d LEFT JOIN csv_lines l ON d.file_path = l.file_path AND row_no = 0 WHERE is_csv),
records AS (
    SELECT file_path, collection, row_no, header, cells, len(cells) > len(header) AS overlong
    FROM csv_lines JOIN csv_files USING (file_path) WHERE row_no > 0),
documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document_no, *
    FROM (SELECT batch, collection, unnest(lines) AS line FROM delivered WHERE NOT is_csv)
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END)"""

CSV_LOAD_REPORT = f"""{DELIVERY_CTES}
SELECT file_path, f.collection, f.collection IN ({sql_string_list(COLLECTIONS)}) AS allowed,
       count(*) FILTER (f.collection IN ({sql_string_list(COLLECTIONS)}) AND NOT overlong) AS inserted_count,
       count(*) FILTER (f.collection IN ({sql_string_list(COLLECTIONS)}) AND overlong) AS rejected_count,
       inserted_count > 0 AS pushed
FROM csv_files f LEFT JOIN records USING (file_path) GROUP BY file_path, f.collection
"""

INGESTED_DELIVERIES = f"""{DELIVERY_CTES},
chosen AS (
    SELECT batch, collection, 'data/' || batch || '/' || collection || '.csv' AS csv_path,
           CASE WHEN bool_or(is_csv AND file_text <> '') THEN 'csv'
                WHEN bool_or(NOT is_csv) THEN 'collection' ELSE 'none' END AS source
    FROM delivered WHERE collection IN ({sql_string_list(COLLECTIONS)}) GROUP BY batch, collection),
exports AS (
    SELECT batch, collection, count(*) AS export_rows, flatten(list(json_keys(line))) AS export_keys
    FROM documents GROUP BY ALL)
SELECT batch, collection, source,
       CASE source WHEN 'csv' THEN (SELECT count(*) FROM records WHERE file_path = csv_path)
            ELSE coalesce(export_rows, 0) END AS row_count,
       list_sort(list_distinct(CASE source WHEN 'csv' THEN (SELECT header FROM csv_files WHERE file_path = csv_path)
            ELSE list_filter(coalesce(export_keys, []), lambda name: name <> '_id') END)) AS column_names
FROM chosen LEFT JOIN exports USING (batch, collection)
"""

HEADER_CHECKS = f"""{DELIVERY_CTES},
checked AS (
    SELECT file_path, collection, len(header)::INTEGER AS column_count, len(header) <> count(*) AS wrong_count,
           coalesce(list(column_name ORDER BY column_name) FILTER (required AND NOT list_contains(header, column_name)),
               [])
               AS missing_columns
    FROM csv_files JOIN declared USING (collection) GROUP BY file_path, collection, header)
SELECT file_path, collection, column_count, missing_columns, failures = 0 AS validation_status,
       trim(repeat('Columns are missing in dataframe. ', failures)) AS message
FROM (SELECT *, wrong_count::INTEGER + (len(missing_columns) > 0)::INTEGER AS failures FROM checked)
"""

_TARGET_ALIASES = ", ".join(
    f"({sql_string_list([profile.collection, alias])}, {priority})"
    for profile in PROFILES
    for priority, alias in enumerate(profile.target_headers)
)

TARGETS_AND_FEATURES = rf"""{DELIVERY_CTES},
spellings(collection, spelling, place) AS (VALUES {_TARGET_ALIASES}),
matches AS (
    SELECT *, CASE WHEN name = spelling THEN 'exact'
                   WHEN regexp_replace(lower(name), '[^\pL\pN]', '', 'g')
                      = regexp_replace(lower(spelling), '[^\pL\pN]', '', 'g') THEN 'normalized'
                   ELSE 'last' END AS matched_by
    FROM (SELECT file_path, collection, header, unnest(header) AS name, generate_subscripts(header, 1) AS column_no
          FROM csv_files) JOIN spellings USING (collection)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY matched_by = 'last', place, matched_by,
        column_no DESC) = 1)
SELECT file_path, name AS target_column, matched_by,
       coalesce(list(column_name ORDER BY column_name)
                FILTER (is_input AND list_contains(header, column_name) AND column_name <> name), []) AS features
FROM matches JOIN declared USING (collection) GROUP BY ALL
"""


def _cast_column(name: str, dtype: str) -> str:
    cell_expr = f"cells[list_position(header, '{name}')]"
    string_expr = f"CASE WHEN {cell_expr} NOT IN ({sql_string_list(MISSING_TOKENS)}) THEN {cell_expr} END"
    return {"int": parse_integer(cell_expr), "double": parse_double(cell_expr)}.get(
        dtype, string_expr
    ) + f" AS {name}"


TYPED_VEHICLE_RECORDS = f"""{DELIVERY_CTES}
SELECT file_path, row_no, {", ".join(_cast_column(name, dtype) for name, dtype in VEHICLE.columns.items())}
FROM records WHERE collection = 'vehicle_records' AND NOT overlong
"""

COLUMN_QUALITY = f"""{DELIVERY_CTES},
judged AS (
    SELECT collection, column_name, cell IS NULL OR cell IN ('na', {sql_string_list(MISSING_TOKENS)}) AS missing,
           CASE kind WHEN 'int' THEN ({parse_integer("cell")}) IS NOT NULL
                     WHEN 'double' THEN ({parse_double("cell")}) IS NOT NULL
                     WHEN 'date' THEN try_cast(cell AS DATE)::VARCHAR IS NOT DISTINCT FROM cell AND len(cell) = 10
                     ELSE true END AS fits
    FROM (SELECT *, cells[list_position(header, column_name)] AS cell FROM records JOIN declared USING (collection)
          WHERE NOT overlong AND list_contains(header, column_name)))
SELECT collection, column_name,
       (SELECT count(*) FROM csv_files f
        WHERE f.collection = d.collection AND NOT list_contains(header, d.column_name)) AS files_without,
       count(missing) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (NOT missing AND NOT fits) AS bad_type_count
FROM declared d LEFT JOIN judged USING (collection, column_name) GROUP BY collection, column_name
"""

EXPORT_FIELDS = f"""{DELIVERY_CTES},
fields AS (
    SELECT collection, document_no, member.key AS field, arg_max(member.type, member.id) AS json_kind
    FROM documents, json_each(line) AS member WHERE member.key <> '_id' GROUP BY ALL)
SELECT collection, field, row_count, count(*) FILTER (json_kind <> 'NULL') AS filled_count,
       row_count - filled_count AS null_count,
       CASE filled_count WHEN 0 THEN 'empty'
            WHEN count(*) FILTER (json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
            WHEN count(*) FILTER (json_kind = 'VARCHAR') THEN 'text' ELSE 'mixed' END AS value_kind
FROM fields JOIN (SELECT collection, count(*) AS row_count FROM documents GROUP BY ALL) USING (collection)
GROUP BY collection, field, row_count
"""
