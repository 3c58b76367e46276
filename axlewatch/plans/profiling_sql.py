"""DuckDB reference queries for the profiling jobs."""

from itertools import combinations

from axlewatch.plans.common_sql import clean_records_sql, finite_or_null, union_all
from axlewatch.profiles import PROFILES, VEHICLE

_NUMERIC_VALUES = union_all(
    f"SELECT '{profile.name}' AS profile_name, '{name}' AS feature, {finite_or_null(name)} AS x FROM {profile.collection}"
    for profile in PROFILES
    for name in profile.measurements
)
_CATEGORICAL_VALUES = union_all(
    f"SELECT '{profile.name}' AS profile_name, '{name}' AS feature, coalesce({name}, 'nan') AS category "
    f"FROM {profile.collection}"
    for profile in PROFILES
    for name in profile.text_columns
)
IN_BIN = "x >= lower_edge AND (x < upper_edge OR (bin_no = 9 AND x = upper_edge))"

TRAINING_BINS = f"""
WITH numbers AS ({_NUMERIC_VALUES}),
described AS (
    SELECT profile_name, feature, count(*) AS row_count, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean,
           coalesce(stddev_samp(x), 0) AS std,
           min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM numbers GROUP BY ALL HAVING count(x) > 0),
edges AS (
    SELECT profile_name, feature, bin_no::INTEGER AS bin_no, low + bin_no * ((high - low) / 10) AS lower_edge,
           if(bin_no = 9, high, low + (bin_no + 1) * ((high - low) / 10)) AS upper_edge
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM described)),
number_bins AS (
    SELECT e.*, count(x) AS train_count
    FROM edges e LEFT JOIN numbers n ON e.profile_name = n.profile_name AND e.feature = n.feature AND {IN_BIN}
    GROUP BY ALL),
text_bins AS (SELECT *, count(*) AS train_count FROM ({_CATEGORICAL_VALUES}) GROUP BY ALL)"""

TRAINING_DISTRIBUTION = f"""{TRAINING_BINS}
SELECT profile_name, feature, 'numeric' AS kind, row_count, min_value, max_value, mean, std,
       list_append(list(lower_edge ORDER BY bin_no), max(upper_edge)) AS edges, NULL::VARCHAR[] AS categories,
       list(train_count ORDER BY bin_no) AS counts
FROM described JOIN number_bins USING (profile_name, feature) GROUP BY ALL
UNION ALL BY NAME
SELECT profile_name, feature, 'categorical' AS kind, sum(train_count)::BIGINT AS row_count,
       list(category ORDER BY category) AS categories, list(train_count ORDER BY category) AS counts
FROM text_bins GROUP BY ALL
"""

QUARTILES = f"""
SELECT profile_name, feature, count(*) AS value_count, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr
FROM ({_NUMERIC_VALUES}) WHERE x IS NOT NULL GROUP BY profile_name, feature
"""

_CLASS_SIZES = union_all(
    f"SELECT '{profile.name}' AS profile_name, {profile.target}::VARCHAR AS class_name, count(*) AS row_count "
    f"FROM ({clean_records_sql(profile)}) GROUP BY ALL"
    for profile in PROFILES
)

CLASS_BALANCE = f"""
SELECT *, can_stratify AND profile_name <> 'cars' AS oversample,
       if(oversample, max(row_count) OVER (PARTITION BY profile_name) - row_count, 0) AS rows_to_add
FROM (SELECT *, row_count / sum(row_count) OVER classes AS share,
             count(*) OVER classes >= 2 AND min(row_count) OVER classes >= 2 AS can_stratify
      FROM ({_CLASS_SIZES}) WINDOW classes AS (PARTITION BY profile_name))
"""

_RANKED_COLUMNS = sorted([*VEHICLE.features, VEHICLE.target])
_MEAN_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}"
    for name in _RANKED_COLUMNS
)
_PAIRWISE_CORRELATIONS = union_all(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {finite_or_null(f'corr({a}, {b})')} AS rho FROM ranks"
    for a, b in combinations(_RANKED_COLUMNS, 2)
)

RANK_CORRELATIONS = f"WITH ranks AS MATERIALIZED (SELECT {_MEAN_RANKS} FROM ({clean_records_sql(VEHICLE)})) {_PAIRWISE_CORRELATIONS}"

_CELLS = union_all(
    [
        f"SELECT '{name}' AS feature, {name} AS cell, target FROM clean"
        for name in VEHICLE.categorical
    ]
    + [
        f"""SELECT '{name}', (SELECT count(*) FROM (SELECT unnest(list_transform(range(1, 10),
                lambda k: sorted[(k * len(sorted) + 9) // 10])) AS decile
                FROM (SELECT list({name} ORDER BY {name}) AS sorted FROM clean)) WHERE decile < c.{name})::VARCHAR,
                target
            FROM clean c"""
        for name in VEHICLE.numeric
    ]
)

MUTUAL_INFORMATION = f"""
WITH clean AS MATERIALIZED (SELECT *, need_maintenance = 1 AS target FROM ({clean_records_sql(VEHICLE)})),
pairs AS (SELECT *, count(*)::DOUBLE AS together FROM ({_CELLS}) GROUP BY ALL),
margins AS (
    SELECT *, sum(together) OVER (PARTITION BY feature) AS n,
           sum(together) OVER (PARTITION BY feature, cell) AS in_cell,
           sum(together) OVER (PARTITION BY feature, target) AS in_target
    FROM pairs),
estimates AS (
    SELECT feature, round(greatest(0, sum(together / n * ln(together * n / (in_cell * in_target)))
                    + (count(DISTINCT cell) + count(DISTINCT target) - count(*) - 1) / (2 * max(n))), 9) AS mi
    FROM margins GROUP BY feature)
SELECT *, row_number() OVER (ORDER BY mi DESC, feature)::INTEGER AS mi_rank, mi > 0 AS kept FROM estimates
"""
