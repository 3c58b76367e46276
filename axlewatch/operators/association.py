"""Association measures: correlation between features and mutual information with the target.

All three measures first aggregate the table into value counts, for all columns in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from axlewatch.functions.core import (
    json_literal,
    first_match,
    with_pushdown_barrier,
    string_array_literal,
)
from axlewatch.functions.numbers import digamma
from axlewatch.operators.lookup import lookup_join
from axlewatch.operators.ordering import (
    with_average_rank,
    with_running_aggregates,
    with_row_number,
)
from axlewatch.operators.quantiles import DECILES, exact_deciles
from axlewatch.operators.sampling import class_sizes
from axlewatch.session import materialize

MI_DECIMALS = 9


def _unpivot(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Unpivot to one row per value, in ``number`` or ``text``. ``slot`` is the column index, numeric columns first."""
    null_number = lit(None).cast("double")
    null_text = lit(None).cast("string")
    values = [(col(name).cast("double"), null_text) for name in numeric_cols]
    values += [(null_number, col(name)) for name in categorical_cols]
    stack_args = [
        arg for slot, value in enumerate(values) for arg in (lit(slot), *value)
    ]
    return df.select(
        *passthrough_cols,
        stack(lit(len(values)), *stack_args).alias("slot", "number", "text"),
    )


def rank_correlations(
    df: DataFrame,
    id_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute Spearman's ``rho`` for each pair of null-free columns; ``rho`` is null if either is constant.

    Only distinct values are ranked. The ranks are joined back with a broadcast join if their measured size
    is small enough, and with a salted join otherwise.
    """
    names = [*numeric_cols, *categorical_cols]
    value_counts = materialize(
        _unpivot(df, numeric_cols, categorical_cols)
        .groupBy("slot", "number", "text")
        .count()
    )
    ranks = materialize(
        with_average_rank(value_counts, ["slot"], ["number", "text"], "count")
    )
    entry_bytes = 32 + coalesce(octet_length("text"), lit(0))
    column_stats = (
        value_counts.groupBy("slot")
        .agg(F.sum(entry_bytes).alias("size"), F.sum("count").alias("rows"))
        .collect()
    )
    lookup_bytes = {row.slot: row.size for row in column_stats}
    mean_rank = (column_stats[0].rows + 1) / 2 if column_stats else 0.0

    ranked_df = df.select(
        id_col, *[col(name).cast("double") for name in numeric_cols], *categorical_cols
    )
    for slot, name in enumerate(names):
        column_ranks = ranks.filter(col("slot") == slot).select(
            col("number" if name in numeric_cols else "text").alias(name),
            (col("rank") - mean_rank).alias(f"rank_{slot}"),
        )
        ranked_df = lookup_join(
            ranked_df,
            column_ranks,
            name,
            id_col,
            lookup_bytes.get(slot, 0),
            key_source=df,
        ).drop(name)

    centred_ranks = [col(f"rank_{slot}") for slot in range(len(names))]
    product_sums = array(
        *[F.sum(col("own") * col("all")[slot]) for slot in range(len(names))]
    ).alias("sums")
    matrix, a, b, name = col("matrix"), col("a"), col("b"), string_array_literal(names)
    slots = sequence(lit(0), lit(len(names) - 1))

    def get_dot_product(left: Column, right: Column) -> Column:
        return get(get(matrix, left), right)

    return (
        ranked_df.select(with_pushdown_barrier(array(*centred_ranks)).alias("all"))
        .select("all", posexplode("all").alias("slot", "own"))
        .groupBy("slot")
        .agg(product_sums)
        .agg(sort_array(collect_list(struct("slot", "sums")))["sums"].alias("matrix"))
        .withColumn("a", explode(slots))
        .withColumn("b", explode(slots))
        .filter(name[a] < name[b])
        .select(
            name[a].alias("column_a"),
            name[b].alias("column_b"),
            try_divide(
                get_dot_product(a, b),
                sqrt(get_dot_product(a, a) * get_dot_product(b, b)),
            ).alias("rho"),
        )
    )


def mutual_information(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Compute each feature's mutual information with ``label`` in nats, as ``mi``, ``mi_rank`` and a ``kept`` flag.

    Numeric features are binned by decile. The Miller-Madow correction removes the finite-sample bias, so
    that an uninformative feature scores zero.
    """
    deciles = exact_deciles(df, numeric_cols)
    edges = get(
        json_literal(
            [deciles.get(name, []) for name in numeric_cols], "array<array<double>>"
        ),
        col("slot"),
    )
    decile = sum(
        (col("number") > get(edges, index)).cast("int") for index in range(len(DECILES))
    )
    joint_counts = (
        _unpivot(df, numeric_cols, categorical_cols, "label")
        .groupBy("slot", decile.alias("decile"), "text", "label")
        .count()
    )

    # MI = H(feature) + H(label) - H(feature, label), where H is entropy.
    joint_keys = ["slot", "decile", "text", "label"]
    feature_keys = ["slot", "decile", "text"]
    label_keys = ["slot", "label"]
    counts_df = joint_counts.groupingSets(
        [joint_keys, feature_keys, label_keys], *joint_keys
    ).agg(
        F.sum("count").alias("count"),
        when(grouping_id() == 0, 1).otherwise(-1).alias("sign"),
    )
    count, sign = col("count"), col("sign")
    total = F.sum(when(sign == 1, count))
    observed_mi = F.sum(sign * count * log(count)) / total + log(total)
    correction = (-F.sum(sign) - 1) / (2 * total)
    return _rank_features(
        counts_df.groupBy("slot").agg((observed_mi + correction).alias("mi")),
        [*numeric_cols, *categorical_cols],
    )


def knn_mutual_information(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    k: int = 3,
) -> DataFrame:
    """Like ``mutual_information``, but estimated from k-nearest-neighbour distances (Ross, 2014).

    For each value, find the narrowest interval around it that contains ``k`` other rows with the same label.
    The fewer rows with other labels it contains, the more informative the value. Ties are counted rather than
    broken with jitter (Gao et al., 2017), so the result is deterministic. Categories have no distance metric
    and are hashed to numbers. Labels with a single row have no neighbours and are excluded.
    """
    numeric_value = coalesce("number", xxhash64("text").cast("double")).alias("value")
    label_counts = {label: size for label, size in class_sizes(df).items() if size > 1}
    label_rows = first_match(
        [(col("label") == label, size) for label, size in label_counts.items()], 0
    ).alias("label_rows")
    unpivoted_df = _unpivot(
        df.filter(col("label").isin(list(label_counts))),
        numeric_cols,
        categorical_cols,
        "label",
    )
    value_counts = materialize(
        unpivoted_df.groupBy("slot", "label", numeric_value)
        .count()
        .select("*", label_rows)
    )
    intervals = materialize(_same_label_intervals(value_counts, k))
    interval_counts = _with_interval_counts(intervals)

    count, total = col("count"), F.sum("count")
    term = (
        digamma(col("same_label") - 1)
        - digamma(col("inside") - 1)
        - digamma(col("label_rows"))
    )
    estimates = interval_counts.groupBy("slot").agg(
        (digamma(total) + F.sum(count * term) / total).alias("mi")
    )
    return _rank_features(estimates, [*numeric_cols, *categorical_cols])


def _same_label_intervals(value_counts: DataFrame, k: int) -> DataFrame:
    """Add each value's k-NN interval (``low``, ``high``) and its ``same_label`` row count, including the value itself."""
    numbered_df = with_row_number(
        value_counts, ["slot", "label"], [col("value")], "place"
    )
    centre_row = when(col("offset") == 0, struct("value", "count", "label_rows"))
    neighbourhoods = (
        numbered_df.withColumn("offset", explode(sequence(lit(-k), lit(k))))
        .groupBy("slot", "label", (col("place") + col("offset")).alias("centre"))
        .agg(
            F.max(centre_row).alias("own"),
            collect_list(struct("value", "count")).alias("around"),
        )
        .filter(col("own").isNotNull())
        .select("slot", "label", "own.*", "around")
    )
    value = col("value")

    def count_rows_where(predicate) -> Column:
        return aggregate(
            F.filter("around", predicate),
            lit(0).cast("long"),
            lambda acc, neighbour: acc + neighbour["count"],
        )

    effective_k = least(lit(k), col("label_rows") - 1)
    distances = transform("around", lambda neighbour: F.abs(neighbour["value"] - value))
    candidate_radii = F.filter(
        distances,
        lambda distance: count_rows_where(
            lambda neighbour: F.abs(neighbour["value"] - value) <= distance
        )
        > effective_k,
    )
    # The tolerance keeps equidistant values on the same side of the boundary despite floating-point error.
    radius = array_min(candidate_radii) * (1 + 1e-9)
    return (
        neighbourhoods.withColumn("radius", radius)
        .withColumns({"low": value - col("radius"), "high": value + col("radius")})
        .withColumn(
            "same_label",
            count_rows_where(
                lambda neighbour: neighbour["value"].between(col("low"), col("high"))
            ),
        )
        .drop("around", "radius")
    )


def _with_interval_counts(intervals: DataFrame) -> DataFrame:
    """Count the rows of any label ``inside`` each interval, in one sweep over the values and interval endpoints."""
    event_sides = {"low": -1, "value": 0, "high": 1}
    events = array(
        *[
            struct(col(name).alias("at"), lit(side).alias("side"))
            for name, side in event_sides.items()
        ]
    )
    group_keys = ["slot", "label", "value", "count", "label_rows", "same_label"]
    side = col("side")
    running_counts = with_running_aggregates(
        intervals.select(*group_keys, inline(events)),
        ["slot"],
        [col("at"), side],
        sums={"passed": when(side == 0, col("count"))},
    )
    return (
        running_counts.filter(side != 0)
        .groupBy(*group_keys)
        .agg(F.sum(side * col("passed")).alias("inside"))
    )


def _rank_features(estimates: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Rank features by descending mutual information. ``estimates`` has one row per feature."""
    mi = F.round(greatest("mi", lit(0.0)), MI_DECIMALS)
    entry = struct(
        (-mi).alias("order"),
        get(string_array_literal(feature_names), col("slot")).alias("feature"),
        mi.alias("mi"),
    )
    return (
        estimates.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .select("entry.feature", "entry.mi", (col("position") + 1).alias("mi_rank"))
        .withColumn("kept", col("mi") > 0)
    )
