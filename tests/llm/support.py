"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "size",
    "key",
    "row",
    "col",
    "copies",
    "count",
    "group",
    "id",
    "node",
    "root",
    "toxic",
    "vector",
    "host",
    "rule",
    "origin",
    "n_words",
    "held_out",
    "item_id",
    "_position",
    "with.dot",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "ÉCOLE İß 你好 🙂",
    "a b c\x1fd\x00e",
    "1 2 3 ... !!",
    "w" * 5_000,
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text, lower=True):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def prose(
    seed,
    count,
    syllables=(
        "ka",
        "to",
        "mi",
        "ren",
        "su",
        "lo",
        "van",
        "pe",
        "di",
        "or",
        "bu",
        "zel",
    ),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, name, rows):
    """Build a DataFrame for the named table, with extra columns that collide with operator column names."""
    df = make_df(spark, rows, SCHEMAS[name])
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{column}`"
            for column in CONFLICTING_COLUMN_NAMES
            if column not in df.columns
        ],
    )


def documents(spark, texts):
    return table(spark, "documents", list(enumerate(texts)))


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def write_corpus(data_dir, **tables):
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for name in SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
