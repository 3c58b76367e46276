"""End-to-end tests for the corpus jobs and pipeline."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from axlewatch.llm import jobs, jobs_sql, stages
from axlewatch.session import run_concurrently, materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    run_sql,
    table,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, pairwise_auc, read_arrow, collect_as_dicts

JOBS = [
    jobs.score_likelihood,
    jobs.export_token_ids,
    jobs.score_toxicity,
    jobs.report_contamination,
    jobs.count_document_tokens,
    jobs.mix_sources,
    jobs.filter_urls,
    jobs.search_embeddings,
    jobs.group_near_duplicates,
    jobs.identify_languages,
]


def join_with_input_table(result_df, data_dir, table_name):
    return result_df.toPandas().merge(
        read_arrow(data_dir, table_name).to_pandas(), on="doc_id"
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.filter_urls, jobs_sql.URL_VERDICTS),
        (jobs.search_embeddings, jobs_sql.GREATEST_INNER_PRODUCTS),
        (jobs.group_near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["urls", "search", "near duplicates"],
)
def test_results_match_reference_sql(spark, tables, job, sql):
    assert_same_rows(collect_as_dicts(job(spark, tables)), run_sql(sql, tables))


def test_context_mixing_is_comparable_to_unigram_baseline_on_held_out_texts(
    spark, tables
):
    rows = collect_as_dicts(jobs.score_likelihood(spark, tables))
    expected = run_sql(jobs_sql.UNIGRAM_BASELINE, tables)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    # The baseline applies a fixed penalty to out-of-vocabulary words, while the model scores them byte by byte.
    score, base_score = (
        sum(row[name] for row in rows if row["held_out"])
        for name in ("score", "base_score")
    )
    assert 1.1 * base_score < score < 0


def test_identifies_language_of_held_out_documents(spark, tables):
    rows = join_with_input_table(
        jobs.identify_languages(spark, tables), tables, "documents"
    ).query("held_out")
    assert (rows.lang == rows.lang_pred).mean() > 0.98


def test_detects_held_out_toxic_documents(spark, tables):
    rows = join_with_input_table(
        jobs.score_toxicity(spark, tables), tables, "labels"
    ).query("held_out")
    assert (rows.toxic == rows.predicted).mean() > 0.95 and pairwise_auc(
        rows.toxic, rows.score
    ) > 0.9


def test_reports_every_verbatim_benchmark_item(spark, tables):
    items = read_arrow(tables, "benchmark").to_pylist()
    rows = join_with_input_table(
        jobs.report_contamination(spark, tables), tables, "documents"
    )
    verbatim_ids = [
        {item["item_id"] for item in items if item["text"] in text}
        for text in rows.text
    ]
    assert all(
        expected_ids <= set(reported_ids)
        for expected_ids, reported_ids in zip(verbatim_ids, rows.item_ids)
    )
    assert 0 < rows.contaminated.sum() <= 1.1 * sum(map(bool, verbatim_ids))


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    results = run_concurrently(
        spark, [partial(job, spark, data_dir) for job in (corpus_pipeline.run, *JOBS)]
    )
    assert [result.collect() for result in results] == [[]] * (1 + len(JOBS))


def test_each_stage_transforms_its_input_and_preserves_columns(spark, tmp_path):
    benchmark_item = prose(500, 30)
    clean_texts = [prose(seed, 60 + seed) for seed in range(30)]
    rows = [
        (i, text, "xx", ["a", "b", "b", None][i % 4])
        for i, text in enumerate(clean_texts)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (120, "неизвестный язык " * 9)
    ]
    rows += [
        (200, clean_texts[0], "xx"),
        (201, apply_random_edits(clean_texts[29], 0, 1), "xx"),
        rows[1],
        (None, prose(77, 50), "xx"),
    ]
    rows += [(300, f"{prose(78, 20)} {benchmark_item}", "xx")]
    data_dir = write_corpus(tmp_path, benchmark=[(0, benchmark_item)])
    docs_df = table(spark, "documents", rows)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows_by_stage[name] = docs_df.collect()
        assert docs_df.dtypes == input_dtypes or stage is stages.store_token_ids

    ids = {
        name: sorted(row.doc_id for row in stage_rows if row.doc_id is not None)
        for name, stage_rows in rows_by_stage.items()
    }
    assert ids["language_id"] == [0, 1, *range(1, 30), 103, 104, 105, 200, 201, 300]
    assert ids["near_dedup"] == [*range(30), 103, 104, 105, 300]
    assert ids["decontamination"] == [*range(30), 103, 104, 105]
    assert (
        set(ids["source_mixing"]) < set(ids["decontamination"])
        and ids["token_output"] == ids["source_mixing"]
    )
    word_counts = Counter(
        row.source for row in rows_by_stage["source_mixing"] for _ in words_of(row.text)
    )
    assert [
        word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.03)


@pytest.mark.parametrize("job", [jobs.group_near_duplicates, jobs.score_toxicity])
def test_results_are_unchanged_with_broadcast_disabled(
    spark, small_tables, monkeypatch, job
):
    expected = collect_as_dicts(job(spark, small_tables))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("axlewatch.llm.frames.BROADCAST_BYTES", 0)
    monkeypatch.setattr("axlewatch.session.SMALL_BYTES", 0)
    assert_same_rows(collect_as_dicts(job(session, small_tables)), expected)


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = stages.keep_known_languages(
        spark, table(spark, "documents", [(0, prose(0, 50)), (1, "1 2 3")]), ""
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]
