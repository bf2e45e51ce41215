"""Tests for the built-in corpus queries and the pipeline, run on the sample tables."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from lotkeeper.llm import queries
from lotkeeper.sources.scratch import materialize
from tests.llm.support import (
    to_multiset,
    documents,
    library_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.plans import get_formatted_plan


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
        (queries.repeated_lines, queries.REPEATED_LINES_SQL),
    ],
    ids=["benchmark_contamination", "repeated_lines"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df, "*") == Counter(expected.fetchall())


def test_predicts_held_out_quality_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    labels_df = queries.read_corpus_table(spark, folder, "labels")
    held_out_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr = avg((col("predicted") == col("quality")).cast("int"))
    accuracy = dict(held_out_df.groupBy("quality").agg(accuracy_expr).collect())
    assert accuracy[0] >= 0.95 and accuracy[1] >= 0.95


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.token_counts]
)
def test_scan_query_evaluates_udf_once_without_shuffle(spark, folder, query):
    plan = get_formatted_plan(query(spark, folder))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_each_stage_consumes_previous_stage_output(spark, folder):
    sample_df = queries.read_corpus_table(spark, folder, "documents")
    input_df = sample_df.unionByName(
        documents(spark, make_edge_case_rows()), allowMissingColumns=True
    )
    stage_dfs = [materialize(with_conflicting_columns(input_df))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, line_deduped, doc_deduped, decontaminated, chunks = (
        df.collect() for df in stage_dfs
    )
    assert Counter(filtered) < Counter(raw)
    assert len(line_deduped) == len(filtered)
    rewritten = set(line_deduped) - set(filtered)
    assert rewritten and all(row.n_chars == len(row.text) for row in rewritten)
    assert Counter(decontaminated) < Counter(doc_deduped) < Counter(line_deduped)
    assert len({row.text for row in doc_deduped}) == len(doc_deduped)
    assert sum(row.length for row in chunks) == sum(
        len(library_ids(row.text)) + 1 for row in decontaminated
    )


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = queries.read_corpus_table(spark, folder, table).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_writes_pipeline_output(spark, folder, tmp_path, capsys):
    corpus_pipeline.main([folder, str(tmp_path)])
    names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert list(names) == [name for name, _ in corpus_pipeline.STAGES]
    chunks = to_multiset(spark.read.parquet(paths[-1]), "*")
    assert chunks == to_multiset(corpus_pipeline.run(spark, folder), "*")
    assert chunks.total() == int(counts[-1]) > 0
