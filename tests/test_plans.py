"""Physical-plan properties the queries are designed for."""

from __future__ import annotations

import pytest

from conftest import tables_dir
from wordmill.plans import documents, feed, listings, results

TABLE_QUERIES = {
    "word_count_from_column": documents.word_count_from_column,
    "document_counts_summed_by_source": documents.document_counts_summed_by_source,
    "feed_tokens": feed.feed_tokens,
    "word_count_per_source": feed.word_count_per_source,
    "event_time_window_word_count": feed.event_time_window_word_count,
    "approx_top_words": feed.approx_top_words,
    "file_detail_report": listings.file_detail_report,
    "directory_size_rollup": listings.directory_size_rollup,
    "storage_usage_by_owner": listings.storage_usage_by_owner,
    "inventory_changes": listings.inventory_changes,
    "run_directory_catalog": results.run_directory_catalog,
    "merge_run_outputs": results.merge_run_outputs,
    "latest_run_counts": results.latest_run_counts,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_flagship_reads_one_column_and_aggregates_before_shuffle(spark):
    df = documents.word_count_from_column(spark, tables_dir("sf0.001"))
    text = formatted(df)
    assert "ReadSchema: struct<text:string>" in text
    assert "partial_sum" in text
    plan = plan_text(df)
    assert "rangepartitioning" in plan and "hashpartitioning(word" in plan


def test_bounded_join_broadcasts_only_within_the_bound(spark):
    from wordmill.operators.joins import join_bounded

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    within = join_bounded(big, small, on="k", how="left_semi", max_rows=1000)
    beyond = join_bounded(big, small, on="k", how="left_semi", max_rows=10)
    assert sorted(r.k for r in within.collect()) == sorted(r.k for r in beyond.collect()) == list(range(0, 1000, 7))
    assert "BroadcastHashJoin" in plan_text(within)
    assert "broadcast" not in beyond._jdf.queryExecution().analyzed().toString().lower()


COUNTING = [
    "word_count_from_column", "document_counts_summed_by_source", "word_count_per_source",
    "event_time_window_word_count",
    "directory_size_rollup", "storage_usage_by_owner", "run_directory_catalog", "merge_run_outputs",
]


@pytest.mark.parametrize("name", COUNTING)
def test_counts_combine_inside_tasks_before_shuffling(spark, name):
    text = formatted(TABLE_QUERIES[name](spark, tables_dir("sf0.001")))
    assert "partial_" in text


# Small enough limits that a test's own rows count as skewed, and no side is broadcast.
SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.files.maxPartitionBytes": "8k",
    "spark.sql.files.openCostInBytes": "1",
}
