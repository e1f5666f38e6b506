"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import pytest

from tessera.plans import action_jobs, contract_jobs, load_jobs, member_marts, order_jobs, quality_jobs, trade_marts
from tessera.plans.common import Sources
from tessera.plans.contract_analysis import build_contract_pu_analysis
from tessera.runtime import RunParams

LAZY_JOBS = [trade_marts.trade_wide, trade_marts.after_sale_wide, trade_marts.campaign_new_user_rate,
             member_marts.product_center, member_marts.user_center, member_marts.user_profile,
             member_marts.user_behavior_union, contract_jobs.contract_metrics_latest, order_jobs.header_line_join,
             order_jobs.sample_key_values, quality_jobs.dq_not_null, quality_jobs.profile_skew,
             quality_jobs.dq_join_fanout, action_jobs.approx_daily_active_members, contract_jobs.outer_join_compare,
             order_jobs.cast_key_join]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_live_filter_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(build_contract_pu_analysis(Sources(spark, sf001), RunParams()))
    assert "EqualNullSafe(del_flag,N)" in text
    assert "ReadSchema: struct<contract_no:string,contract_id:bigint,contrcat_key:bigint,pu_id:bigint" in text
    assert "metric_id" not in text


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_n_per_group_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(order_jobs.sample_key_values(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_bucketed_tables_join_without_exchange(spark, sf001):
    df = load_jobs.distributed_layout(spark, sf001)
    text = plan_text(df)
    join_part = text[text.index("SortMergeJoin"):]
    assert "Exchange" not in join_part
    assert "Bucketed: true" in join_part


def test_day_window_prunes_partitions(spark, sf001):
    text = plan_text(action_jobs.actions_in_window_by_partition(spark, sf001))
    assert "PartitionFilters: [isnotnull(action_date" in text


def test_year_comparison_scans_and_shuffles_once(spark, sf001):
    df = contract_jobs.outer_join_compare(spark, sf001)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1
    assert final.count("ReusedExchange") == 3


def test_partitioned_writes_give_each_partition_few_files(spark):
    from pathlib import Path

    from pyspark.sql import functions as F

    from tessera.loads import load_overwrite
    from tessera.runtime import workspace_path

    path = workspace_path(spark, "layout")
    df = spark.range(4000).repartition(8).select("id", (F.col("id") % 4).alias("p"))
    load_overwrite(df, path, partition_by=["p"])
    folders = sorted(Path(path).glob("p=*"))
    assert len(folders) == 4
    assert all(len(list(f.glob("*.parquet"))) <= 2 for f in folders)
    assert spark.read.parquet(path).count() == 4000


@pytest.mark.parametrize("job", [order_jobs.sequence_key, order_jobs.product_sales_rank, member_marts.order_center,
                                 quality_jobs.dq_not_null], ids=lambda j: j.__name__)
def test_only_aggregates_reach_a_single_task(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    lines = plan_text(df).split("Initial Plan")[0].splitlines()
    fed = [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert fed and all("HashAggregate" in line for line in fed)
