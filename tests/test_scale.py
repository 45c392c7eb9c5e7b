"""Tests for query plan properties and Spark settings that only matter on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.operators.alerts import fan_out_alerts
from quotemill.operators.cleaning import check_constraints, filter_instruments
from quotemill.plans.catalogue import all_queries
from quotemill.session import materialize, configure_session, get_shared_dir


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["project_raw", "read_snapshots", "feed_health"])
def test_payloads_are_parsed_once(spark, small_data, plan_of, name):
    assert plan_of(all_queries()[name](spark, small_data)).count("from_json(") == 1


@pytest.mark.usefixtures("short_slices")
@pytest.mark.parametrize(
    "name",
    ["price_history", "premium_over_reference", "price_changes", "render_alerts"],
)
def test_long_series_are_sliced_without_nested_loop_joins_or_python_udfs(
    spark, small_data, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small_data))
    assert re.search(r"hashpartitioning\([^)]*_slice", plan)
    assert not re.search("NestedLoop|Cartesian|SinglePartition|EvalPython", plan)


def test_skewed_join_partitions_are_split_when_broadcast_is_disabled(spark, plan_of):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    raw_df = session.range(60_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) AS instrument",
        "md5(string(id)) AS buy",
        "'1' AS sell",
        "string(if(id % 3 = 0, 0, id % 7)) AS stamp",
    )
    instruments_df = session.range(1000).selectExpr(
        "string(id) AS instrument", "true AS tracked"
    )
    aggregated_df = (
        filter_instruments(raw_df, instruments_df)
        .groupBy("instrument", "stamp")
        .agg(F.max("buy"))
    )
    for df in (check_constraints(raw_df), aggregated_df):
        df.collect()
        assert "skew=true" in plan_of(df)


@pytest.mark.parametrize("n_quotes, n_channels", [(2000, 2000), (2, 20_000)])
def test_hot_instrument_fan_out_is_distributed_across_tasks(
    spark, n_quotes, n_channels
):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    quotes_df = session.range(n_quotes).selectExpr(
        "id AS seq",
        "'A' AS instrument",
        "timestamp_seconds(id) AS ts",
        "1D AS buy",
        "id AS sell",
    )
    subscribers_df = session.range(n_channels).selectExpr(
        "id AS subscriber_id",
        "'A' AS instrument",
        "'group' AS channel_kind",
        "string(id) AS channel",
        "true AS configured",
    )
    alerts_df = fan_out_alerts(materialize(quotes_df), materialize(subscribers_df))
    partition_sizes = [
        n for _, n in alerts_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == (n_quotes - 1) * n_channels
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_a_cluster(master):
    unconfigured_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master=master)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(unconfigured_session)
