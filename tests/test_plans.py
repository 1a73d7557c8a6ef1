"""Plan checks: no row-at-a-time Python, no pairing of everything with everything,
filters and column pruning at the scans."""

import pytest
from pyspark.sql import functions as F
from geomart.plans import analytics, extracts, locations, profiles
from geomart.sources.tables import read_table, read_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scans(spark, small_dir):
    plan = _plan(analytics.light_product_sellers(spark, small_dir))
    assert "(seller_zip_code_prefix" in plan and "< 1550)" in plan
    assert "(product_weight_g" in plan and "< 100)" in plan
    plan = _plan(profiles.customers_in_zone(spark, small_dir))
    assert "EqualTo(customer_zip_code_prefix,1310)" in plan


def test_keep_first_is_an_aggregate_not_a_window(spark, small_dir):
    from geomart.operators.identity import keep_first
    geo = read_table(spark, small_dir, "geolocation")
    plan = _plan(keep_first(geo, ["geolocation_zip_code_prefix"], "load_seq", bounded_groups=True))
    assert "Window" not in plan and "HashAggregate" in plan and "BroadcastHashJoin" in plan
    plan = _plan(keep_first(geo, ["geolocation_zip_code_prefix"], "load_seq"))
    assert "Window" not in plan


def test_command_line_lists_every_job(capsys):
    from geomart import cli
    cli.main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(cli.JOBS) and len(listed) >= 70


def test_rollup_reads_its_input_once(spark, small_dir):
    df = profiles.orders_calendar_rollup(spark, small_dir)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_pairs_come_from_many_tasks(spark, mid_dir):
    pairs = locations.zip_pair_distances(spark, mid_dir)
    tasks = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) >= 4 and max(r["count"] for r in tasks) <= 0.6 * sum(r["count"] for r in tasks)


def test_few_rows_are_found_without_numbering_all(spark, small_dir):
    for df in (locations.located_zone_table(read_table(spark, small_dir, "geolocation")), profiles.keep_first_orders(spark, small_dir)):
        assert "Window" not in _plan(df)


def test_zone_lookups_on_a_clustered_copy_read_few_files(spark, mid_dir, tmp_path):
    copy = str(tmp_path / "copy")
    everything = extracts.cluster_customers_by_zone(spark, mid_dir, copy)
    found = profiles.customers_in_zone(spark, mid_dir, clustered_dir=copy)
    assert found.columns == everything.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, profiles.customers_in_zone(spark, mid_dir).collect()))
    below = profiles.customers_below_zone(spark, mid_dir, clustered_dir=copy)
    assert sorted(map(tuple, below.collect())) == sorted(map(tuple, profiles.customers_below_zone(spark, mid_dir).collect()))
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_key_block" in scan
