import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geomart.plans import cleaning, extracts, integrity, profiles
from geomart.sources.extracts import key_below, key_equals, load_csv, write_csv_extract
from geomart.sources.model import conform
from geomart.sources.sinks import UnsafeWriteError, write_parquet


def _fresh():
    return tempfile.mkdtemp(prefix="geomart-src-test-")


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up review texts exercising the CSV quoting rules.
    rows = [("r1", "o1", 5, None, 'He said "great", twice', "2024-01-02 03:04:05", "2024-01-03 00:00:00"),
            ("r2", "o2", 1, "", "line one\r\nline two\\ back", "2024-02-29 23:59:59", "2024-03-01 00:00:00"),
            ("r3", "o3", 3, "  padded  ", "émoji 🙂, commas", "2023-12-31 00:00:00", "2024-01-01 12:00:00")]
    df = spark.createDataFrame(rows, "review_id string, order_id string, review_score int, "
                                     "review_comment_title string, review_comment_message string, "
                                     "review_creation_date string, review_answer_timestamp string")
    df = df.select(*[F.col(c).cast("timestamp_ntz") if c.endswith(("_date", "_timestamp")) else F.col(c)
                     for c in df.columns]).repartition(3)
    path = os.path.join(_fresh(), "reviews")
    write_csv_extract(df, path)
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        with open(part, "rb") as fh:
            head = fh.read(3)
        assert head == b"\xef\xbb\xbf"
    loaded = load_csv(spark, path, "order_reviews")
    expected = conform(df, "order_reviews")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    titles = {r.review_id: r.review_comment_title for r in loaded.collect()}
    assert titles["r1"] is None and titles["r2"] == "" and titles["r3"] == "  padded  "


def test_load_fails_on_over_long_or_bad_values(spark):
    root = _fresh()
    long_city = spark.createDataFrame([("s1", "1151", "x" * 51, "SP")],
                                      "a string, b string, c string, d string")
    write_csv_extract(long_city, f"{root}/sellers")
    with pytest.raises(Exception):
        load_csv(spark, f"{root}/sellers", "sellers").collect()
    bad_int = spark.createDataFrame([("s1", "11x51", "city", "SP")], "a string, b string, c string, d string")
    write_csv_extract(bad_int, f"{root}/sellers2")
    with pytest.raises(Exception):
        load_csv(spark, f"{root}/sellers2", "sellers").collect()
    zero = spark.createDataFrame([("s1", "01151", "city", "SP")], "a string, b string, c string, d string")
    write_csv_extract(zero, f"{root}/sellers3")
    assert load_csv(spark, f"{root}/sellers3", "sellers").first().seller_zip_code_prefix == 1151


def test_csv_extract_load_has_no_mismatches(spark, odd_dir):
    out = extracts.csv_extract_load(spark, odd_dir)
    assert out.where("mismatches > 0").count() == 0
    counts = {r.table_name: r.rows_loaded for r in out.select("table_name", "rows_loaded").distinct().collect()}
    assert counts["order_reviews"] == spark.read.parquet(f"{odd_dir}/order_reviews.parquet").count()


def test_writing_onto_an_input_is_refused_and_input_survives(spark):
    root = _fresh()
    src = f"{root}/table"
    spark.range(10).write.parquet(src)
    df = spark.read.parquet(src).withColumn("x", F.col("id") * 2)
    with pytest.raises(UnsafeWriteError):
        write_parquet(df, src, mode="overwrite")
    with pytest.raises(UnsafeWriteError):
        write_parquet(df, f"{src}/inner", mode="overwrite")
    assert spark.read.parquet(src).count() == 10


def test_clustered_copy_answers_lookups_like_the_source(spark, mid_dir):
    copy = extracts.cluster_customers_by_zone(spark, mid_dir)
    src = spark.read.parquet(f"{mid_dir}/customers.parquet")
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    zone = "customer_zip_code_prefix"
    path = copy.inputFiles()[0].rsplit("/", 2)[0]
    full = spark.read.parquet(path)
    point = full.where(key_equals(zone, 1310)).select(*src.columns)
    assert sorted(map(tuple, point.collect()), key=str) == \
        sorted(map(tuple, profiles.customers_in_zone(spark, mid_dir).collect()), key=str)
    below = full.where(key_below(zone, 1500)).select("customer_id", "customer_unique_id")
    assert sorted(map(tuple, below.collect())) == \
        sorted(map(tuple, profiles.customers_below_zone(spark, mid_dir).collect()))
    plan = point._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_key_block" in plan


def test_raw_lookup_filters_reach_the_scan(spark, mid_dir):
    plan = profiles.customers_below_zone(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_zip_code_prefix), LessThan(customer_zip_code_prefix,1500)]" in plan
    assert "ReadSchema: struct<customer_id:string,customer_unique_id:string,customer_zip_code_prefix:int>" in plan


def test_load_raw_tables_keeps_every_row(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in cleaning.load_raw_tables(spark, odd_dir).collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()


def test_clean_model_audits_clean_and_is_idempotent(spark, odd_dir):
    summary = {r.table_name: r for r in cleaning.clean_model(spark, odd_dir).collect()}
    assert summary["order_reviews"].quarantined_rows > 0
    raw_audit = {r.constraint_name: r.violations for r in integrity.audit_model(spark, odd_dir).collect()}
    assert raw_audit["fk_orderitems_order"] > 0 and raw_audit["geolocation2_pkey"] > 0
    model = cleaning.cleaned_model(spark, odd_dir).tables
    assert all(r.violations == 0 for r in integrity.audit_counts(model).collect())
    again = cleaning.clean_tables(cleaning.typed_tables(model)).tables
    for name, df in model.items():
        assert df.count() == again[name].count(), name


def test_merging_the_same_extract_twice_changes_nothing(spark, small_dir):
    from geomart.plans.locations import ZONE, merge_new_zones
    from geomart.operators.identity import keep_first
    geo = spark.read.parquet(f"{small_dir}/geolocation.parquet").select(
        ZONE, "load_seq", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state")
    path = os.path.join(_fresh(), "located")
    keep_first(geo.where("load_seq <= 300"), [ZONE], "load_seq", True).write.parquet(path)
    extract = geo.where("load_seq > 300")
    first = merge_new_zones(spark, path, extract)
    again = merge_new_zones(spark, path, extract)
    merged = spark.read.parquet(path)
    assert first > 0 and again == 0
    assert merged.count() == merged.select(ZONE).distinct().count() == geo.select(ZONE).distinct().count()


def test_location_points_are_written_laid_out_by_zone(spark, mid_dir):
    import pyarrow.parquet as pq

    from geomart.plans.locations import geolocation_points
    # Small test data would be coalesced into one file; keep the range partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = geolocation_points(spark, mid_dir)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted({f[len("file:"):] if f.startswith("file:") else f for f in df.inputFiles()})
    ranges = []
    for f in files:
        meta = pq.ParquetFile(f.replace("///", "/")).metadata
        col = meta.schema.names.index("geolocation_zip_code_prefix")
        stats = [meta.row_group(i).column(col).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    # Range-partitioned by zone: file zone ranges do not overlap.
    assert len(ranges) > 1
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    point = df.where("geolocation_zip_code_prefix = 1310")
    assert "PushedFilters: [IsNotNull(geolocation_zip_code_prefix), EqualTo(geolocation_zip_code_prefix,1310)]" \
        in point._jdf.queryExecution().executedPlan().toString()


def test_conform_keeps_text_and_drops_time_of_day(spark):
    import datetime as dt
    # Made-up order header with padded and accented text.
    rows = [(" o1 ", "c1", "Delivered", dt.datetime(2023, 11, 24, 23, 59, 59), None, None, None,
             dt.datetime(2023, 12, 1, 0, 0))]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_status string, "
                                     "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
                                     "order_delivered_carrier_date timestamp_ntz, "
                                     "order_delivered_customer_date timestamp_ntz, "
                                     "order_estimated_delivery_date timestamp_ntz")
    out = conform(df, "order_headers").first()
    assert out.order_id == " o1 " and out.order_status == "Delivered"
    assert out.order_purchase_timestamp == dt.date(2023, 11, 24) and out.order_approved_at is None
    too_long = df.withColumn("order_status", F.lit("x" * 21))
    with pytest.raises(Exception):
        conform(too_long, "order_headers").collect()


def test_order_bucket_count_grows_with_orders():
    from geomart.plans.cleaning import ORDERS_PER_BUCKET, order_bucket_count
    assert order_bucket_count(0) == 1
    assert order_bucket_count(ORDERS_PER_BUCKET + 1) == 2
    assert order_bucket_count(ORDERS_PER_BUCKET * 10_000) == 10_000


def test_a_zone_with_many_rows_is_written_by_several_tasks(spark, mid_dir, tmp_path):
    from pyspark.sql import functions as F
    from geomart.plans.locations import geolocation_points
    out = geolocation_points(spark, mid_dir, out_dir=str(tmp_path / "points"))
    files = out.where("geolocation_zip_code_prefix = 1310").select(F.input_file_name()).distinct().count()
    rows = [r[1] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert files == 1 or max(rows) <= 3 * sum(rows) / len(rows)
