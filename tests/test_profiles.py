import pytest

from geomart.plans import profiles
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("scale", ["small", "mid", "odd"])
def test_orders_calendar_rollup_matches_sql(spark, scale, small_dir, mid_dir, odd_dir):
    d = {"small": small_dir, "mid": mid_dir, "odd": odd_dir}[scale]
    df = profiles.orders_calendar_rollup(spark, d)
    assert_matches_sql(df, d, profiles.ORDERS_CALENDAR_ROLLUP_SQL)


def test_calendar_rollup_empty_input_gives_zero_total(spark):
    empty = spark.createDataFrame([], "order_id string, order_purchase_timestamp timestamp_ntz")
    rows = profiles.calendar_rollup(empty).collect()
    assert [tuple(r) for r in rows] == [(None, None, None, 7, 0)]


def test_calendar_rollup_levels_add_up(spark):
    import datetime as dt
    rows = [("a", dt.datetime(2024, 2, 29, 10)), ("b", dt.datetime(2023, 12, 31, 23, 59)),
            ("c", dt.datetime(2024, 1, 1, 0, 0)), (None, dt.datetime(2024, 1, 1, 5)),
            ("c", dt.datetime(2024, 1, 1, 0, 0)), ("d", None)]
    df = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz")
    out = {(r.year, r.month, r.day, r.grouping_level): r.order_count
           for r in profiles.calendar_rollup(df).collect()}
    assert out[(2024, 2, 29, 0)] == 1
    assert out[(2024, 1, 1, 0)] == 2          # NULL id not counted, repeat counted
    assert out[(2024, 1, None, 1)] == 2
    assert out[(2024, None, None, 3)] == 3
    assert out[(None, None, None, 0)] == 1    # NULL date is a group of its own
    assert out[(None, None, None, 7)] == 5
