"""Every job with DuckDB SQL gives the same rows as DuckDB over the same tables."""

import pytest

from geomart.plans import analytics


def test_join_order_gives_the_same_bag(spark, mid_dir):
    from tests.helpers import assert_same_rows
    a = [tuple(r) for r in analytics.light_product_sellers(spark, mid_dir).collect()]
    b = [tuple(r) for r in analytics.light_product_sellers_reordered(spark, mid_dir).collect()]
    assert_same_rows(a, b)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_seller_delivery_performance_matches_sql(spark, which, small_dir, odd_dir):
    from tests.helpers import assert_matches_sql
    d = {"small": small_dir, "odd": odd_dir}[which]
    assert_matches_sql(analytics.seller_delivery_performance(spark, d), d,
                       analytics.SELLER_DELIVERY_PERFORMANCE_SQL)
