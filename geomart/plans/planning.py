"""Figures to plan with: expected demand, freight quotes and sales maps, on the cleaned model."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.plans.cleaning import CLEANED_MODEL_CTE, ZONE, cleaned_model

MONEY_SUM = "decimal(29,2)"
HORIZON = 28  # days forecast
RECENT, LONG = 56, 182  # days that give a state's level, and the trend and week of all states


def _per_day(orders: DataFrame, first: Column, last: Column) -> DataFrame:
    """Orders of all states for every day between two dates, days without any included."""
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("day"))
    counts = orders.groupBy(F.col("purchase_date").alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    return days.join(counts, "day", "left").fillna(0, ["orders"])


def forecast_orders(orders: DataFrame) -> DataFrame:
    """``(customer_state, purchase_date, expected_orders)`` for the last 28 days of
    ``orders`` (``customer_state``, ``purchase_date``), from the days before them.

    A state's level is its mean over the last eight weeks. All states share the trend,
    a straight line through half a year of daily totals, and the pattern of the week,
    as most states alone have too few orders to tell them.
    """
    last = orders.agg(F.max("purchase_date")).first()[0]
    if last is None:
        return orders.select("customer_state", "purchase_date", F.lit(0.0).alias("expected_orders")).limit(0)
    ago = lambda days: F.date_sub(F.lit(last), days)
    cut = ago(HORIZON)  # the last day known
    known = orders.where(F.col("purchase_date") <= cut)
    states = known.groupBy("customer_state").agg((F.count_if(F.col("purchase_date") > ago(HORIZON + RECENT)) / RECENT).alias("level"))
    totals = _per_day(known, ago(HORIZON + LONG - 1), cut).withColumn("x", F.datediff("day", cut))
    slope, middle, mean = totals.agg(F.regr_slope("orders", "x"), F.avg("x"), F.avg("orders")).first()
    # The line's height on a day, against its mean over the days that give the level.
    line = lambda x: F.greatest(F.lit(mean) + F.lit(slope) * (x - F.lit(middle)), F.lit(0.0))
    usual = max(mean + slope * ((1 - RECENT) / 2 - middle), 0.0)
    week = totals.groupBy(F.weekday("day").alias("weekday")).agg((F.avg("orders") / (mean or 1)).alias("share"))
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(ago(HORIZON - 1), F.lit(last))).alias("purchase_date"))
    days = days.withColumn("weekday", F.weekday("purchase_date")).join(F.broadcast(week), "weekday")
    trend = line(F.datediff("purchase_date", cut)) / usual if usual else F.lit(1.0)
    factor = days.select("purchase_date", (F.col("share") * trend).alias("factor"))
    by_state = states.withColumn("day", F.explode(F.sequence(ago(HORIZON - 1), F.lit(last))))
    return by_state.join(F.broadcast(factor), F.col("day") == F.col("purchase_date")).select(
        "customer_state", "purchase_date", (F.col("level") * F.col("factor")).alias("expected_orders"))


def order_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected orders per buyer state for each of the last four weeks' days, forecast
    from the orders before them, to plan stock and delivery capacity."""
    m = cleaned_model(spark, data_dir).tables
    orders = m["order_headers"].join(m["customers"], "customer_id")
    return forecast_orders(orders.select("customer_state", F.col("order_purchase_timestamp").alias("purchase_date")))


def freight_levels(items: DataFrame) -> DataFrame:
    """Mean freight per group of ``items`` (``seller_zip``, ``customer_zip``,
    ``weight_band_kg``, ``freight_value``), from the narrowest groups (level 0) to one
    over everything (level 3). Items are added up once; wider groups add up narrower ones."""
    narrow = items.groupBy("seller_zip", "customer_zip", "weight_band_kg").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("freight_value").cast("decimal(38,2)")).alias("freight"))
    # Each level uses some of the columns; grouping_id has a bit for each that it doesn't.
    keys = [F.col(c) for c in ("seller_zip", "customer_zip", "weight_band_kg")]
    levels = [keys, [keys[0], keys[2]], [keys[2]], []]
    level = F.create_map(*[F.lit(x) for pair in ((0, 0), (2, 1), (6, 2), (7, 3)) for x in pair])
    return (narrow.groupingSets(levels, *keys)
            .agg(F.grouping_id().cast("int").alias("unused"), F.sum("n").alias("items"), F.sum("freight").alias("freight"))
            .where("items > 0").select(level[F.col("unused")].alias("quote_level"), "seller_zip", "customer_zip", "weight_band_kg",
                                       "items", (F.col("freight").cast("double") / F.col("items")).alias("expected_freight")))


def quote_freight(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """``sales`` (``seller_zip``, ``customer_zip``, ``weight_band_kg``) with the
    ``quote_level`` and ``expected_freight`` of the narrowest group that matches."""
    found, everything = sales, quotes.where("quote_level = 3").first()
    for k, keys in enumerate((["seller_zip", "customer_zip", "weight_band_kg"], ["seller_zip", "weight_band_kg"], ["weight_band_kg"])):
        level = quotes.where(F.col("quote_level") == k).select(*keys, F.struct("quote_level", "expected_freight").alias(f"_quote{k}"))
        found = found.join(level, keys, "left")
    widest = F.struct(F.lit(3).alias("quote_level"), F.lit(everything["expected_freight"] if everything else None).cast("double").alias("expected_freight"))
    best = F.coalesce(*[f"_quote{k}" for k in range(3)], widest)
    return found.select(*sales.columns, best["quote_level"].alias("quote_level"), best["expected_freight"].alias("expected_freight"))


def zone_freight_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight to expect for a seller zone, buyer zone and weight in whole kilograms,
    backed up by wider groups for zones that never traded."""
    m = cleaned_model(spark, data_dir).tables
    items = (m["order_items"].join(m["order_headers"].select("order_id", "customer_id"), "order_id")
             .join(m["products"].where("product_weight_g IS NOT NULL").select("product_id", F.floor(F.col("product_weight_g") / 1000).cast("int").alias("weight_band_kg")), "product_id")
             .join(m["customers"].select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip")), "customer_id")
             .join(m["sellers"].select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip")), "seller_id"))
    return freight_levels(items.where("freight_value IS NOT NULL AND seller_zip IS NOT NULL AND customer_zip IS NOT NULL"))


ZONE_FREIGHT_QUOTES_SQL = CLEANED_MODEL_CTE + """
, x AS (
  SELECT seller_zip_code_prefix AS s, customer_zip_code_prefix AS c, CAST(product_weight_g // 1000 AS INTEGER) AS w, freight_value AS f
  FROM ci JOIN co USING (order_id) JOIN cc USING (customer_id) JOIN cs USING (seller_id) JOIN cp USING (product_id)
  WHERE freight_value IS NOT NULL AND product_weight_g IS NOT NULL
    AND seller_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix IS NOT NULL)
SELECT 0 AS quote_level, s AS seller_zip, c AS customer_zip, w AS weight_band_kg, count(*) AS items, avg(f) AS expected_freight FROM x GROUP BY s, c, w
UNION ALL SELECT 1, s, NULL, w, count(*), avg(f) FROM x GROUP BY s, w
UNION ALL SELECT 2, NULL, NULL, w, count(*), avg(f) FROM x GROUP BY w
UNION ALL SELECT 3, NULL, NULL, NULL, count(*), avg(f) FROM x HAVING count(*) > 0
"""


def map_tiles(points: DataFrame, max_zoom: int = 12) -> DataFrame:
    """Orders and revenue per Web Mercator tile at every zoom level, from ``points``
    (``lat``, ``lng``, ``revenue``), one per order.

    Orders are counted per tile of the finest level. A tile of any other level is made
    of finer ones, whose numbers begin with its own in binary, so it adds those up.
    """
    lat = F.radians("lat")
    x = F.floor(2 ** max_zoom * (F.col("lng") + 180) / 360)
    y = F.floor(2 ** max_zoom * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    on_map = points.where("abs(lat) <= 85 AND lng >= -180 AND lng < 180")
    finest = on_map.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("money"))
    tiles = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    coarser = lambda c: F.expr(f"shiftright({c}, {max_zoom} - zoom)")
    return (tiles.groupBy("zoom", coarser("x").alias("tile_x"), coarser("y").alias("tile_y"))
            .agg(F.sum("n").alias("orders"), F.sum("money").cast(MONEY_SUM).alias("revenue")))


def sales_map_tiles(spark: SparkSession, data_dir: str, max_zoom: int = 12) -> DataFrame:
    """Orders and revenue per map tile at every zoom level, to draw where the buyers are."""
    m = cleaned_model(spark, data_dir).tables
    sold = m["order_items"].where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("price").alias("sold"))
    zones = m["geolocation"].select(F.col(ZONE).alias("customer_zip_code_prefix"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    placed = (m["order_headers"].select("order_id", "customer_id").join(sold, "order_id", "left")
              .join(m["customers"].select("customer_id", "customer_zip_code_prefix"), "customer_id").join(zones, "customer_zip_code_prefix"))
    return map_tiles(placed.select("lat", "lng", F.coalesce("sold", F.lit(0)).cast(MONEY_SUM).alias("revenue")), max_zoom)


SALES_MAP_TILES_SQL = CLEANED_MODEL_CTE + """
, points AS (
  SELECT geolocation_lng AS lng, radians(geolocation_lat) AS p, coalesce(sold, 0) AS sold
  FROM co JOIN cc USING (customer_id) JOIN geo2 ON customer_zip_code_prefix = geolocation_zip_code_prefix
  LEFT JOIN (SELECT order_id, sum(price) AS sold FROM ci GROUP BY order_id) USING (order_id)
  WHERE abs(geolocation_lat) <= 85 AND geolocation_lng >= -180 AND geolocation_lng < 180)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(pow(2, zoom) * (lng + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(pow(2, zoom) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS orders, CAST(sum(sold) AS DECIMAL(29, 2)) AS revenue
FROM points, range(13) z(zoom) GROUP BY ALL
"""


MATURE = 60  # days after which nearly every order has arrived
PROMISE_DAYS = 90


def promise_days(orders: DataFrame, share: float = 0.9, least: int = 200) -> DataFrame:
    """``(order_id, promised_days)`` for the orders of the last 90 days, learned from
    those before: within how many days ``share`` of them arrived.

    ``orders`` has ``order_id``, ``customer_state``, ``purchased``, ``estimated`` and
    ``delivered``. A buyer's state counts by itself if it has ``least`` deliveries. Only
    orders old enough to have arrived by the first of those days are used, as slow ones
    are still missing among younger ones. Without any, the estimate stands.
    """
    last = orders.agg(F.max("purchased")).first()[0]
    cut = F.date_sub(F.lit(last).cast("date"), PROMISE_DAYS - 1)  # the first day to promise for
    known = orders.where((F.col("purchased") < F.date_sub(cut, MATURE)) & (F.col("delivered") < cut))
    days = F.percentile_approx(F.datediff("delivered", "purchased"), share, 10_000)
    levels = known.rollup("customer_state").agg(days.alias("days"), F.count(F.lit(1)).alias("n"), F.grouping("customer_state").alias("whole"))
    everywhere = levels.where("whole = 1").first()
    states = levels.where((F.col("whole") == 0) & (F.col("n") >= least)).select("customer_state", "days")
    found = F.coalesce("days", F.lit(everywhere["days"] if everywhere else None).cast("int"), F.datediff("estimated", "purchased"))
    return orders.where(F.col("purchased") >= cut).join(states, "customer_state", "left").select(
        "order_id", F.greatest(found, F.lit(0)).cast("int").alias("promised_days"))


def delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to promise a buyer at purchase so that nine in ten orders arrive in time, for
    the orders of the last 90 days."""
    m = cleaned_model(spark, data_dir).tables
    orders = m["order_headers"].join(m["customers"].select("customer_id", "customer_state"), "customer_id", "left")
    return promise_days(orders.select("order_id", "customer_state", *[F.to_date(c).alias(name) for name, c in (
        ("purchased", "order_purchase_timestamp"), ("estimated", "order_estimated_delivery_date"), ("delivered", "order_delivered_customer_date"))]))
