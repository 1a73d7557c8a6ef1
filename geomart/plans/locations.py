"""Jobs over the raw location rows: numbering, first row per zone, zone profiles,
points, centroids and pairwise distances.

The raw table holds many observed points per zone (one zone may hold a large
share of all rows), exact repeats, zones under two states and several
spellings of a town. Every per-zone job here aggregates with partial
(map-side) aggregation or splits zones by load-order ranges, so a hot zone is
never processed by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.geo import WGS84_SRID, haversine_km, make_point, set_srid
from geomart.functions.text import name_key_col, strip_accents
from geomart.operators.identity import keep_first, nth_smallest, with_position, with_position_among
from geomart.session import new_work_dir
from geomart.sources.sinks import write_parquet
from geomart.sources.tables import read_table

ZONE = "geolocation_zip_code_prefix"
LOCATION_COLUMNS = ["load_seq", ZONE, "geolocation_lat", "geolocation_lng",
                    "geolocation_city", "geolocation_state"]


def _geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geolocation")


# ---------------------------------------------------------------- numbering

def geolocation_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number every location row 1..n in load order (dense, layout-independent)."""
    geo = _geo(spark, data_dir).select("load_seq")
    return with_position(geo, "load_seq", "id").select("load_seq", "id")


GEOLOCATION_SERIAL_IDS_SQL = """
SELECT load_seq, CAST(row_number() OVER (ORDER BY load_seq) AS BIGINT) AS id FROM geolocation
"""


def row_number_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rows of each zone by load order; rank 1 is the row kept per zone."""
    geo = _geo(spark, data_dir).select("load_seq", ZONE)
    return (with_position(geo, "load_seq", "row_num", keys=[ZONE])
            .select("load_seq", ZONE, F.col("row_num").cast("int").alias("row_num")))


ROW_NUMBER_PER_ZIP_SQL = """
SELECT load_seq, geolocation_zip_code_prefix,
       CAST(row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY load_seq) AS INTEGER) AS row_num
FROM geolocation
"""


def located_zone_table(geo: DataFrame) -> DataFrame:
    """First-loaded row of every zone with its dense load-order id."""
    first = keep_first(geo.select(*LOCATION_COLUMNS), [ZONE], "load_seq", bounded_groups=True)
    return with_position_among(first, geo, "load_seq", "id").select(ZONE, "load_seq", "id", "geolocation_lat", "geolocation_lng",
                        "geolocation_city", "geolocation_state")


def geolocation_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the located-zone table (first-loaded row per zone, with its id) and read it back.

    The raw table is only read; the result goes to a new location.
    """
    path = out_dir or new_work_dir(spark, "located_zones")
    write_parquet(located_zone_table(_geo(spark, data_dir)), path)
    return spark.read.parquet(path)


GEOLOCATION_DEDUP_SQL = """
SELECT geolocation_zip_code_prefix, load_seq, id, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM (SELECT *, CAST(row_number() OVER (ORDER BY load_seq) AS BIGINT) AS id,
             row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY load_seq) AS rn
      FROM geolocation)
WHERE rn = 1
"""


def dedup_reconciliation(spark: SparkSession, data_dir: str, zone: int | None = None) -> DataFrame:
    """Per zone (or one zone), raw row count against the rows kept by deduplication."""
    geo = _geo(spark, data_dir)
    if zone is not None:
        geo = geo.where(F.col(ZONE) == F.lit(zone))
    raw = geo.groupBy(ZONE).agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = (keep_first(geo.select(*LOCATION_COLUMNS), [ZONE], "load_seq", bounded_groups=True)
            .groupBy(ZONE).agg(F.count(F.lit(1)).alias("kept_rows")))
    return (raw.join(kept, ZONE, "left")
            .select(ZONE, "raw_rows", F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"))
            .where(F.col(ZONE).isNotNull()))


DEDUP_RECONCILIATION_SQL = """
SELECT geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS raw_rows, CAST(1 AS BIGINT) AS kept_rows
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
"""


def _half_cut(geo: DataFrame) -> int:
    """Smallest load_seq at or below which at least half of the rows lie."""
    n = geo.count()
    if n == 0:
        return 0
    return nth_smallest(geo, "load_seq", math.ceil(n / 2))


def merge_new_zones(spark: SparkSession, table_path: str, extract: DataFrame) -> int:
    """Insert into the located-zone table at ``table_path`` the first row of every
    zone of ``extract`` that the table lacks; zones already present keep their row.

    Appends only the new zones, so merging the same extract again adds nothing.
    Returns the number of inserted rows.
    """
    current = spark.read.parquet(table_path)
    inserts = (keep_first(extract.select(*current.columns), [ZONE], "load_seq", bounded_groups=True)
               .join(current.select(ZONE), ZONE, "left_anti")
               .select(*current.columns)).checkpoint()
    added = inserts.count()
    if added:
        inserts.write.mode("append").parquet(table_path)
    return added


def merge_new_geolocation(spark: SparkSession, data_dir: str, cut: int | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Build the located-zone table from rows up to ``cut``, then merge the later rows
    as a new extract, inserting only zones the table lacks. Returns the merged table."""
    geo = _geo(spark, data_dir).select(ZONE, "load_seq", "geolocation_lat", "geolocation_lng",
                                       "geolocation_city", "geolocation_state")
    cut = _half_cut(geo) if cut is None else cut
    path = out_dir or new_work_dir(spark, "located_zones_merge")
    write_parquet(keep_first(geo.where(F.col("load_seq") <= cut), [ZONE], "load_seq", bounded_groups=True), path)
    merge_new_zones(spark, path, geo.where(F.col("load_seq") > cut))
    return spark.read.parquet(path)


MERGE_NEW_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix, load_seq, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM (SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY load_seq) AS rn
      FROM geolocation)
WHERE rn = 1
"""


# ---------------------------------------------------------------- profiles

def rows_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per zone; a NULL zone reports 0 because only non-NULL zones are counted."""
    return _geo(spark, data_dir).groupBy(ZONE).agg(F.count(ZONE).alias("rows"))


ROWS_PER_ZIP_SQL = """
SELECT geolocation_zip_code_prefix, count(geolocation_zip_code_prefix) AS rows
FROM geolocation GROUP BY geolocation_zip_code_prefix
"""


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (zone, city, state) triples of the raw locations."""
    return _geo(spark, data_dir).select(ZONE, "geolocation_city", "geolocation_state").distinct()


DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM geolocation
"""


def max_located_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest zone of the located-zone table (which has the raw table's zones)."""
    return _geo(spark, data_dir).agg(F.max(ZONE).alias("max_zip"))


MAX_LOCATED_ZIP_SQL = "SELECT max(geolocation_zip_code_prefix) AS max_zip FROM geolocation"


def locations_in_zone(spark: SparkSession, data_dir: str, zone: int | None = None) -> DataFrame:
    """Point lookup: every raw location row of one zone (default: the largest zone)."""
    geo = _geo(spark, data_dir)
    if zone is None:
        zone = geo.agg(F.max(ZONE)).first()[0]
    return geo.where(F.col(ZONE) == F.lit(zone)).select(*LOCATION_COLUMNS)


LOCATIONS_IN_ZONE_SQL = """
SELECT load_seq, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM geolocation WHERE geolocation_zip_code_prefix = (SELECT max(geolocation_zip_code_prefix) FROM geolocation)
"""


def most_frequent_city(geo: DataFrame) -> str | None:
    row = (geo.where(F.col("geolocation_city").isNotNull())
           .groupBy("geolocation_city").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("geolocation_city")).limit(1).first())
    return row[0] if row else None


def exclude_city_spellings(spark: SparkSession, data_dir: str, s1: str | None = None,
                           s2: str | None = None) -> DataFrame:
    """Raw location rows whose city is neither of two exact spellings (NULL cities drop).

    Defaults: the most frequent city and that name without accents. The
    comparison is exact text equality, so other capitalisations stay.
    """
    geo = _geo(spark, data_dir)
    if s1 is None:
        s1 = most_frequent_city(geo)
    if s2 is None and s1 is not None:
        s2 = strip_accents(s1)
    city = F.col("geolocation_city")
    return geo.where(city.isNotNull() & (city != F.lit(s1)) & (city != F.lit(s2))).select(*LOCATION_COLUMNS)


EXCLUDE_CITY_SPELLINGS_SQL = """
WITH top AS (
  SELECT geolocation_city AS s1 FROM geolocation WHERE geolocation_city IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT load_seq, geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM geolocation, top
WHERE geolocation_city <> s1 AND geolocation_city <> strip_accents(s1)
"""


def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose rows name two or more distinct states, with those states."""
    geo = _geo(spark, data_dir)
    return (geo.groupBy(ZONE)
            .agg(F.array_sort(F.collect_set("geolocation_state")).alias("states"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("states") >= 2))


ZIP_STATE_CONFLICTS_SQL = """
SELECT geolocation_zip_code_prefix, list_sort(list_distinct(list(geolocation_state))) AS states,
       count(*) AS rows
FROM geolocation GROUP BY 1 HAVING count(DISTINCT geolocation_state) >= 2
"""


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the mean point of its located rows (misplaced points included)."""
    geo = _geo(spark, data_dir)
    both = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    return geo.groupBy(ZONE).agg(
        F.count(F.when(both, F.lit(1))).alias("points"),
        F.avg(F.when(both, F.col("geolocation_lat"))).alias("centroid_lat"),
        F.avg(F.when(both, F.col("geolocation_lng"))).alias("centroid_lng"))


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix,
       count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS points,
       avg(geolocation_lat) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS centroid_lat,
       avg(geolocation_lng) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL) AS centroid_lng
FROM geolocation GROUP BY 1
"""


def heavy_hitter_zips(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Zones holding at least ``share`` of all raw location rows, with their row counts.

    Zones are bounded in number, so exact per-zone counts (partial aggregation
    per task, then one small shuffle) cost no more than a sketch and carry no
    estimation error.
    """
    geo = _geo(spark, data_dir)
    total = geo.count()
    return (geo.groupBy(ZONE).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= F.lit(total * share))
            .select(ZONE, F.col("n").cast("double").alias("approx_rows")))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of the same town across locations, customers and sellers.

    Values are counted per distinct spelling first (partial aggregation), so the
    accent-folding key runs once per spelling, not once per row.
    """
    values = (_geo(spark, data_dir).select(F.col("geolocation_city").alias("city"))
              .unionByName(read_table(spark, data_dir, "customers").select(F.col("customer_city").alias("city")))
              .unionByName(read_table(spark, data_dir, "sellers").select(F.col("seller_city").alias("city")))
              .where(F.col("city").isNotNull()))
    spellings = values.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return (spellings.withColumn("city_key", name_key_col("city"))
            .groupBy("city_key")
            .agg(F.array_sort(F.collect_list("city")).alias("spellings"),
                 F.sum("n").cast("bigint").alias("rows"))
            .where(F.size("spellings") >= 2))


# ---------------------------------------------------------------- points

def with_point(geo: DataFrame) -> DataFrame:
    """Every location row plus ``geom``: its longitude-first point in WGS 84."""
    return geo.withColumn("geom", set_srid(make_point("geolocation_lng", "geolocation_lat"), WGS84_SRID))


def geolocation_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add a point column to every raw location and write the table laid out by zone.

    Rows are range-partitioned and sorted by zone and load order before writing,
    so each file covers a narrow range, a zone lookup reads few files, and a zone
    with many rows is spread over several tasks.
    """
    path = out_dir or new_work_dir(spark, "location_points")
    table = with_point(_geo(spark, data_dir).select(*LOCATION_COLUMNS))
    write_parquet(table.repartitionByRange(ZONE, "load_seq").sortWithinPartitions(ZONE, "load_seq"), path)
    return spark.read.parquet(path)


GEOLOCATION_POINTS_SQL = """
SELECT *, CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
               THEN {'x': geolocation_lng, 'y': geolocation_lat, 'srid': 4326} END AS geom
FROM geolocation
"""


def pair_distances(a: DataFrame, b: DataFrame, spread: int) -> DataFrame:
    """Every pair of a row of ``a`` and a row of ``b`` with its distance in km.

    The m x n pairs are the result itself, so they are spread evenly: each row
    of ``a`` goes to one of ``spread`` slots by hash and each row of ``b`` is
    copied to every slot, and the slots are joined on equality. Every task then
    builds an equal share of the pairs instead of one task building them all.
    """
    left = a.select(F.col("load_seq").alias("load_seq_a"), F.col("geolocation_lat").alias("lat_a"),
                    F.col("geolocation_lng").alias("lng_a"),
                    F.pmod(F.xxhash64("load_seq"), F.lit(spread)).alias("_slot"))
    right = b.select(F.col("load_seq").alias("load_seq_b"), F.col("geolocation_lat").alias("lat_b"),
                     F.col("geolocation_lng").alias("lng_b"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(spread - 1).cast("bigint"))).alias("_slot"))
    # Dealt by number, as adaptive execution would put small slots into one task.
    return (left.repartition(spread, "_slot").join(right.repartition(spread, "_slot"), "_slot")
            .select("load_seq_a", "load_seq_b",
                    haversine_km("lat_a", "lng_a", "lat_b", "lng_b").alias("distance_km")))


def zip_pair_distances(spark: SparkSession, data_dir: str, zone_a: int | None = None,
                       zone_b: int | None = None) -> DataFrame:
    """Kilometres between every raw location of one zone and every raw location of
    another (defaults: the smallest and the largest zone)."""
    geo = _geo(spark, data_dir)
    if zone_a is None or zone_b is None:
        lo, hi = geo.agg(F.min(ZONE), F.max(ZONE)).first()
        zone_a = lo if zone_a is None else zone_a
        zone_b = hi if zone_b is None else zone_b
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return pair_distances(geo.where(F.col(ZONE) == F.lit(zone_a)),
                          geo.where(F.col(ZONE) == F.lit(zone_b)), max(1, spread))


ZIP_PAIR_DISTANCES_SQL = """
WITH z AS (SELECT min(geolocation_zip_code_prefix) AS lo, max(geolocation_zip_code_prefix) AS hi FROM geolocation),
a AS (SELECT g.* FROM geolocation g, z WHERE g.geolocation_zip_code_prefix = z.lo),
b AS (SELECT g.* FROM geolocation g, z WHERE g.geolocation_zip_code_prefix = z.hi)
SELECT load_seq_a, load_seq_b,
       2 * 6371008.7714 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) / 1000 AS distance_km
FROM (SELECT a.load_seq AS load_seq_a, b.load_seq AS load_seq_b,
             pow(sin(radians(b.geolocation_lat - a.geolocation_lat) / 2), 2)
             + cos(radians(a.geolocation_lat)) * cos(radians(b.geolocation_lat))
               * pow(sin(radians(b.geolocation_lng - a.geolocation_lng) / 2), 2) AS h
      FROM a, b)
"""


HELD_BACK = 7  # zones ending in this digit are estimated as if they had no location


def estimate_points(points: DataFrame, parties: DataFrame) -> DataFrame:
    """A point for every zone of ``parties`` (``zone``, ``state``) that ``points``
    (``zone``, ``state``, ``lat``, ``lng``) lacks, and, as a test, for those whose number
    ends in 7, whose own rows are not used: ``(zip_code_prefix, is_test, lat, lng)``.

    Zones with near numbers lie near each other. The estimate is the mean point of the
    known zones that share all but the last two digits, else all but the last three, else
    the state that most parties there name, else of all zones.
    """
    held = F.col("zone") % 10 == HELD_BACK
    known = points.where(~held & F.col("lat").isNotNull() & F.col("lng").isNotNull())
    tests = points.where(held).select("zone", F.lit(True).alias("is_test"))
    missing = parties.select("zone").distinct().join(points, "zone", "left_anti").select("zone", F.lit(False).alias("is_test"))
    named = parties.where("zone IS NOT NULL").groupBy("zone", "state").agg(F.count(F.lit(1)).alias("n"))
    states = named.groupBy("zone").agg(F.max_by("state", F.struct("n", "state")).alias("state"))
    wanted = tests.union(missing.where("zone IS NOT NULL")).join(states, "zone", "left")
    digits = lambda n: F.floor(F.col("zone") / 10 ** n)
    middle = F.struct(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    keys = {"hundred": digits(2), "thousand": digits(3), "state": F.col("state")}
    for name, key in keys.items():
        near = known.groupBy(key.alias(name)).agg(middle.alias(f"by_{name}"))
        wanted = wanted.withColumn(name, key).join(near, name, "left")
    everywhere = known.agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")).first()
    last = F.struct(*[F.lit(everywhere[c]).cast("double").alias(c) for c in ("lat", "lng")])
    point = F.coalesce(*[F.col(f"by_{name}") for name in keys], last)
    return wanted.select(F.col("zone").alias("zip_code_prefix"), "is_test", point["lat"].alias("lat"), point["lng"].alias("lng"))


def missing_zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimated point for every buyer or seller zone without a location row, so that
    these parties and their orders need not be removed, and for held-back known zones."""
    points = geolocation_dedup(spark, data_dir).select(
        F.col("geolocation_zip_code_prefix").alias("zone"), F.col("geolocation_state").alias("state"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    party = lambda table, kind: read_table(spark, data_dir, table).select(
        F.col(f"{kind}_zip_code_prefix").alias("zone"), F.col(f"{kind}_state").alias("state"))
    return estimate_points(points, party("customers", "customer").union(party("sellers", "seller")))
