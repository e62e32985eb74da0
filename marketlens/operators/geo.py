"""Geography: zip-prefix centres and great-circle distances between buyers and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import MICROS_PER_DAY, elapsed_micros, mean_of_micros, ratio

EARTH_RADIUS_KM = 6371.0

# The country's bounding box in degrees; points outside it are ignored.
LAT_MIN, LAT_MAX = -34, 6
LNG_MIN, LNG_MAX = -74, -34


def in_country() -> Column:
    """Whether ``latitude`` and ``longitude`` lie in the country's bounding box."""
    return F.col("latitude").between(F.lit(LAT_MIN), F.lit(LAT_MAX)) & F.col("longitude").between(F.lit(LNG_MIN), F.lit(LNG_MAX))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One centre per zip prefix: the mean of its distinct in-country points.

    Repeated points count once.  A zip whose points all lie outside the box
    keeps a row with 0 points and NULL coordinates.  The distinct step is keyed
    on the whole point, so a very busy zip prefix still spreads over tasks;
    the per-zip sums are partial aggregates.
    """
    points = geolocation.select("zip_code", "latitude", "longitude").distinct()
    inside = in_country()
    agg = points.groupBy("zip_code").agg(
        F.count(F.when(inside, 1)).alias("points"),
        F.sum(F.when(inside, F.col("latitude"))).alias("_lat"),
        F.sum(F.when(inside, F.col("longitude"))).alias("_lng"),
    )
    return agg.select(
        "zip_code", "points",
        ratio(F.col("_lat"), F.col("points")).alias("latitude"),
        ratio(F.col("_lng"), F.col("points")).alias("longitude"),
    )


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km; NULL if any input is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, F.lit(1.0)).otherwise(a)))  # rounding may exceed 1


def order_distance(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Distance between each order's buyer zip centre and each of its sellers' zip centres."""
    pairs = items.select("order_id", "seller_id").distinct().join(
        orders.select("order_id", "customer_id"), "order_id", "inner"
    )
    buyer = customers.select("customer_id", F.col("zip_code").alias("customer_zip"), F.col("state").alias("customer_state"))
    seller = sellers.select("seller_id", F.col("zip_code").alias("seller_zip"), F.col("state").alias("seller_state"))
    c_centre = centroids.select(F.col("zip_code").alias("customer_zip"), F.col("latitude").alias("_clat"),
                                F.col("longitude").alias("_clng"))
    s_centre = centroids.select(F.col("zip_code").alias("seller_zip"), F.col("latitude").alias("_slat"),
                                F.col("longitude").alias("_slng"))
    joined = (
        pairs.join(buyer, "customer_id", "left")
        .join(seller, "seller_id", "left")
        .join(c_centre, "customer_zip", "left")
        .join(s_centre, "seller_zip", "left")
    )
    return joined.select(
        "order_id", "seller_id", "customer_zip", "customer_state", "seller_zip", "seller_state",
        great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
    )


# Upper edges (km) of the distance bands used to compare delivery by distance.
DISTANCE_BANDS_KM = (100, 500, 1000, 2000)


def distance_band(km: Column) -> Column:
    """'0-100', '100-500', '500-1000', '1000-2000', '2000+' or 'unknown' for a distance in km."""
    expr = F.when(km.isNull(), F.lit("unknown"))
    lower = 0
    for upper in DISTANCE_BANDS_KM:
        expr = expr.when(km < F.lit(float(upper)), F.lit(f"{lower}-{upper}"))
        lower = upper
    return expr.otherwise(F.lit(f"{lower}+"))


def seller_delivery_distance_bands(distances: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Delivered order-seller pairs per buyer-seller distance band: count, mean days, late share."""
    reached = orders_fact.where(F.col("days_to_deliver").isNotNull()).select(
        "order_id", "days_early_or_late",
        elapsed_micros(F.col("ordered_at"), F.col("delivered_to_customer_at")).alias("_us"))
    pairs = distances.select("order_id", "seller_id", distance_band(F.col("distance_km")).alias("distance_band")) \
        .join(reached, "order_id", "inner")
    agg = pairs.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_us").alias("_us"), F.count("_us").alias("_n"),
        F.count(F.when(F.col("days_early_or_late") < 0, 1)).alias("_late"),
        F.count("days_early_or_late").alias("_known"),
    )
    return agg.select(
        "distance_band", "pairs",
        mean_of_micros(F.col("_us"), F.col("_n"), MICROS_PER_DAY).alias("avg_days_to_deliver"),
        ratio(F.col("_late"), F.col("_known")).alias("late_share"),
    )


FINEST_GRID = 12  # cells of about a kilometre; each coarser grid's cells are twice as wide, up to the whole country
GRID_DEGREES = float(max(LAT_MAX - LAT_MIN, LNG_MAX - LNG_MIN))


def _cell(grid: Column) -> tuple[Column, Column]:
    """Row and column of the cell of a grid that holds ``latitude, longitude``."""
    width = F.lit(GRID_DEGREES) / F.pow(F.lit(2.0), grid)
    return F.floor((F.col("latitude") - LAT_MIN) / width).alias("y"), F.floor((F.col("longitude") - LNG_MIN) / width).alias("x")


def nearest_sellers(customers: DataFrame, sellers_dim: DataFrame, sellers: DataFrame, centroids: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sellers nearest to each zip where buyers live: ``zip_code, seller_rank, seller_id, seller_zip, distance_km``.

    Of equally near sellers, those with more orders come first, then the smaller id.
    An area takes the finest grid whose cell around it has ``n`` sellers.  They are
    closer than two cells' width, so no nearer seller is more than two cells away,
    and only those cells are searched.
    """
    located = centroids.where("latitude is not null and longitude is not null").select("zip_code", "latitude", "longitude")
    best_first = Window.partitionBy("zip_code").orderBy(F.col("total_orders").desc(), "seller_id")
    # Of the sellers in one zip only the first n can be among the nearest n of any area.
    shops = sellers.select("seller_id", "zip_code").join(sellers_dim.select("seller_id", "total_orders"), "seller_id") \
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n).join(located, "zip_code")
    shops = shops.groupBy("zip_code", "latitude", "longitude").agg(F.collect_list(F.struct("seller_id", "total_orders")).alias("sellers"))
    grids = F.explode(F.sequence(F.lit(0), F.lit(FINEST_GRID))).alias("grid")
    on_grids = lambda df: df.select("*", grids).select("*", *_cell(F.col("grid")))
    shops = on_grids(shops).withColumnRenamed("zip_code", "seller_zip")

    areas = customers.select("zip_code").distinct().join(located, "zip_code")
    enough = shops.groupBy("grid", "y", "x").agg(F.sum(F.size("sellers")).alias("n")).where(F.col("n") >= n)
    finest = on_grids(areas).join(enough, ["grid", "y", "x"]).groupBy("zip_code").agg(F.max("grid").alias("grid"))
    around = lambda c: F.explode(F.sequence(F.col(c) - 2, F.col(c) + 2)).alias(c)
    searched = areas.join(finest, "zip_code", "left").fillna(0, ["grid"]).select("*", *_cell(F.col("grid"))) \
        .select("zip_code", "latitude", "longitude", "grid", around("y"), "x").select("zip_code", "latitude", "longitude", "grid", "y", around("x"))
    there = shops.select("grid", "y", "x", "seller_zip", "sellers", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    distance = F.round(great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng")), 3)
    found = searched.join(there, ["grid", "y", "x"]).select("zip_code", "seller_zip", distance.alias("distance_km"), F.explode("sellers").alias("s"))
    nearest = Window.partitionBy("zip_code").orderBy("distance_km", F.col("s.total_orders").desc(), "s.seller_id")
    return found.withColumn("seller_rank", F.row_number().over(nearest)).where(F.col("seller_rank") <= n) \
        .select("zip_code", "seller_rank", "s.seller_id", "seller_zip", "distance_km")
