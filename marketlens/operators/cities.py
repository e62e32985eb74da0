"""The city dimension: one row per city, whatever way its name is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.functions.text import name_keys
from marketlens.operators.geo import in_country
from marketlens.session import materialize

CITY = ("state", "city_key")


def dim_cities(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per state and city key, with its spellings, people, sellers, orders and centre.

    Spellings that differ in case, accents or spaces are one city, named as most
    rows name it.  Each distinct spelling is brought into plain form once, however
    many rows have it.  Rows without a city or state don't take part.
    """
    tables = {"customers": customers, "sellers": sellers, "geolocation": geolocation}
    named = {t: df.where(F.col("state").isNotNull() & F.col("city").isNotNull()) for t, df in tables.items()}
    written = [df.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n")) for df in named.values()]
    spelled = written[0].unionByName(written[1]).unionByName(written[2]).groupBy("state", "city").agg(F.sum("n").alias("n"))
    spelled = materialize(spelled.withColumn("city_key", name_keys("city")), "spellings")
    cities = spelled.groupBy(*CITY).agg(F.min_by("city", F.struct(-F.col("n"), "city")).alias("city_name"), F.count(F.lit(1)).alias("spellings"))

    keyed = {t: df.join(spelled.select("state", "city", "city_key"), ["state", "city"]) for t, df in named.items()}
    people = keyed["customers"].groupBy(*CITY).agg(F.count_distinct("customer_unique_id").alias("customers"))
    shops = keyed["sellers"].groupBy(*CITY).agg(F.count_distinct("seller_id").alias("sellers"))
    bought = orders.select("customer_id").join(keyed["customers"].select("customer_id", *CITY), "customer_id") \
        .groupBy(*CITY).agg(F.count(F.lit(1)).alias("orders"))
    points = keyed["geolocation"].where(in_country()).select(*CITY, "latitude", "longitude").distinct()
    mean = lambda c: ratio(F.sum(c), F.count(F.lit(1))).alias(c)
    centres = points.groupBy(*CITY).agg(mean("latitude"), mean("longitude"))
    for part in (people, shops, bought, centres):
        cities = cities.join(part, list(CITY), "left")
    return cities.fillna(0, ["customers", "sellers", "orders"]).select(
        *CITY, "city_name", "spellings", "customers", "sellers", "orders", "latitude", "longitude")
