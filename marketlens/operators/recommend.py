"""Products for each person to buy next, learned from people with similar purchases.

Implicit matrix factorisation gives every buyer a vector of tastes, and k-means puts
buyers with similar vectors into taste groups.  Each group ranks the products by its own
purchases, drawn towards everybody's where the group has few.  A person is recommended the
first products of the group's ranking that they have not bought.  No person is ever
compared with every product: the rows grow with the people and their purchases.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_positions
from marketlens.session import materialize

SEED = 20180907
EVERYBODY = -1  # the group of people who have bought nothing yet


def purchases(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_unique_id, product_id, units``: what each person has ordered, whatever became of the order."""
    buyer = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return (items.where(F.col("product_id").isNotNull()).join(orders.select("order_id", "customer_id"), "order_id")
            .join(buyer, "customer_id").groupBy("customer_unique_id", "product_id").agg(F.count(F.lit(1)).alias("units")))


def taste_groups(bought: DataFrame, groups: int, rank: int = 16) -> DataFrame:
    """``customer_unique_id, taste``: the taste group of every buyer, from 0 to ``groups`` - 1 at most."""
    def numbered(key: str, name: str) -> DataFrame:
        return global_positions(bought.select(key).distinct(), [F.col(key)], name).withColumn(name, F.col(name).cast("int"))

    people = numbered("customer_unique_id", "person")
    ratings = bought.join(people, "customer_unique_id").join(numbered("product_id", "product"), "product_id")
    model = ALS(userCol="person", itemCol="product", ratingCol="units", implicitPrefs=True, rank=rank, alpha=20.0, regParam=0.1,
                maxIter=10, seed=SEED).fit(ratings.select("person", "product", F.col("units").cast("float").alias("units")))
    tastes = materialize(model.userFactors.select(F.col("id").alias("person"), "features"), "tastes")
    vectors = tastes.select("person", array_to_vector(F.col("features").cast("array<double>")).alias("vector"))
    # The row solver also takes fewer distinct vectors than groups.
    grouping = Pipeline(stages=[Normalizer(inputCol="vector", outputCol="direction"),
                                KMeans(k=groups, featuresCol="direction", predictionCol="taste", solver="row", seed=SEED)])
    return grouping.fit(vectors).transform(vectors).join(people, "person").select("customer_unique_id", "taste")


def group_rankings(tasted: DataFrame, groups: int, depth: int, steadying: float) -> DataFrame:
    """``taste, position, product_id, score``: the first ``depth`` products of each group, and of everybody.

    ``tasted`` are purchases with their buyer's group.  The score is the share of
    purchases that fall on the product, where ``steadying`` purchases spread like
    everybody's are added to those of the group.
    """
    counted = tasted.groupBy("taste", "product_id").agg(F.count(F.lit(1)).alias("own"))
    sizes = tasted.groupBy("taste").agg(F.count(F.lit(1)).alias("size"))  # one row per group
    total = sizes.agg(F.sum("size")).first()[0] or 1
    # A product meets all groups where its own counts are: one number for each group.
    products = counted.groupBy("product_id").agg(
        F.sum("own").alias("buyers"), F.map_from_entries(F.collect_list(F.struct("taste", "own"))).alias("by_taste"))
    every = products.withColumn("taste", F.explode(F.sequence(F.lit(EVERYBODY), F.lit(groups - 1))))
    share = F.col("buyers") / F.lit(float(total))
    own, size = F.coalesce(F.try_element_at("by_taste", "taste"), F.lit(0)), F.coalesce("size", F.lit(0))
    scored = every.join(F.broadcast(sizes), "taste", "left").select(
        "taste", "product_id", ((own + steadying * share) / (size + steadying)).alias("score"))
    best = Window.partitionBy("taste").orderBy(F.desc("score"), "product_id")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= depth)


def product_recommendations(bought: DataFrame, people: DataFrame, count: int = 10, groups: int = 32,
                            steadying: float = 50.0) -> DataFrame:
    """``customer_unique_id, rank, product_id, score``: the ``count`` best products that each person has not bought.

    ``people`` names everyone to advise; who has bought nothing gets the best-sellers.
    Only products that somebody has bought are recommended, so a person who has bought
    nearly all of them gets fewer.
    """
    bought = materialize(bought, "purchases")
    most = bought.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("held")).agg(F.max("held")).first()[0]
    if most is None:
        return bought.select("customer_unique_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    tasted = materialize(bought.join(taste_groups(bought, groups), "customer_unique_id").select("customer_unique_id", "taste", "product_id"), "tasted")
    ranking = materialize(group_rankings(tasted, groups, count + most, steadying), "group-rankings")
    # What a person holds is known by its places in the ranking: small numbers, one list for each person.
    held = tasted.join(ranking.select("taste", "product_id", "position"), ["taste", "product_id"], "left") \
        .groupBy("customer_unique_id").agg(F.max("taste").alias("taste"), F.count(F.lit(1)).alias("held"), F.collect_set("position").alias("places"))
    known = people.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id").distinct()
    # Of the first count + held products of a ranking, at least count are new to a person who holds that many.
    looked_at = F.sequence(F.lit(1), (F.coalesce("held", F.lit(0)) + count).cast("int"))
    new = F.slice(F.array_except(looked_at, F.coalesce("places", F.array().cast("array<int>"))), 1, count)
    return known.join(held, "customer_unique_id", "left").select(
        "customer_unique_id", F.coalesce("taste", F.lit(EVERYBODY)).alias("taste"), F.posexplode(new).alias("_before", "position")) \
        .join(ranking, ["taste", "position"]).select("customer_unique_id", (F.col("_before") + 1).alias("rank"), "product_id", "score")
