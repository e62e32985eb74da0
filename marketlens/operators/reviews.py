"""What review messages say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import ratio
from marketlens.functions.text import distinct_words


def complaint_words(reviews: DataFrame) -> DataFrame:
    """For every word in review messages, how much more often low-scored reviews (1 or 2) use it than the others.

    A word is a run of letters without case and accents.  Reviews count each time
    they are repeated, and once for each word they hold; those without a word don't count.
    ``lift`` is NULL where no other review has the word.
    """
    said = reviews.select(F.coalesce(F.col("review_score").isin(1, 2), F.lit(False)).alias("low"), distinct_words("comment_message").alias("words")) \
        .where(F.size("words") > 0)
    count = lambda low: F.count(F.when(F.col("low") == low, 1))
    # All reviews count under the empty word, so that the messages are read once; one row holds their totals.
    words = said.select("low", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word")) \
        .groupBy("word").agg(count(True).alias("low_reviews"), count(False).alias("high_reviews"))
    totals = words.where("word = ''").select(F.col("low_reviews").alias("all_low"), F.col("high_reviews").alias("all_high"))
    shares = words.where("word != ''").join(F.broadcast(totals), F.lit(True)) \
        .withColumn("low_share", ratio(F.col("low_reviews"), F.col("all_low"))).withColumn("high_share", ratio(F.col("high_reviews"), F.col("all_high")))
    return shares.select("word", "low_reviews", "high_reviews", "low_share", "high_share", ratio(F.col("low_share"), F.col("high_share")).alias("lift"))
