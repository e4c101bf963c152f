"""Groups of artists that the same listeners save, and track recommendations drawn from them.

What listeners save follows their taste far more than what they play.  A factorisation of
who saves which artist (Spark ML's alternating least squares) places artists with one
audience close together, and clusters of them are taste groups.  A listener is then offered
the tracks most saved in the groups that make up their own saves.

No step pairs up the saves of one listener.  A listener who knows ``n`` tracks of a group
needs only its first ``n + k`` tracks to find ``k`` new ones, so candidates grow with the
rows of the log however much a single listener has heard.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.dimensions import as_date
from encore.operators.ranking import numbered, ranked
from encore.operators.spread import spread
from encore.sources import store

GROUPS = 16
FACTORS = 16
LEAST_SHARE = 0.1  # of a listener's saves that makes a group part of their taste
LEAST_TRACKS = 5
EVERY = -1  # stands for the list of all tracks


def audience_groups(saves: DataFrame, groups: int = GROUPS) -> DataFrame:
    """``artistid`` and ``group_id`` of every artist in ``saves`` (userid, artistid; one row per save)."""
    counts = saves.groupBy("userid", "artistid").agg(F.count(F.lit(1)).cast("float").alias("n"))
    # The factorisation takes 32-bit ids, so both sides are numbered.
    artists = store.materialize(numbered(counts.select("artistid").distinct(), "item"), "artists")
    listeners = numbered(counts.select("userid").distinct(), "user")
    ratings = store.materialize(counts.join(listeners, "userid").join(artists, "artistid").select(F.col("user").cast("int"), F.col("item").cast("int"), "n"), "ratings")
    if ratings.isEmpty():
        return saves.sparkSession.createDataFrame([], "artistid long, group_id int")
    als = ALS(userCol="user", itemCol="item", ratingCol="n", implicitPrefs=True, rank=FACTORS, maxIter=8, alpha=5.0, regParam=0.05, seed=1)
    factors = als.fit(ratings).itemFactors.select("id", array_to_vector("features").alias("factors"))
    # Direction tells the audience, length only how large it is.
    factors = store.materialize(Normalizer(inputCol="factors", outputCol="direction").transform(factors).select("id", "direction"), "factors")
    folder = store.fresh_folder(factors.sparkSession, "audience-model")
    KMeans(k=groups, seed=1, featuresCol="direction", predictionCol="group_id").fit(factors).write().save(folder)
    found = KMeansModel.load(folder).transform(factors)
    return found.join(artists, found["id"] == artists["item"]).select("artistid", "group_id")


def recommend(
    saves: DataFrame, plays: DataFrame, likes: DataFrame, tracks: DataFrame, listeners: DataFrame, before="2024-12-01", k: int = 10
) -> DataFrame:
    """``k`` tracks per active listener that they never played, saved or liked: userid, rank, trackid.

    Learns from dated saves and plays before the day ``before`` and from all likes.  Active
    listeners played or saved at least ``LEAST_TRACKS`` known tracks by then.  A listener
    gets fewer tracks only if no others exist.  Listeners without saves get the most saved.
    """
    day = as_date(before)
    known = tracks.select("trackid", "artistid").dropDuplicates(["trackid"])
    saved = saves.where(F.col("saved_on") < day).select("userid", "trackid").dropna().distinct()
    saved = store.materialize(saved.join(known, "trackid"), "saved")
    used = spread(plays.where(F.col("date") < day).select("userid", "trackid"), "userid", "trackid").distinct().join(known, "trackid", "left_semi")
    used = used.withColumn("liked", F.lit(False)).unionByName(saved.select("userid", "trackid", F.lit(False).alias("liked")))
    liked = likes.select("userid", "trackid", F.lit(True).alias("liked")).dropna().join(known, "trackid", "left_semi")
    seen = spread(used.unionByName(liked), "userid", "trackid").groupBy("userid", "trackid").agg(F.min("liked").alias("only_liked"))
    seen = store.materialize(seen.join(listeners.select("userid").distinct(), "userid", "left_semi"), "seen")
    active = seen.groupBy("userid").agg(F.count_if(~F.col("only_liked")).alias("used"), F.count(F.lit(1)).alias("seen"))
    active = active.where(F.col("used") >= LEAST_TRACKS)

    groups = store.materialize(audience_groups(saved.where("artistid is not null").select("userid", "artistid")), "groups")
    savers = saved.groupBy("trackid").agg(F.count(F.lit(1)).alias("savers"))
    grouped = store.materialize(known.join(savers, "trackid", "left").join(groups, "artistid", "left").select("trackid", "group_id", F.coalesce("savers", F.lit(0)).alias("savers")), "tracks")
    lists = grouped.where("group_id is not null").unionByName(grouped.withColumn("group_id", F.lit(EVERY)))
    lists = ranked(lists, ["group_id"], [F.desc("savers"), F.asc("trackid")], "place")
    sizes = grouped.groupBy("group_id").agg(F.sum("savers").alias("saves"))

    tastes = saved.join(groups, "artistid").groupBy("userid", "group_id").agg(F.count(F.lit(1)).alias("n"))
    tastes = tastes.join(tastes.groupBy("userid").agg(F.sum("n").alias("all")), "userid").withColumn("share", F.col("n") / F.col("all"))
    heard = seen.join(grouped, "trackid").groupBy("userid", "group_id").agg(F.count(F.lit(1)).alias("seen"))
    tastes = tastes.where(F.col("share") >= LEAST_SHARE).join(active.select("userid"), "userid").join(heard, ["userid", "group_id"]).join(sizes, "group_id")
    wanted = tastes.select("userid", "group_id", "seen", (F.col("share") / F.col("saves")).alias("weight"))
    wanted = wanted.unionByName(active.select("userid", F.lit(EVERY).alias("group_id"), "seen", F.lit(0.0).alias("weight")))
    wanted = wanted.withColumn("place", F.explode(F.sequence(F.lit(1).cast("long"), F.col("seen") + k)))

    offered = wanted.join(lists, ["group_id", "place"]).select("userid", "trackid", "weight", "savers")
    offered = spread(offered, "userid", "trackid").groupBy("userid", "trackid").agg(F.max(F.col("weight") * F.col("savers")).alias("score"), F.max("savers").alias("savers"))
    offered = offered.join(seen, ["userid", "trackid"], "left_anti")
    best = Window.partitionBy("userid").orderBy(F.desc("score"), F.desc("savers"), "trackid")
    return spread(offered, "userid").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("userid", "rank", "trackid")
