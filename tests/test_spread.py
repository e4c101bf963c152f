import pytest
from pyspark.sql import functions as F

from encore.operators import dimensions, facts, loads, recommendations, renewal, reports, scan, spread
from encore.plans import reporting, star
from encore.sources import store
from encore.sources.tables import SourceTables
from tests.conftest import assert_same, rows_of_spark

SHARE = 50_000


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(spread, "SHARE_BYTES", SHARE)


@pytest.fixture
def plays(spark, tmp_path):
    """100,000 plays in files of about 1 MB, read back."""
    rows = spark.range(100_000).select(
        F.col("id").alias("play_id"), F.xxhash64("id").alias("userid"), (F.col("id") % 50).alias("trackid"),
        F.lit("2024-05-01").cast("date").alias("date"), F.lit(1).alias("playcount"), F.current_timestamp().alias("received_at"),
    )
    rows.write.parquet(str(tmp_path / "plays"))
    return spark.read.parquet(str(tmp_path / "plays"))


def largest_share(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_a_task_gets_a_bounded_share_of_the_plays(small_shares, plays):
    assert largest_share(facts.distinct_plays(plays)) < 100_000 / 8
    assert largest_share(reports._listener_months(plays)) < 100_000 / 8


def test_a_running_total_gets_a_bounded_share_of_the_rows(small_shares, plays):
    totals = scan.running(plays, ["userid"], "play_id", F.col("playcount"), "sum", "upto")
    assert largest_share(totals) < 100_000 / 8


def test_recommendations_are_ranked_in_bounded_shares(spark, sf, small_shares):
    src = SourceTables(spark, sf)
    best = recommendations.recommend(*(src[n] for n in ("saved_tracks", "plays", "track_likes", "tracks", "listeners")))
    assert best.groupBy(F.spark_partition_id()).count().count() >= spark.sparkContext.defaultParallelism


def test_renewal_examples_do_not_depend_on_the_shares(spark, sf, monkeypatch):
    src = SourceTables(spark, sf)
    tables = [src[n] for n in ("payments", "subscription_plans", "listeners", "plays")]
    whole = rows_of_spark(renewal.renewal_examples(*tables))
    monkeypatch.setattr(spread, "SHARE_BYTES", SHARE)
    assert rows_of_spark(renewal.renewal_examples(*tables)) == whole


def test_small_files_are_left_alone(plays):
    assert spread.spread(plays, "play_id") is plays


@pytest.mark.parametrize(("query", "sql"), [
    (reporting.monthly_active_users, reports.MONTHLY_ACTIVE_USERS_SQL),
    (reporting.user_engagement, reports.USER_ENGAGEMENT_SQL),
    (reporting.revenue_by_artist, reports.REVENUE_BY_ARTIST_SQL),
    (star.fact_play, facts.FACT_PLAY_SQL),
    (star.fact_subscription, facts.FACT_SUBSCRIPTION_SQL),
    (star.dim_user_history, dimensions.DIM_USER_HISTORY_SQL),
])
def test_results_do_not_depend_on_the_shares(spark, sf, small_shares, query, sql):
    assert_same(query(spark, sf), sf, sql)


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_the_version_lookup_reads_the_plays_once(spark, plays):
    tracks = spark.createDataFrame([(1, "00:03:00")], "trackid long, duration string")
    history = spark.createDataFrame([], "userid long, startdate date")
    calendar = spark.createDataFrame([], "dateid int, date date")
    assert optimized(facts.fact_play(plays, tracks, history, calendar)).count("parquet") == 1


def test_the_first_load_compares_with_nothing(spark, plays, tmp_path):
    stored = store.read_appendable(spark, str(tmp_path / "absent"), plays.schema)
    assert "Join" not in optimized(loads.load_new_rows(plays, stored, ["userid", "trackid"]))
