"""Recommendations and artist groups against saves held out from them."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.operators.ranking import ranked
from encore.plans import tastes
from tests.conftest import duck
from tests.tables import make_folder

SEEN = """
SELECT userid, trackid FROM saved_tracks WHERE saved_on < DATE '2024-12-01' UNION
SELECT userid, trackid FROM plays WHERE date < DATE '2024-12-01' UNION SELECT userid, trackid FROM track_likes
"""
ACTIVE = """
SELECT userid FROM (SELECT userid, trackid FROM saved_tracks WHERE saved_on < DATE '2024-12-01' UNION
                    SELECT userid, trackid FROM plays WHERE date < DATE '2024-12-01') JOIN tracks USING (trackid)
WHERE userid IN (SELECT userid FROM listeners) GROUP BY userid HAVING count(DISTINCT trackid) >= 5
"""


@pytest.fixture(scope="module")
def tables(data_dir):
    return duck(f"{data_dir}/sf0.01")


def test_recommended_tracks_are_new_and_beat_popular_ones(spark, sf, tables):
    given = defaultdict(list)
    for r in tastes.recommend_tracks(spark, sf).orderBy("userid", "rank").collect():
        assert r.rank == len(given[r.userid]) + 1
        given[r.userid].append(r.trackid)
    assert set(given) == {u for (u,) in tables.execute(ACTIVE).fetchall()}
    known = {t for (t,) in tables.execute("SELECT trackid FROM tracks").fetchall()}
    seen = defaultdict(set)
    for user, track in tables.execute(SEEN).fetchall():
        seen[user].add(track)
    assert all(len(set(t)) == 10 and set(t) <= known and not set(t) & seen[u] for u, t in given.items())

    held = defaultdict(set)
    for user, track in tables.execute("SELECT userid, trackid FROM saved_tracks WHERE saved_on BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'").fetchall():
        if user in given and track in known and track not in seen[user]:
            held[user].add(track)
    popular = [t for t, _ in tables.execute("""
        SELECT trackid, count(DISTINCT userid) FROM saved_tracks JOIN tracks USING (trackid) WHERE saved_on < DATE '2024-12-01'
        GROUP BY 1 ORDER BY 2 DESC, 1""").fetchall()]

    def recall(offer):
        return sum(len(held[u] & set(offer(u))) / len(held[u]) for u in held) / len(held)

    own, plain = recall(lambda u: given[u]), recall(lambda u: [t for t in popular if t not in seen[u]][:10])
    assert len(held) > 100 and own >= 1.5 * plain, (own, plain)


def test_artists_of_one_group_share_their_audience(spark, sf, tables):
    group = {r.artistid: r.group_id for r in tastes.group_artists_by_audience(spark, sf).collect()}
    usable = """SELECT userid, artistid FROM saved_tracks JOIN tracks USING (trackid)
                WHERE userid IN (SELECT userid FROM listeners) AND artistid IN (SELECT artistid FROM artists) AND saved_on """
    train = tables.execute(usable + "< DATE '2024-12-01'").fetchall()
    assert set(group) == {a for _, a in train}
    own = defaultdict(Counter)
    for user, artist in train:
        own[user][group[artist]] += 1
    main = {u: min(c, key=lambda g: (-c[g], g)) for u, c in own.items()}
    held = [(main[u], group[a]) for u, a in tables.execute(usable + "BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'").fetchall() if u in main and a in group]
    left, right = Counter(g for g, _ in held), Counter(g for _, g in held)
    chance = sum(left[g] * right[g] for g in left) / len(held) ** 2
    assert sum(a == b for a, b in held) / len(held) - chance >= 0.4


def test_few_tracks_and_no_saves(spark, scratch):
    plays = [{"play_id": i, "userid": 1, "trackid": i, "date": dt.date(2024, 1, 1)} for i in range(5)]
    folder = make_folder({"listeners": [{"userid": 1}, {"userid": 2}], "tracks": [{"trackid": i} for i in range(8)], "plays": plays}, scratch)
    assert [tuple(r) for r in tastes.recommend_tracks(spark, folder).orderBy("rank").collect()] == [(1, 1, 5), (1, 2, 6), (1, 3, 7)]
    assert tastes.group_artists_by_audience(spark, folder).collect() == []


def test_ranks_equal_a_window(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.hash("id").alias("v")).repartition(7)
    found = ranked(rows, ["g"], [F.desc("v")], "place").collect()
    by_group = defaultdict(list)
    for r in sorted(found, key=lambda r: -r.v):
        by_group[r.g].append(r.place)
    assert len(by_group) == 3 and all(p == list(range(1, len(p) + 1)) for p in by_group.values())
