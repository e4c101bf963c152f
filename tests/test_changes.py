"""Batch change operators equal applying the same requests strictly one at a time."""

import datetime as dt
import os

import pytest

from encore.plans import changes as jobs
from encore.sources import store
from tests.conftest import normalize
from tests.sequential import simulate

AS_OF = dt.date(2025, 1, 1)

SINGLE = [
    ("add_likes", jobs.add_likes, ["add_like"], ["track_likes"], ["outcome", "likeid"]),
    ("remove_likes", jobs.remove_likes, ["remove_like"], ["track_likes"], ["outcome", "removed"]),
    ("process_payments", jobs.process_payments, ["process_payment"], ["payments", "subscriptions"], ["outcome", "payment_id", "subscription_end"]),
    ("create_albums", jobs.create_albums, ["create_album"], ["albums"], ["outcome", "albumid"]),
    ("create_artists", jobs.create_artists, ["create_artist"], ["artists"], ["outcome", "artistid"]),
    ("delete_albums", jobs.delete_albums, ["delete_album"], ["albums"], ["outcome"]),
    ("delete_artists", jobs.delete_artists, ["delete_artist"], ["artists"], ["outcome"]),
    ("update_user_emails", jobs.update_user_emails, ["update_user_email"], ["listeners"], ["outcome", "email"]),
    ("update_playlist_titles", jobs.update_playlist_titles, ["update_playlist_title"], ["playlists"], ["outcome", "title"]),
    ("create_playlists", jobs.create_playlists, ["create_playlist"], ["playlists"], ["outcome", "playlistid"]),
    ("assign_tracks_to_albums", jobs.assign_tracks_to_albums, ["add_track_to_album"], ["tracks"], ["outcome", "albumid"]),
]

# Which simulated field holds each outcome column.
FIELD = {"albumid": "new_id", "artistid": "new_id", "playlistid": "new_id"}


def _table_rows(rows, columns):
    return sorted((tuple(normalize(r.get(c)) for c in columns) for r in rows), key=repr)


def _check_tables(spark, version, sim_tables, names):
    for name in names:
        df = spark.read.parquet(f"{version}/{name}")
        got = sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)
        assert got == _table_rows(sim_tables[name], df.columns), name


@pytest.mark.parametrize("name,job,actions,tables,cols", SINGLE, ids=[s[0] for s in SINGLE])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_single_action_matches_one_at_a_time(spark, request, scratch, folder, name, job, actions, tables, cols):
    path = request.getfixturevalue(folder)
    out = os.path.join(scratch, f"{name}-{folder}")
    result = job(spark, path, out=out)
    sim, sim_tables = simulate(path, set(actions), AS_OF)
    got = {r["request_seq"]: r for r in result.collect()}
    assert set(got) == set(sim)
    for seq, want in sim.items():
        for c in cols:
            key = c if c == "outcome" or name.startswith(("update", "assign")) or c not in FIELD else FIELD[c]
            if name == "assign_tracks_to_albums" and c == "albumid":
                key = "albumid"
            assert got[seq][c] == want.get(key), (seq, c, got[seq][c], want)
    _check_tables(spark, store.current_version(spark, out), sim_tables, tables)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_all_actions_in_sequence(spark, request, scratch, folder):
    path = request.getfixturevalue(folder)
    out = os.path.join(scratch, f"all-{folder}")
    result = jobs.apply_change_requests(spark, path, out=out)
    sim, sim_tables = simulate(path, None, AS_OF)
    got = {r["request_seq"]: (r["action"], r["outcome"]) for r in result.collect()}
    assert got == {seq: (v["action"], v["outcome"]) for seq, v in sim.items()}
    names = ["track_likes", "payments", "subscriptions", "listeners", "playlists", "artists", "albums", "tracks"]
    _check_tables(spark, store.current_version(spark, out), sim_tables, names)
