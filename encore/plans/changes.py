"""Change-request jobs: read the requests and tables of a folder, apply them, write the new
table versions and the outcome of every request, and return the outcomes.

Output goes to a new version under ``out`` (default: a fresh folder under the work
root); the version is committed only after every table and the outcomes are written,
so readers never see half of a batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import changes
from encore.operators.dimensions import DEFAULT_AS_OF
from encore.sources import store
from encore.schemas import SOURCES
from encore.sources.tables import SourceTables, conform


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], outcomes: DataFrame) -> str:
    """Write new table versions and outcomes as one committed version; return its folder."""
    name, folder = store.new_version(root)
    outputs = {t: conform(df, SOURCES[t]) for t, df in tables.items()} | {"outcomes": outcomes}
    store.together(*(partial(df.write.mode("errorifexists").parquet, f"{folder}/{name}") for name, df in outputs.items()))
    store.commit_version(spark, root, name)
    return folder


def _finish(spark: SparkSession, out: str | None, purpose: str, tables: dict[str, DataFrame], outcomes: DataFrame) -> DataFrame:
    root = out or store.fresh_folder(spark, purpose)
    folder = write_version(spark, root, tables, outcomes)
    return spark.read.parquet(f"{folder}/outcomes").orderBy("request_seq")


def add_likes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the add_like requests: one outcome and like id per request; writes track_likes."""
    src = SourceTables(spark, folder)
    reqs = src["change_requests"].where(F.col("action") == "add_like")
    r = changes.apply_like_requests(reqs, src["track_likes"], src["listeners"], src["tracks"])
    return _finish(spark, out, "add_likes", {"track_likes": r.track_likes}, r.outcomes.select("request_seq", "outcome", "likeid"))


def remove_likes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the remove_like requests: outcome and rows removed per request; writes track_likes."""
    src = SourceTables(spark, folder)
    reqs = src["change_requests"].where(F.col("action") == "remove_like")
    r = changes.apply_like_requests(reqs, src["track_likes"], src["listeners"], src["tracks"])
    return _finish(spark, out, "remove_likes", {"track_likes": r.track_likes}, r.outcomes.select("request_seq", "outcome", "removed"))


def process_payments(spark: SparkSession, folder: str, out: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Record payment requests on ``as_of`` and add yearly subscriptions for known plans."""
    src = SourceTables(spark, folder)
    r = changes.apply_payment_requests(
        src["change_requests"], src["payments"], src["subscriptions"], src["listeners"], src["subscription_plans"], as_of
    )
    return _finish(
        spark, out, "process_payments", {"payments": r.payments, "subscriptions": r.subscriptions},
        r.outcomes.select("request_seq", "outcome", "payment_id", "subscription_end"),
    )


def update_user_emails(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply e-mail changes; the last valid request per listener wins."""
    src = SourceTables(spark, folder)
    r = changes.apply_email_requests(src["change_requests"], src["listeners"])
    return _finish(spark, out, "update_user_emails", {"listeners": r.table}, r.outcomes.drop("action"))


def _playlists(spark: SparkSession, folder: str, action: str):
    src = SourceTables(spark, folder)
    reqs = src["change_requests"].where(F.col("action") == action)
    return changes.apply_playlist_requests(reqs, src["playlists"], src["listeners"])


def create_playlists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create playlists for known (or unset) listeners with titles within limits."""
    r = _playlists(spark, folder, "create_playlist")
    return _finish(spark, out, "create_playlists", {"playlists": r.playlists}, r.outcomes.select("request_seq", "outcome", "playlistid"))


def update_playlist_titles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rename stored or earlier-created playlists; the last valid request wins."""
    r = _playlists(spark, folder, "update_playlist_title")
    return _finish(spark, out, "update_playlist_titles", {"playlists": r.playlists}, r.outcomes.drop("action"))


def _catalog(spark: SparkSession, folder: str, action: str) -> changes.CatalogResult:
    store.work_root(spark)
    src = SourceTables(spark, folder)
    reqs = src["change_requests"].where(F.col("action") == action)
    return changes.apply_catalog_requests(reqs, src["artists"], src["albums"], src["tracks"])


def create_albums(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create albums of live (or unset) artists; writes albums."""
    r = _catalog(spark, folder, "create_album")
    return _finish(spark, out, "create_albums", {"albums": r.albums}, r.outcomes.select("request_seq", "outcome", F.col("new_id").alias("albumid")))


def create_artists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create artists; repeated names are allowed; writes artists."""
    r = _catalog(spark, folder, "create_artist")
    return _finish(spark, out, "create_artists", {"artists": r.artists}, r.outcomes.select("request_seq", "outcome", F.col("new_id").alias("artistid")))


def delete_albums(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete albums no track refers to; writes albums."""
    r = _catalog(spark, folder, "delete_album")
    return _finish(spark, out, "delete_albums", {"albums": r.albums}, r.outcomes.select("request_seq", "outcome"))


def delete_artists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete artists no album or track refers to; writes artists."""
    r = _catalog(spark, folder, "delete_artist")
    return _finish(spark, out, "delete_artists", {"artists": r.artists}, r.outcomes.select("request_seq", "outcome"))


def assign_tracks_to_albums(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Move existing tracks to existing albums (or none); writes tracks."""
    r = _catalog(spark, folder, "add_track_to_album")
    return _finish(spark, out, "assign_tracks_to_albums", {"tracks": r.tracks}, r.outcomes.select("request_seq", "outcome", "trackid", "albumid"))


def apply_all(spark: SparkSession, src: SourceTables, requests: DataFrame, as_of=DEFAULT_AS_OF, base_ids: dict[str, int] | None = None):
    """Every action of ``requests`` against the tables of ``src``: (new tables, outcomes).

    ``base_ids`` fixes the id bases (greatest stored id per table) so that a batch split
    into several runs generates the same ids as one run over the whole batch.
    """
    store.work_root(spark)
    ids = base_ids or {}
    # Both write intermediate results, and neither needs the other's.
    likes, cat = store.together(
        lambda: changes.apply_like_requests(
            requests, src["track_likes"], src["listeners"], src["tracks"], ids.get("track_likes")
        ),
        lambda: changes.apply_catalog_requests(
            requests, src["artists"], src["albums"], src["tracks"], ids.get("artists"), ids.get("albums")
        ),
    )
    pays = changes.apply_payment_requests(
        requests, src["payments"], src["subscriptions"], src["listeners"], src["subscription_plans"], as_of, ids.get("payments")
    )
    emails = changes.apply_email_requests(requests, src["listeners"])
    lists = changes.apply_playlist_requests(requests, src["playlists"], src["listeners"], ids.get("playlists"))
    outcomes = (
        likes.outcomes.select("request_seq", "action", "outcome")
        .unionByName(pays.outcomes.select("request_seq", "action", "outcome"))
        .unionByName(emails.outcomes.select("request_seq", "action", "outcome"))
        .unionByName(lists.outcomes.select("request_seq", "action", "outcome"))
        .unionByName(cat.outcomes.select("request_seq", "action", "outcome"))
    )
    tables = {
        "track_likes": likes.track_likes,
        "payments": pays.payments,
        "subscriptions": pays.subscriptions,
        "listeners": emails.table,
        "playlists": lists.playlists,
        "artists": cat.artists,
        "albums": cat.albums,
        "tracks": cat.tracks,
    }
    return tables, outcomes


def base_ids(src: SourceTables) -> dict[str, int]:
    """Greatest stored id of every table that requests add rows to."""
    return {
        "track_likes": changes.max_id(src["track_likes"], "likeid"),
        "payments": changes.max_id(src["payments"], "payment_id"),
        "playlists": changes.max_id(src["playlists"], "playlistid"),
        "artists": changes.max_id(src["artists"], "artistid"),
        "albums": changes.max_id(src["albums"], "albumid"),
    }


def apply_change_requests(spark: SparkSession, folder: str, out: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All change requests, in sequence order, against all operational tables."""
    src = SourceTables(spark, folder)
    tables, outcomes = apply_all(spark, src, src["change_requests"], as_of)
    return _finish(spark, out, "apply_change_requests", tables, outcomes)
