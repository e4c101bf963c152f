"""Batches of change requests applied to the operational tables.

A request table has one row per request, a unique positive ``request_seq`` giving the
order, an ``action`` and the action's arguments.  The result must equal applying the
requests one at a time in ``request_seq`` order, each seeing the effect of all earlier
ones.  Instead of looping over requests, each operator works out, with joins, grouped
aggregates and windows over the requests of one key, the state every request sees.

The actions fall into independent groups, because no action creates or deletes a
listener, a track or a plan:

* likes (add_like, remove_like): per (user, track) pair;
* payments (process_payment): no state between requests;
* playlists (create_playlist, update_playlist_title) and listener e-mails;
* the catalogue (create_artist, create_album, delete_album, delete_artist,
  add_track_to_album), whose requests depend on each other: a track may be moved
  only into a live album, an album may be deleted only once no track refers to it,
  an album may be created only for a live artist, and an artist may be deleted only
  once no album or track refers to it.  ``apply_catalog_requests`` resolves this by
  iterating to the fixed point described there.

Generated ids are ``(greatest id in the given table, 0 if empty) + request_seq``: unique,
deterministic and free of any global sort.  Each function returns the outcome of every
request and the new versions of the tables it changes; the caller writes them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.dimensions import DEFAULT_AS_OF, as_date
from encore.operators.scan import Running, running, running_all
from encore.sources.store import materialize, together

NAME_LIMIT = 255
METHOD_LIMIT = 50

PAYMENT_WITH_PLAN = "Payment accepted and subscription updated."
PAYMENT_WITHOUT_PLAN = "Payment accepted but the plan was not found."

LIKE_ACTIONS = ("add_like", "remove_like")
CATALOG_ACTIONS = ("create_artist", "create_album", "delete_album", "delete_artist", "add_track_to_album")


def max_id(table: DataFrame, column: str) -> int:
    """Greatest id of a table, 0 if it is empty: one value, computed by a partial aggregate."""
    value = table.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def too_long(col: str, limit: int = NAME_LIMIT) -> Column:
    """True when a string holds more than ``limit`` Unicode characters (NULL passes)."""
    return F.coalesce(F.length(col) > limit, F.lit(False))


def _of(requests: DataFrame, *actions: str) -> DataFrame:
    return requests.where(F.col("action").isin(*actions))


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct keys of a table with a constant true flag, for left-join existence tests."""
    return df.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(f"{name}_ok", F.lit(True))


# ----------------------------------------------------------------------------- likes


@dataclass
class LikeResult:
    outcomes: DataFrame  # request_seq, action, outcome, likeid, removed
    track_likes: DataFrame


def apply_like_requests(
    requests: DataFrame, likes: DataFrame, listeners: DataFrame, tracks: DataFrame, base_id: int | None = None
) -> LikeResult:
    """add_like and remove_like requests against track_likes.

    For a (user, track) pair with both ids set, the number of likes a request sees is:
    the stored count while no earlier request removed the pair; after a removal, 1 if a
    non-rejected add came later, else 0.  An add is 'exists' when that count is positive,
    otherwise 'rejected' for an unknown user or track, otherwise 'inserted'.  A remove
    deletes what it sees.  These are running maxima over the pair's requests only (never
    stored likes), computed in two levels (``scan.running``) so that a pair holding most
    of the requests is still spread over many tasks.  A request with a NULL id never
    matches anything: its add inserts unless rejected, its remove finds nothing.
    """
    base = max_id(likes, "likeid") if base_id is None else base_id
    reqs = _of(requests, *LIKE_ACTIONS).select(
        "request_seq", "action", F.col("user_id").alias("u"), F.col("track_id").alias("t")
    )
    checked = reqs.join(_flag(listeners, "userid", "u"), "u", "left").join(_flag(tracks, "trackid", "t"), "t", "left")
    rejected = (F.col("u").isNotNull() & F.col("u_ok").isNull()) | (F.col("t").isNotNull() & F.col("t_ok").isNull())
    checked = checked.withColumn("rejected", rejected)
    is_add, is_remove = F.col("action") == "add_like", F.col("action") == "remove_like"

    stored = (
        likes.where(F.col("userid").isNotNull() & F.col("trackid").isNotNull())
        .groupBy(F.col("userid").alias("u"), F.col("trackid").alias("t"))
        .agg(F.count(F.lit(1)).alias("c0"))
    )
    # Written once: the running values, the outcomes and the new table all come from here.
    checked = materialize(checked, "like-requests")
    paired = checked.where(F.col("u").isNotNull() & F.col("t").isNotNull()).join(stored, ["u", "t"], "left")
    removal = F.when(is_remove, F.col("request_seq"))
    paired = running_all(paired, ["u", "t"], "request_seq", {
        "last_remove": Running(removal, "max", include_current=False),
        "last_add": Running(F.when(is_add & ~F.col("rejected"), F.col("request_seq")), "max", include_current=False),
        "next_remove": Running(removal, "min", include_current=False, following=True),
    })
    seen = (
        F.when(F.col("last_remove").isNotNull(), F.when(F.col("last_add") > F.col("last_remove"), 1).otherwise(0))
        .when(F.coalesce(F.col("c0"), F.lit(0)) > 0, F.col("c0"))
        .when(F.col("last_add").isNotNull(), 1)
        .otherwise(0)
        .cast("long")
    )
    paired = paired.withColumn("seen", seen)
    unpaired = checked.where(F.col("u").isNull() | F.col("t").isNull()).select(
        *checked.columns, F.lit(0).cast("long").alias("seen"), F.lit(None).cast("long").alias("next_remove")
    )
    allreq = paired.select(*checked.columns, "seen", "next_remove").unionByName(unpaired)
    outcome = (
        F.when(is_add & (F.col("seen") > 0), "exists")
        .when(is_add & F.col("rejected"), "rejected")
        .when(is_add, "inserted")
        .when(F.col("seen") > 0, "removed")
        .otherwise("not_found")
    )
    decided = allreq.withColumn("outcome", outcome).withColumn(
        "likeid", F.when(F.col("outcome") == "inserted", F.col("request_seq") + F.lit(base))
    )
    decided = materialize(decided, "like-outcomes")
    outcomes = decided.select(
        "request_seq", "action", "outcome", "likeid",
        F.when(is_remove, F.when(F.col("outcome") == "removed", F.col("seen")).otherwise(F.lit(0))).cast("long").alias("removed"),
    )
    removed_pairs = checked.where(
        (F.col("action") == "remove_like") & F.col("u").isNotNull() & F.col("t").isNotNull()
    ).select(F.col("u").alias("userid"), F.col("t").alias("trackid")).distinct()
    kept = likes.join(removed_pairs, ["userid", "trackid"], "left_anti").select(*likes.columns)
    inserted = decided.where((F.col("outcome") == "inserted") & F.col("next_remove").isNull()).select(
        F.col("likeid"), F.col("u").alias("userid"), F.col("t").alias("trackid")
    )
    return LikeResult(outcomes, kept.unionByName(inserted))


# -------------------------------------------------------------------------- payments


@dataclass
class PaymentResult:
    outcomes: DataFrame  # request_seq, action, outcome, payment_id, subscription_end
    payments: DataFrame
    subscriptions: DataFrame


def apply_payment_requests(
    requests: DataFrame,
    payments: DataFrame,
    subscriptions: DataFrame,
    listeners: DataFrame,
    plans: DataFrame,
    as_of=DEFAULT_AS_OF,
    base_id: int | None = None,
) -> PaymentResult:
    """process_payment requests: record each payment on ``as_of``; with a known plan also
    append a one-year subscription (``add_months`` clamps at month end).  Rejected, with
    nothing written, for an unknown user or a method over 50 characters.  The amount is
    never checked against the price."""
    base = max_id(payments, "payment_id") if base_id is None else base_id
    day = as_date(as_of)
    reqs = _of(requests, "process_payment")
    checked = reqs.join(_flag(listeners, "userid", "user_id"), "user_id", "left").join(
        _flag(plans, "subscription_plan_id", "plan_id"), "plan_id", "left"
    )
    rejected = (F.col("user_id").isNotNull() & F.col("user_id_ok").isNull()) | too_long("method", METHOD_LIMIT)
    has_plan = F.col("plan_id_ok").isNotNull()
    decided = checked.select(
        "request_seq", "action", "user_id", "amount", "method", "plan_id",
        F.when(rejected, "rejected").when(has_plan, PAYMENT_WITH_PLAN).otherwise(PAYMENT_WITHOUT_PLAN).alias("outcome"),
        F.when(~rejected, F.col("request_seq") + F.lit(base)).alias("payment_id"),
        F.when(~rejected & has_plan, F.add_months(day, 12)).alias("subscription_end"),
        F.when(has_plan, F.col("plan_id")).alias("known_plan"),
    )
    accepted = decided.where(F.col("outcome") != "rejected")
    new_payments = accepted.select(
        "payment_id", "user_id", "amount", day.alias("date"),
        F.col("known_plan").alias("subscription_plan_id"), "method",
    )
    new_subs = accepted.where(F.col("subscription_end").isNotNull()).select(
        "user_id", "plan_id", day.alias("start_date"), F.col("subscription_end").alias("end_date")
    )
    outcomes = decided.select("request_seq", "action", "outcome", "payment_id", "subscription_end")
    return PaymentResult(outcomes, payments.unionByName(new_payments), subscriptions.unionByName(new_subs))


# ------------------------------------------------------------------- updates by key


def _last_update(updated: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the value of the updated request with the greatest seq (NULL values kept)."""
    return updated.groupBy(key).agg(
        F.max_by(F.struct(F.col(value).alias("v")), F.col("request_seq")).alias("last")
    ).select(key, F.col("last.v").alias("new_value"), F.lit(True).alias("matched"))


def _set_column(table: DataFrame, key: str, column: str, last: DataFrame) -> DataFrame:
    """Replace ``column`` where a final update exists; a matched NULL sets NULL."""
    cols = [
        F.when(F.col("matched"), F.col("new_value")).otherwise(F.col(column)).alias(column) if c == column else F.col(c)
        for c in table.columns
    ]
    return table.join(last, key, "left").select(cols)


@dataclass
class UpdateResult:
    outcomes: DataFrame
    table: DataFrame


def apply_email_requests(requests: DataFrame, listeners: DataFrame) -> UpdateResult:
    """update_user_email: 'not_found' for a NULL or unknown user, 'rejected' for an e-mail
    over 255 characters, else 'updated'; the greatest updated seq per user wins, and the
    value is written exactly as given, NULL included."""
    reqs = _of(requests, "update_user_email").join(_flag(listeners, "userid", "user_id"), "user_id", "left")
    outcome = (
        F.when(F.col("user_id_ok").isNull(), "not_found").when(too_long("email"), "rejected").otherwise("updated")
    )
    decided = reqs.withColumn("outcome", outcome)
    outcomes = decided.select(
        "request_seq", "action", "outcome", F.col("user_id").alias("userid"),
        F.when(F.col("outcome") == "updated", F.col("email")).alias("email"),
    )
    last = _last_update(
        decided.where(F.col("outcome") == "updated").select(F.col("user_id").alias("userid"), "email", "request_seq"),
        "userid", "email",
    )
    return UpdateResult(outcomes, _set_column(listeners, "userid", "email", last))


@dataclass
class PlaylistResult:
    outcomes: DataFrame  # request_seq, action, outcome, playlistid, title
    playlists: DataFrame


def apply_playlist_requests(
    requests: DataFrame, playlists: DataFrame, listeners: DataFrame, base_id: int | None = None
) -> PlaylistResult:
    """create_playlist and update_playlist_title requests.

    A creation is rejected for an unknown user or a title over 255 characters.  A rename
    finds a playlist that is stored or was created by an earlier request (playlists are
    never deleted); the greatest updated seq per playlist sets its title.
    """
    base = max_id(playlists, "playlistid") if base_id is None else base_id
    creates = _of(requests, "create_playlist").join(_flag(listeners, "userid", "user_id"), "user_id", "left")
    c_rejected = (F.col("user_id").isNotNull() & F.col("user_id_ok").isNull()) | too_long("title")
    created = creates.select(
        "request_seq", "action", "user_id", "title", "date_arg",
        F.when(c_rejected, "rejected").otherwise("inserted").alias("outcome"),
        F.when(~c_rejected, F.col("request_seq") + F.lit(base)).alias("playlistid"),
    )
    new_rows = created.where(F.col("outcome") == "inserted")
    births = playlists.select("playlistid", F.lit(0).cast("long").alias("born")).unionByName(
        new_rows.select("playlistid", F.col("request_seq").alias("born"))
    )
    updates = _of(requests, "update_playlist_title").join(
        births.withColumnRenamed("playlistid", "playlist_id"), "playlist_id", "left"
    )
    u_outcome = (
        F.when(F.col("born").isNull() | (F.col("born") > F.col("request_seq")), "not_found")
        .when(too_long("title"), "rejected")
        .otherwise("updated")
    )
    updated = updates.withColumn("outcome", u_outcome)
    outcomes = created.select(
        "request_seq", "action", "outcome", "playlistid", F.lit(None).cast("string").alias("title")
    ).unionByName(
        updated.select(
            "request_seq", "action", "outcome", F.col("playlist_id").alias("playlistid"),
            F.when(F.col("outcome") == "updated", F.col("title")).alias("title"),
        )
    )
    table = playlists.unionByName(
        new_rows.select("playlistid", F.col("user_id").alias("userid"), "title", F.col("date_arg").alias("creationdate"))
    )
    last = _last_update(
        updated.where(F.col("outcome") == "updated").select(F.col("playlist_id").alias("playlistid"), "title", "request_seq"),
        "playlistid", "title",
    )
    return PlaylistResult(outcomes, _set_column(table, "playlistid", "title", last))


# ------------------------------------------------------------------------- catalogue


@dataclass
class CatalogResult:
    outcomes: DataFrame  # request_seq, action, outcome, new_id, trackid, albumid
    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    rounds: int


def _stage(df: DataFrame) -> DataFrame:
    """Cut the plan: write once to the shared work folder and read back."""
    return materialize(df, "catalogue-round")


def _stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """``_stage`` for DataFrames that can be written at the same time."""
    return together(*(partial(_stage, df) for df in dfs))


def _album_births(albums: DataFrame, created: DataFrame) -> DataFrame:
    """Stored albums, born before every request, and created ones."""
    stored = albums.select("albumid", F.lit(0).cast("long").alias("born"), "artistid")
    return stored.unionByName(created.select("albumid", "born", "artistid"))


def _alive(born: str, died: str) -> Column:
    return F.col(born).isNotNull() & (F.col(born) < F.col("request_seq")) & (
        F.col(died).isNull() | (F.col(died) > F.col("request_seq"))
    )


def _first_clear_delete(events: DataFrame, key: str, base: DataFrame, births: DataFrame) -> DataFrame:
    """(key, died): for each entity, the first delete request that finds it alive and
    unreferenced.  ``events`` holds reference deltas (delta, is_del = 0) and delete
    requests (delta 0, is_del = 1) by ``request_seq``; the running sum of deltas over the
    entity's own events, plus its stored reference count, is the count a delete sees."""
    deletes = running(events, [key], "request_seq", F.col("delta"), "sum", "moved").where(F.col("is_del") == 1)
    seen = (
        deletes.join(base, key, "left")
        .join(births, key, "left")
        .withColumn("refs", F.coalesce(F.col("base"), F.lit(0)) + F.col("moved"))
    )
    clear = seen.where(F.col("born").isNotNull() & (F.col("born") < F.col("request_seq")) & (F.col("refs") == 0))
    return clear.groupBy(key).agg(F.min("request_seq").alias("died"))


def _changed(old: DataFrame, new: DataFrame, key: str) -> int:
    a, b = old.withColumnRenamed("died", "a"), new.withColumnRenamed("died", "b")
    return a.join(b, key, "full_outer").where(~F.col("a").eqNullSafe(F.col("b"))).count()


def apply_catalog_requests(
    requests: DataFrame,
    artists: DataFrame,
    albums: DataFrame,
    tracks: DataFrame,
    base_artist_id: int | None = None,
    base_album_id: int | None = None,
) -> CatalogResult:
    """create_artist, create_album, delete_album, delete_artist and add_track_to_album.

    The requests of this group depend on each other in both directions (a delete waits
    for tracks to move away, a move needs a live album), so they are resolved as a fixed
    point over the unknown *death* of every album and artist (the seq of the delete that
    removes it).  Given the deaths of the previous round, every create and move outcome
    follows by joins; the moves give per-album reference deltas, whose running sum (in
    two levels, see ``scan.running``, so a hot album does not sit in one task) tells
    each delete request how many tracks still point at its album; the first delete that
    finds its album alive and unreferenced is its death.  Artists follow the same way
    from album creations and deaths.  Each outcome depends only on earlier requests, so
    after round k every request in a dependency chain of length k is final, and the
    rounds stop when no death changes.  Deaths are written to the shared work folder
    each round, so the plan never grows; every round works on requests and on the albums and
    artists that some request wants deleted.  A batch without deletes needs no round.
    """
    spark = requests.sparkSession
    ba = max_id(artists, "artistid") if base_artist_id is None else base_artist_id
    bb = max_id(albums, "albumid") if base_album_id is None else base_album_id
    reqs = _of(requests, *CATALOG_ACTIONS).select(
        "request_seq", "action", "artist_id", "album_id", "track_id", "name", "title", "genre", "date_arg"
    )

    del_albums = reqs.where((F.col("action") == "delete_album") & F.col("album_id").isNotNull()).select(
        F.col("album_id").alias("albumid"), "request_seq", F.lit(0).cast("long").alias("delta"), F.lit(1).alias("is_del")
    )
    del_artists = reqs.where((F.col("action") == "delete_artist") & F.col("artist_id").isNotNull()).select(
        F.col("artist_id").alias("artistid"), "request_seq", F.lit(0).cast("long").alias("delta"), F.lit(1).alias("is_del")
    )
    # Only what some request wants deleted needs its references counted.
    asked_albums, asked_artists = _stage_all(del_albums.select("albumid").distinct(), del_artists.select("artistid").distinct())
    deletes = not (asked_albums.isEmpty() and asked_artists.isEmpty())
    keep_all = _stage_all if deletes else lambda *dfs: dfs  # without deletes each plan is run once

    ca_bad = too_long("name") | too_long("genre")
    new_artists = reqs.where(F.col("action") == "create_artist").select(
        "request_seq", "name", "genre",
        F.when(ca_bad, "rejected").otherwise("inserted").alias("outcome"),
        F.when(~ca_bad, F.col("request_seq") + F.lit(ba)).alias("artistid"),
    )
    artist_births = artists.select("artistid", F.lit(0).cast("long").alias("born")).unionByName(
        new_artists.where(F.col("outcome") == "inserted").select("artistid", F.col("request_seq").alias("born"))
    )
    album_reqs = (
        reqs.where(F.col("action") == "create_album")
        .select(
            "request_seq", "artist_id", "title", "genre", "date_arg",
            (too_long("title") | too_long("genre")).alias("len_bad"),
        )
        .join(artist_births.withColumnRenamed("artistid", "artist_id").withColumnRenamed("born", "a_born"), "artist_id", "left")
    )
    assigns = (
        reqs.where(F.col("action") == "add_track_to_album")
        .select("request_seq", "track_id", "album_id")
        .join(
            tracks.select(F.col("trackid").alias("track_id"), F.col("albumid").alias("orig_album"), F.lit(True).alias("track_found")),
            "track_id", "left",
        )
    )
    album_base = tracks.join(asked_albums, "albumid", "left_semi").groupBy("albumid").agg(F.count(F.lit(1)).alias("base"))
    artist_base = (
        tracks.select("artistid").unionByName(albums.select("artistid")).join(asked_artists, "artistid", "left_semi")
        .groupBy("artistid").agg(F.count(F.lit(1)).alias("base"))
    )
    artist_births, album_reqs, assigns, album_base, artist_base = keep_all(
        artist_births, album_reqs, assigns, album_base, artist_base
    )

    death_schema = "id long, died long"
    album_death = spark.createDataFrame([], death_schema).withColumnRenamed("id", "albumid")
    artist_death = spark.createDataFrame([], death_schema).withColumnRenamed("id", "artistid")

    def resolve(album_death: DataFrame, artist_death: DataFrame):
        ca = album_reqs.join(artist_death.withColumnRenamed("artistid", "artist_id").withColumnRenamed("died", "a_died"), "artist_id", "left")
        ca = ca.withColumn(
            "outcome",
            F.when(F.col("len_bad"), "rejected")
            .when(F.col("artist_id").isNull() | _alive("a_born", "a_died"), "inserted")
            .otherwise("rejected"),
        )
        created = ca.where(F.col("outcome") == "inserted").select(
            (F.col("request_seq") + F.lit(bb)).alias("albumid"), F.col("request_seq").alias("born"),
            F.col("artist_id").alias("artistid"), "title", "genre", F.col("date_arg").alias("releasedate"),
        )
        album_births = _album_births(albums, created)
        asg = assigns.join(
            album_births.select(F.col("albumid").alias("album_id"), F.col("born").alias("b_born")), "album_id", "left"
        ).join(album_death.withColumnRenamed("albumid", "album_id").withColumnRenamed("died", "b_died"), "album_id", "left")
        asg = asg.withColumn(
            "outcome",
            F.when(F.col("track_found").isNull(), "not_found")
            .when(F.col("album_id").isNull() | _alive("b_born", "b_died"), "updated")
            .otherwise("rejected"),
        )
        return ca, created, album_births, asg

    rounds = 0
    while deletes:
        rounds += 1
        ca, created, album_births, asg = resolve(album_death, artist_death)
        # Both are used several times below; written once, they keep the plans of a round short.
        moves, created = _stage_all(asg.where(F.col("outcome") == "updated"), created)
        album_births = _album_births(albums, created)
        moves = running(moves, ["track_id"], "request_seq", F.col("request_seq"), "max", "prev_seq", False)
        earlier = moves.select(
            "track_id", F.col("request_seq").alias("prev_seq"), F.col("album_id").alias("prev_album")
        )
        moves = moves.join(earlier, ["track_id", "prev_seq"], "left").withColumn(
            "prev", F.when(F.col("prev_seq").isNull(), F.col("orig_album")).otherwise(F.col("prev_album"))
        )
        album_events = (
            moves.where(F.col("prev").isNotNull()).select(
                F.col("prev").alias("albumid"), "request_seq", F.lit(-1).cast("long").alias("delta"), F.lit(0).alias("is_del")
            )
            .unionByName(moves.where(F.col("album_id").isNotNull()).select(
                F.col("album_id").alias("albumid"), "request_seq", F.lit(1).cast("long").alias("delta"), F.lit(0).alias("is_del")
            ))
            .join(asked_albums, "albumid", "left_semi")
            .unionByName(del_albums)
        )
        new_album_death = _first_clear_delete(
            album_events, "albumid", album_base, album_births.select("albumid", "born")
        ).transform(_stage)
        artist_events = (
            created.where(F.col("artistid").isNotNull()).select(
                "artistid", F.col("born").alias("request_seq"), F.lit(1).cast("long").alias("delta"), F.lit(0).alias("is_del")
            )
            .unionByName(
                album_births.where(F.col("artistid").isNotNull()).join(new_album_death, "albumid").select(
                    "artistid", F.col("died").alias("request_seq"), F.lit(-1).cast("long").alias("delta"), F.lit(0).alias("is_del")
                )
            )
            .join(asked_artists, "artistid", "left_semi")
            .unionByName(del_artists)
        )
        new_artist_death = _first_clear_delete(artist_events, "artistid", artist_base, artist_births).transform(_stage)
        moved = sum(together(
            partial(_changed, album_death, new_album_death, "albumid"),
            partial(_changed, artist_death, new_artist_death, "artistid"),
        ))
        album_death, artist_death = new_album_death, new_artist_death
        if moved == 0:
            break

    ca, created, album_births, asg = resolve(album_death, artist_death)

    def delete_outcome(births: DataFrame, deaths: DataFrame, key: str, arg: str, action: str) -> DataFrame:
        d = reqs.where(F.col("action") == action).join(
            births.select(F.col(key).alias(arg), F.col("born")), arg, "left"
        ).join(deaths.select(F.col(key).alias(arg), "died"), arg, "left")
        outcome = (
            F.when(F.col(arg).isNull() | F.col("born").isNull() | (F.col("born") > F.col("request_seq")), "not_found")
            .when(F.col("died") < F.col("request_seq"), "not_found")
            .when(F.col("died") == F.col("request_seq"), "deleted")
            .otherwise("rejected")
        )
        return d.select("request_seq", "action", outcome.alias("outcome"))

    none_long = F.lit(None).cast("long")
    outcomes = (
        new_artists.select("request_seq", F.lit("create_artist").alias("action"), "outcome",
                           F.col("artistid").alias("new_id"), none_long.alias("trackid"), none_long.alias("albumid"))
        .unionByName(ca.select("request_seq", F.lit("create_album").alias("action"), "outcome",
                               F.when(F.col("outcome") == "inserted", F.col("request_seq") + F.lit(bb)).alias("new_id"),
                               none_long.alias("trackid"), none_long.alias("albumid")))
        .unionByName(asg.select("request_seq", F.lit("add_track_to_album").alias("action"), "outcome",
                                none_long.alias("new_id"), F.col("track_id").alias("trackid"),
                                F.when(F.col("outcome") == "updated", F.col("album_id")).alias("albumid")))
        .unionByName(delete_outcome(album_births, album_death, "albumid", "album_id", "delete_album")
                     .select("*", none_long.alias("new_id"), none_long.alias("trackid"), none_long.alias("albumid")))
        .unionByName(delete_outcome(artist_births, artist_death, "artistid", "artist_id", "delete_artist")
                     .select("*", none_long.alias("new_id"), none_long.alias("trackid"), none_long.alias("albumid")))
    )

    new_artist_rows = new_artists.where(F.col("outcome") == "inserted").select("artistid", "name", "genre")
    final_artists = artists.unionByName(new_artist_rows).join(artist_death, "artistid", "left_anti").select(*artists.columns)
    final_albums = (
        albums.unionByName(created.select(*albums.columns)).join(album_death, "albumid", "left_anti").select(*albums.columns)
    )
    last = _last_update(
        asg.where(F.col("outcome") == "updated").select(F.col("track_id").alias("trackid"), F.col("album_id").alias("albumid"), "request_seq"),
        "trackid", "albumid",
    )
    final_tracks = _set_column(tracks, "trackid", "albumid", last)
    return CatalogResult(outcomes, final_artists, final_albums, final_tracks, rounds)
