"""Declared schemas, keys, references and length limits of every table.

Nothing is inferred: operational tables are read and cast to these types, and the
warehouse tables are written in these shapes.  Column names are lower case.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
B = T.BooleanType()
MONEY = T.DecimalType(10, 2)
DURATION = T.DayTimeIntervalType(T.DayTimeIntervalType.DAY, T.DayTimeIntervalType.SECOND)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A struct of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Operational tables, in load order (parents before children).
OPERATIONAL: dict[str, T.StructType] = {
    "listeners": struct(("userid", L), ("username", S), ("email", S), ("password", S)),
    "artists": struct(("artistid", L), ("name", S), ("genre", S)),
    "albums": struct(("albumid", L), ("title", S), ("artistid", L), ("genre", S), ("releasedate", D)),
    "tracks": struct(
        ("trackid", L), ("title", S), ("artistid", L), ("albumid", L),
        ("playcount", I), ("duration", S), ("releasedate", D),
    ),
    "playlists": struct(("playlistid", L), ("userid", L), ("title", S), ("creationdate", D)),
    "track_likes": struct(("likeid", L), ("userid", L), ("trackid", L)),
    "premium_features": struct(("premium_feature_id", L), ("name", S)),
    "subscription_plans": struct(
        ("subscription_plan_id", L), ("name", S), ("price", MONEY), ("description", S)
    ),
    "payments": struct(
        ("payment_id", L), ("user_id", L), ("amount", MONEY), ("date", D),
        ("subscription_plan_id", L), ("method", S),
    ),
}

# Feeds: tables without a primary key of their own.
FEEDS: dict[str, T.StructType] = {
    "plays": struct(
        ("play_id", L), ("userid", L), ("trackid", L), ("date", D),
        ("playcount", I), ("received_at", T.TimestampType()),
    ),
    "subscriptions": struct(("user_id", L), ("plan_id", L), ("start_date", D), ("end_date", D)),
    "saved_tracks": struct(("save_id", L), ("userid", L), ("trackid", L), ("saved_on", D)),
    "change_requests": struct(
        ("request_seq", L), ("action", S), ("user_id", L), ("track_id", L), ("album_id", L),
        ("artist_id", L), ("playlist_id", L), ("plan_id", L), ("amount", MONEY),
        ("method", S), ("title", S), ("name", S), ("genre", S), ("email", S),
        ("date_arg", D), ("requested_at", T.TimestampType()),
    ),
}

SOURCES: dict[str, T.StructType] = {**OPERATIONAL, **FEEDS}

# Primary key of each operational table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in OPERATIONAL.items()}

# (child table, child column, parent table): every reference between operational tables.
REFERENCES: list[tuple[str, str, str]] = [
    ("albums", "artistid", "artists"),
    ("tracks", "artistid", "artists"),
    ("tracks", "albumid", "albums"),
    ("playlists", "userid", "listeners"),
    ("track_likes", "userid", "listeners"),
    ("track_likes", "trackid", "tracks"),
    ("payments", "user_id", "listeners"),
    ("payments", "subscription_plan_id", "subscription_plans"),
]

# Longest string, in Unicode code points, that each limited column may hold.
LENGTH_LIMITS: list[tuple[str, str, int]] = [
    ("listeners", "username", 255),
    ("listeners", "email", 255),
    ("listeners", "password", 255),
    ("artists", "name", 255),
    ("artists", "genre", 255),
    ("albums", "title", 255),
    ("albums", "genre", 255),
    ("tracks", "title", 255),
    ("playlists", "title", 255),
    ("premium_features", "name", 255),
    ("subscription_plans", "name", 255),
    ("payments", "method", 50),
]

# Warehouse tables, in build order, with the insert-only load key of each.
WAREHOUSE: dict[str, T.StructType] = {
    "dim_user": struct(
        ("userid", L), ("username", S), ("email", S), ("startdate", D), ("enddate", D), ("iscurrent", B)
    ),
    "dim_user_history": struct(
        ("userid", L), ("username", S), ("email", S), ("startdate", D), ("enddate", D), ("iscurrent", B)
    ),
    "dim_artist": struct(("artistid", L), ("name", S), ("genre", S)),
    "dim_album": struct(("albumid", L), ("title", S), ("releasedate", D)),
    "dim_track": struct(
        ("trackid", L), ("title", S), ("playcount", I), ("duration", DURATION),
        ("duration_seconds", L), ("artistid", L),
    ),
    "dim_time": struct(("dateid", I), ("date", D), ("month", I), ("quarter", I), ("year", I), ("day", I)),
    "dim_plan": struct(("subscriptionplanid", L), ("name", S)),
    "fact_streaming": struct(("trackid", L), ("playcount", I), ("listeningtime", L)),
    "fact_subscription": struct(
        ("payment_id", L), ("userid", L), ("startdate", D), ("enddate", D), ("iscurrent", B),
        ("dateid", I), ("subscriptionplanid", L), ("monthlyfee", MONEY),
    ),
    "fact_play": struct(
        ("userid", L), ("trackid", L), ("dateid", I), ("startdate", D),
        ("playcount", L), ("listeningtime", L),
    ),
}

LOAD_KEYS: dict[str, list[str]] = {
    "dim_user": ["userid", "startdate"],
    "dim_user_history": ["userid", "startdate"],
    "dim_artist": ["artistid"],
    "dim_album": ["albumid"],
    "dim_track": ["trackid"],
    "dim_time": ["dateid"],
    "dim_plan": ["subscriptionplanid"],
    "fact_streaming": ["trackid"],
    "fact_subscription": ["payment_id"],
    "fact_play": ["userid", "trackid", "dateid"],
}
