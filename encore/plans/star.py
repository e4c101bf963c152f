"""The star schema built lazily from one folder of source tables.

``Star(spark, folder, as_of)`` exposes every warehouse table as a lazy DataFrame; nothing
runs until an action.  The module-level functions take ``(spark, folder)`` and return one
table each, so a scheduler or a notebook can run any single piece.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from encore.operators import dimensions as dims
from encore.operators import facts
from encore.sources.tables import SourceTables


class Star:
    """Every warehouse table of one set of sources, as lazy DataFrames.

    ``origin`` fixes the day whose ``dateid`` is 1; by default the first calendar day.
    A warehouse that already holds a calendar passes its origin so ids stay stable.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, as_of=dims.DEFAULT_AS_OF,
        sources: SourceTables | None = None, origin=None,
    ):
        self.spark = spark
        self.src = sources or SourceTables(spark, folder)
        self.as_of = as_of
        self.origin = origin

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dims.dim_user(self.src["listeners"], self.src["payments"], self.src["subscription_plans"], self.as_of)

    @cached_property
    def dim_user_history(self) -> DataFrame:
        return dims.dim_user_history(
            self.src["listeners"], self.src["payments"], self.src["subscription_plans"], self.as_of
        )

    @cached_property
    def dim_artist(self) -> DataFrame:
        return dims.dim_artist(self.src["artists"])

    @cached_property
    def dim_album(self) -> DataFrame:
        return dims.dim_album(self.src["albums"])

    @cached_property
    def dim_track(self) -> DataFrame:
        return dims.dim_track(self.src["tracks"])

    @cached_property
    def calendar_bounds(self) -> DataFrame:
        return dims.calendar_bounds(self.src["tracks"], self.src["payments"], self.src["plays"])

    @cached_property
    def dim_time(self) -> DataFrame:
        return dims.dim_time(self.calendar_bounds, self.origin)

    @cached_property
    def dim_plan(self) -> DataFrame:
        return dims.dim_plan(self.src["subscription_plans"])

    @cached_property
    def fact_streaming(self) -> DataFrame:
        return facts.fact_streaming(self.src["tracks"])

    @cached_property
    def fact_subscription(self) -> DataFrame:
        return facts.fact_subscription(
            self.src["payments"], self.src["listeners"], self.src["subscription_plans"], self.dim_time, self.as_of
        )

    @cached_property
    def priced_subscriptions(self) -> DataFrame:
        """fact_subscription without the calendar day id, for reports keyed on the date."""
        return facts.fact_subscription(
            self.src["payments"], self.src["listeners"], self.src["subscription_plans"], None, self.as_of
        )

    @cached_property
    def daily_plays(self) -> DataFrame:
        return facts.daily_plays(self.src["plays"], self.src["tracks"])

    @cached_property
    def fact_play(self) -> DataFrame:
        return facts.fact_play(self.src["plays"], self.src["tracks"], self.dim_user_history, self.dim_time)

    @cached_property
    def versioned_plays(self) -> DataFrame:
        """Daily plays with the user version in force, without the calendar join."""
        return facts.with_version(self.daily_plays, self.dim_user_history)

    @cached_property
    def known_track_plays(self) -> DataFrame:
        """Raw plays of tracks present in the track table (repeats included)."""
        return facts.of_known_tracks(self.src["plays"], self.src["tracks"])


WAREHOUSE_TABLES = [
    "dim_user", "dim_user_history", "dim_artist", "dim_album", "dim_track",
    "dim_time", "dim_plan", "fact_streaming", "fact_subscription", "fact_play",
]


def first_payment_date(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest payment date per paying user id."""
    return dims.first_payment_date(SourceTables(spark, folder)["payments"])


def last_known_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Latest date, and last known amount and plan, of every paying user."""
    return dims.last_known_payment_terms(SourceTables(spark, folder)["payments"])


def latest_payment(spark: SparkSession, folder: str) -> DataFrame:
    """The latest payment row per paying user id."""
    return dims.latest_payment(SourceTables(spark, folder)["payments"])


def payment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment with its plan price and coverage end."""
    src = SourceTables(spark, folder)
    return dims.payment_coverage(src["payments"], src["subscription_plans"])


def subscription_term(spark: SparkSession, folder: str, as_of=dims.DEFAULT_AS_OF) -> DataFrame:
    """One calendar month of cover per dated payment, and whether it still runs."""
    return facts.subscription_term(SourceTables(spark, folder)["payments"], as_of)


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension (latest payment's coverage per listener)."""
    return Star(spark, folder).dim_user


def dim_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned user dimension (one version per payment day)."""
    return Star(spark, folder).dim_user_history


def dim_artist(spark: SparkSession, folder: str) -> DataFrame:
    """The artist dimension."""
    return Star(spark, folder).dim_artist


def dim_album(spark: SparkSession, folder: str) -> DataFrame:
    """The album dimension."""
    return Star(spark, folder).dim_album


def dim_track(spark: SparkSession, folder: str) -> DataFrame:
    """The track dimension with parsed durations."""
    return Star(spark, folder).dim_track


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day the calendar covers."""
    return Star(spark, folder).calendar_bounds


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension."""
    return Star(spark, folder).dim_time


def dim_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The plan lookup."""
    return Star(spark, folder).dim_plan


def fact_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime listening seconds per track."""
    return Star(spark, folder).fact_streaming


def fact_subscription(spark: SparkSession, folder: str) -> DataFrame:
    """One priced fact row per dated payment of a listener."""
    return Star(spark, folder).fact_subscription


def fact_play(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays per user and track with the user version in force."""
    return Star(spark, folder).fact_play
