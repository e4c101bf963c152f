"""Integrity audits and subscription views over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audits
from encore.operators import subscriptions as subs
from encore.operators.dimensions import DEFAULT_AS_OF
from encore.plans.star import WAREHOUSE_TABLES, Star
from encore.schemas import OPERATIONAL
from encore.sources.tables import SourceTables


def _operational(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    src = SourceTables(spark, folder)
    return {name: src[name] for name in OPERATIONAL}


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys of the nine operational tables."""
    return audits.audit_primary_keys(_operational(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose reference names no parent row."""
    return audits.audit_foreign_keys(_operational(spark, folder))


def audit_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Strings longer than their column allows."""
    return audits.audit_column_limits(_operational(spark, folder))


def audit_warehouse_keys(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Key audit of the warehouse as built from ``folder`` (see ``plans.warehouse`` for a
    stored warehouse: ``audits.audit_warehouse_keys(read_warehouse(...))``)."""
    star = Star(spark, folder, as_of)
    return audits.audit_warehouse_keys({name: star[name] for name in WAREHOUSE_TABLES})


def subscription_status(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every listener's subscription status on ``as_of``."""
    src = SourceTables(spark, folder)
    return subs.subscription_status(src["listeners"], src["subscriptions"], as_of)


def subscription_coverage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's subscription periods merged into continuous spans."""
    src = SourceTables(spark, folder)
    return subs.coverage_spans(src["subscriptions"], src["listeners"])
