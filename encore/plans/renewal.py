"""Renewal prediction over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import renewal
from encore.sources.tables import SourceTables


def predict_renewal(spark: SparkSession, folder: str) -> DataFrame:
    """For every listener whose latest coverage may still be renewed, the probability that it is.

    Trains a logistic regression on the payment history of ``folder`` (see
    ``encore.operators.renewal``) and scores the latest coverage of each listener whose outcome is open.
    """
    src = SourceTables(spark, folder)
    predictions, _ = renewal.predict_renewal(src["payments"], src["subscription_plans"], src["listeners"], src["plays"])
    return predictions
