"""Will a paying listener pay again once the coverage they bought runs out?

Every dated payment of a listener with a known coverage end is one example.  Its label
is whether the listener's next payment (on a later day) comes no later than
``GRACE_DAYS`` after the coverage end.  Renewed or not, it is labelled only once that
moment lies within the payment days of the data: labelling early renewals before would
leave out those who do not renew.  The prediction is made at the end of the payment day,
and its features use nothing later:

* months bought (amount over monthly price) and the price;
* payments before this one, and days since the first payment;
* plays in the last ``RECENT_DAYS`` up to the payment day.

Per-listener sequences (next payment day, payments so far, plays in a window) are
running aggregates over one row per listener and day, computed with the two-level scan
of ``encore.operators.scan`` so a listener with very many payments or plays is spread
over many tasks.  The model is Spark ML logistic regression on standardised features,
trained on all labelled examples, and scores coverages whose outcome is still open.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.dimensions import payment_coverage
from encore.operators.scan import running
from encore.operators.spread import spread
from encore.sources.store import fresh_folder, materialize

GRACE_DAYS = 30
RECENT_DAYS = 30
FEATURES = ["months", "price", "prior_payments", "tenure_days", "recent_plays"]

# Width, in days, of the buckets of the per-listener scans.
DAY_BUCKET = 64


def _day(col: str) -> F.Column:
    return F.unix_date(col).cast("long")


def renewal_examples(payments: DataFrame, plans: DataFrame, listeners: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per dated payment of a listener with a coverage end: features and label.

    ``is_open`` marks those that may still go either way.
    """
    known = listeners.select(F.col("userid").alias("user_id"))
    cov = (
        payment_coverage(payments, plans)
        .where(F.col("date").isNotNull() & F.col("enddate").isNotNull())
        .join(known, "user_id", "left_semi")
    )
    days = (
        payments.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("d", _day("date"))
    )
    days = running(days, ["user_id"], "d", F.col("d"), "min", "next_day", False, following=True, width=DAY_BUCKET)
    days = running(days, ["user_id"], "d", F.col("n"), "sum", "prior", False, width=DAY_BUCKET)
    first = days.groupBy("user_id").agg(F.min("d").alias("first_day"))
    last_day = payments.agg(F.max(_day("date"))).first()[0]

    # Plays in (day - RECENT_DAYS, day]: running play totals per listener and day, read
    # at the two edges of each window.
    play_days = spread(plays.select(F.col("userid").alias("user_id"), _day("date").alias("d")), "user_id", "d")
    play_days = play_days.groupBy("user_id", "d").agg(F.count(F.lit(1)).alias("plays"))
    edges = cov.select("user_id", _day("date").alias("d")).unionByName(
        cov.select("user_id", (_day("date") - RECENT_DAYS).alias("d"))
    ).distinct()
    points = play_days.join(edges.withColumn("edge", F.lit(True)), ["user_id", "d"], "full_outer")
    totals = running(
        points, ["user_id"], "d", F.coalesce(F.col("plays"), F.lit(0)), "sum", "upto", True, width=DAY_BUCKET
    ).where(F.col("edge")).select("user_id", "d", F.coalesce("upto", F.lit(0)).alias("upto"))
    hi = totals.withColumnRenamed("upto", "hi")
    lo = totals.withColumn("d", F.col("d") + RECENT_DAYS).withColumnRenamed("upto", "lo")

    ex = (
        spread(cov.withColumn("d", _day("date")).withColumn("end_day", _day("enddate")), "user_id", "d")
        .join(days.select("user_id", "d", "next_day", "prior"), ["user_id", "d"], "left")
        .join(hi, ["user_id", "d"], "left")
        .join(lo, ["user_id", "d"], "left")
        .join(first, "user_id", "left")
        .withColumn("last_day", F.lit(last_day).cast("long"))
    )
    renewed = F.col("next_day").isNotNull() & (F.col("next_day") <= F.col("end_day") + GRACE_DAYS)
    closed = F.col("end_day") + GRACE_DAYS <= F.col("last_day")
    return ex.select(
        "payment_id", F.col("user_id").alias("userid"), "date", "enddate",
        (F.col("amount") / F.col("price")).cast("double").alias("months"),
        F.col("price").cast("double").alias("price"),
        F.coalesce("prior", F.lit(0)).cast("double").alias("prior_payments"),
        (F.col("d") - F.col("first_day")).cast("double").alias("tenure_days"),
        (F.coalesce("hi", F.lit(0)) - F.coalesce("lo", F.lit(0))).cast("double").alias("recent_plays"),
        F.when(closed, renewed.cast("double")).alias("label"),
        (~closed & ~renewed).alias("is_open"),
    )


def fit_renewal(examples: DataFrame, folder: str | None = None) -> PipelineModel:
    """Logistic regression on standardised features (log-scaled counts).

    The fitted model is saved to ``folder`` (default: a fresh folder under the work root)
    and loaded back, which is the model a scoring job would use.  The loaded model also
    carries no training summary, whose reference to the session cannot travel to tasks.
    """
    logged = _logged(examples)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    fitted = pipeline.fit(logged.where(F.col("label").isNotNull()))
    target = folder or fresh_folder(examples.sparkSession, "renewal-model")
    fitted.write().save(target)
    return PipelineModel.load(target)


def _logged(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("prior_payments", F.log1p("prior_payments"))
        .withColumn("recent_plays", F.log1p("recent_plays"))
        .withColumn("tenure_days", F.log1p(F.greatest("tenure_days", F.lit(0.0))))
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Examples with ``renewal_probability`` (probability of the renewal class)."""
    scored = model.transform(_logged(examples))
    return scored.withColumn("renewal_probability", vector_to_array("probability")[1]).drop(
        "raw", "features", "rawPrediction", "probability", "prediction"
    )


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the labelled, scored examples."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="renewal_probability", labelCol="label")
    return float(evaluator.evaluate(scored.where(F.col("label").isNotNull())))


def predict_renewal(
    payments: DataFrame, plans: DataFrame, listeners: DataFrame, plays: DataFrame
) -> tuple[DataFrame, PipelineModel]:
    """Train on the settled examples and score listeners whose latest coverage is still open.

    Returns (predictions, model); predictions hold one row per such listener: userid,
    payment_id, date, enddate, renewal_probability, will_renew.
    """
    # Written once to the shared work folder: training reads the examples several times.
    examples = materialize(renewal_examples(payments, plans, listeners, plays), "renewal-examples")
    model = fit_renewal(examples)
    latest = examples.groupBy("userid").agg(F.max_by("payment_id", F.struct("date", "payment_id")).alias("payment_id"))
    current = examples.where("is_open").join(latest, ["userid", "payment_id"], "left_semi")
    scored = score(model, current)
    return scored.select(
        "userid", "payment_id", "date", "enddate", "renewal_probability",
        (F.col("renewal_probability") >= 0.5).alias("will_renew"),
    ), model
