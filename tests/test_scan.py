"""Two-level running aggregates equal the one-level window, hot keys included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.scan import running


@pytest.mark.parametrize("op", ["sum", "max", "min"])
@pytest.mark.parametrize("include_current,following", [(True, False), (False, False), (False, True), (True, True)])
def test_running_equals_window(spark, op, include_current, following):
    rng = random.Random(7)
    # made-up rows: key 0 holds most of them, values include NULLs
    rows = [(0 if rng.random() < 0.7 else rng.randrange(1, 5), seq, rng.choice([None, rng.randrange(-50, 50)])) for seq in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = running(df, ["k"], "seq", F.col("v"), op, "out", include_current, following, width=16)
    order = F.col("seq").desc() if following else F.col("seq").asc()
    frame = Window.partitionBy("k").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    want = df.withColumn("out", getattr(F, op)("v").over(frame))
    assert sorted(got.collect()) == sorted(want.collect())
