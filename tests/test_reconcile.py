"""Reconciliation labels on made-up rule results: presence from the join, NULL keys matched, NULL measures as 0."""

import datetime as dt

D = dt.date(2026, 10, 15)


def test_repeated_keys_multiply_without_a_full_outer_join(spark):
    from opslens.operators import compare

    # Made-up sides: one key repeated 30 times on the left and 20 on the right, plus one-sided keys.
    left = spark.createDataFrame([("hot", i) for i in range(30)] + [("l", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("hot", i) for i in range(20)] + [("r", 1), (None, 3)], "k string, v int")
    aligned = compare.align(left, right, ["k"])
    counts = {(r["k"], r["presence"]): r["n"] for r in aligned.groupBy("k", "presence").count().withColumnRenamed("count", "n").collect()}
    assert counts == {("hot", "both"): 600, ("l", "left_only"): 1, ("r", "right_only"): 1, (None, "both"): 1}
    plan = aligned._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan
