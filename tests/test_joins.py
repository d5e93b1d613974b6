"""The salted branch of lookup_join returns what the broadcast branch does."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsort.operators.joins import lookup_join, split_join


def test_salted_join_equals_broadcast_join(spark):
    # A made-up hot key: most fact rows share key 0.
    facts = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 50).alias("k"))
    table = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    for how in ("inner", "left", "left_anti", "left_semi"):
        small = lookup_join(facts, table, ["k"], how)
        salted = lookup_join(facts, table, ["k"], how, max_broadcast_rows=0, salt_buckets=8)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, salted.collect())), how


def test_split_join_ships_heavy_rows_and_shuffles_the_others(spark):
    facts = spark.range(3000).select("id", F.when(F.col("id") % 10 < 8, F.col("id") % 3).when(F.col("id") % 100 != 99, F.col("id") % 60).alias("k"))
    table = spark.range(50).select(F.col("id").alias("k"), (-F.col("id")).cast("double").alias("w"))
    whole = sorted(map(str, facts.join(table, "k", "left").collect()))
    for heavy in (0, 7, 100):
        assert sorted(map(str, split_join(facts, table, ["k"], F.col("w"), heavy).collect())) == whole, heavy


def test_split_join_never_broadcasts_the_other_rows(spark, capsys):
    facts, table = spark.range(300).select("id", (F.col("id") % 60).alias("k")), spark.range(50).withColumnRenamed("id", "k")
    for heavy, sent in ((0, 0), (7, 2)):
        split_join(facts, table, ["k"], -F.col("k").cast("double"), heavy).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and plan.count("BroadcastExchange") == sent, heavy
