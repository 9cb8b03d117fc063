"""Rows without a partner are dropped early, rows with one never."""

from pyspark.sql import functions as F

from taxkin.operators.prefilter import key_bitmap, with_possible_partner


def test_no_partner_is_lost_and_most_others_are_dropped(spark):
    keys = spark.range(0, 200_000, 100).withColumnRenamed("id", "k")
    rows = spark.range(200_000).withColumn("odd.name", F.lit("x"))
    passed = with_possible_partner(rows, F.col("id"), key_bitmap(keys, F.col("k")))
    assert passed.columns == ["id", "odd.name"]
    assert passed.join(keys, F.col("id") == F.col("k")).count() == 2_000
    assert passed.count() < 2_200


def test_a_crowded_bitmap_still_lets_every_partner_through(spark):
    keys = spark.range(100_000)
    bitmap = key_bitmap(keys, F.col("id"), bits=1 << 16)
    assert bitmap.count() == 2
    assert with_possible_partner(keys, F.col("id"), bitmap, bits=1 << 16).count() == 100_000


def test_null_keys_repeated_rows_and_no_keys(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    some = key_bitmap(spark.createDataFrame([(1,), (1,), (None,)], "k long"), F.col("k"))
    assert sorted(str(r.k) for r in with_possible_partner(rows, F.col("k"), some).collect()) == ["1", "1", "None"]
    assert with_possible_partner(rows, F.col("k"), key_bitmap(rows.limit(0), F.col("k"))).count() == 0
