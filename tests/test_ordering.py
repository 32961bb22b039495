"""Positions over many partitions equal a plain sort's positions."""

import random

import pytest
from pyspark.sql import functions as F

from holdings_engine.operators.ordering import ascending, descending, top_k, with_position


def _python_positions(rows):
    # Nulls last in both directions, as the library orders them.
    def key(r):
        value, name = r
        return (value is None, -(value or 0), name is None, name or "")

    return [(i + 1, *r) for i, r in enumerate(sorted(rows, key=key))]


def test_positions_are_global_across_partitions(spark):
    random.seed(3)
    rows = [(random.choice([None, *range(40)]), f"n{i:05d}") for i in range(6000)]
    rows += [(7, None), (None, None)]
    df = spark.createDataFrame(rows, "v int, name string").repartition(13)
    got = with_position(df, [descending("v"), ascending("name")]).collect()
    assert len(got) == len(rows)
    assert sorted(tuple(r) for r in got) == _python_positions(rows)


def test_positions_of_empty_and_single_row_inputs(spark):
    empty = spark.createDataFrame([], "v int, name string")
    assert with_position(empty, [ascending("name")]).count() == 0
    one = spark.createDataFrame([(1, "a")], "v int, name string")
    assert [tuple(r) for r in with_position(one, [ascending("name")]).collect()] == [(1, 1, "a")]


def test_small_form_and_top_k_agree(spark):
    rows = [(i % 5, f"n{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "v int, name string")
    order = [descending("v"), ascending("name")]
    wide = with_position(df, order)
    narrow = with_position(df, order, small=True)
    assert sorted(wide.collect()) == sorted(narrow.collect())
    top = top_k(df, order, 10).orderBy("position").collect()
    assert [tuple(r) for r in top] == _python_positions(rows)[:10]
    assert wide.where(F.col("position") <= 10).count() == 10


def test_positions_survive_coalescing_into_one_task(spark):
    rows = [(i % 17, f"n{i:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "v int, name string").repartition(9)
    order = [descending("v"), ascending("name")]
    assert sorted(with_position(df, order).coalesce(1).collect()) == sorted(with_position(df, order).collect())
    assert sorted(tuple(r) for r in with_position(df, order).coalesce(1).collect()) == _python_positions(rows)


def test_positions_with_few_ranges_equal_many(spark):
    rows = [(i % 11, f"n{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "v int, name string")
    order = [descending("v"), ascending("name")]
    assert sorted(with_position(df, order, partitions=2).collect()) == sorted(with_position(df, order, partitions=29).collect())


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_with_a_column_outside_the_order(spark, reuse):
    values = list(range(60_000))
    random.Random(5).shuffle(values)
    df = spark.createDataFrame([(v, f"extra {v}") for v in values], "v int, extra string").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = with_position(df, [ascending("v")])
        assert got.where((F.col("position") != F.col("v") + 1) | (F.col("extra") != F.concat(F.lit("extra "), "v"))).count() == 0
        assert got.select("position").distinct().count() == len(values)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
