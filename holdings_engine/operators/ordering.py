"""Total orders and 1-based positions for ranked outputs.

Text compares by code point (Spark compares UTF-8 bytes, which orders the
same way) and nulls go last in both directions, as pandas sorts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdings_engine.session import checkpoint_dir

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's place within its partition below.
_ROW_BITS = 33


def ascending(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def descending(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def with_position(df: DataFrame, order: list[Column], name: str = "position", small: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """Prepend ``name`` = 1..n in ``order`` (which must be a total order).

    The rows are range-partitioned on the order into ``partitions`` ranges
    (by default ``spark.sql.shuffle.partitions``; Spark samples the keys for
    the boundaries) and sorted within each partition, so every task numbers its
    own slice.  Each partition then adds the row counts of the partitions
    before it, taken from a table with one row per partition, which is the
    only thing broadcast.  No task ever holds more than its range.

    ``small=True`` numbers the rows with one unpartitioned window instead,
    for inputs bounded by construction: a top-k after its limit, or a
    summary with one row per sector or country.
    """
    if small:
        position = F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name)
        return df.select(position, *df.columns)
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("__id", F.monotonically_increasing_id())
        .withColumns(
            {
                "__part": F.shiftright(F.col("__id"), _ROW_BITS),
                "__row": F.col("__id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
            }
        )
    )
    # Both reads below must see one run of the range shuffle, as Spark samples
    # the boundaries afresh for each run: the tagged rows are written once.
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("__part")
        .agg(F.count(F.lit(1)).alias("__n"))
        .select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.select((F.col("__offset") + F.col("__row") + 1).alias(name), *df.columns)


def top_k(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their positions.

    ``orderBy(...).limit(n)`` plans as a per-partition top-k followed by a
    merge of at most n rows per partition, so no full sort or shuffle of the
    input is needed and the window then sees at most n rows.
    """
    return with_position(df.orderBy(*order).limit(n), order, name, small=True)
