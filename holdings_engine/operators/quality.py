"""Data-quality checks on the raw holdings and the geocode cache."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdings_engine import KEYS, MEASURES
from holdings_engine.functions.numeric import to_number
from holdings_engine.sources.csv_files import MISSING_TOKENS


def numeric_coercion_failures(holdings: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per measure: null texts, texts that parse and texts that do not.

    One aggregation pass counts all measures at once; the single result
    row is then unpivoted to one row per measure.
    """
    counts = []
    for m in measures:
        number = to_number(holdings, m)
        counts += [
            F.count_if(F.col(m).isNull()).alias(f"{m}__null"),
            F.count_if(number.isNotNull()).alias(f"{m}__parsed"),
            F.count_if(F.col(m).isNotNull() & number.isNull()).alias(f"{m}__bad"),
        ]
    row = holdings.agg(*counts)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.col(f"{m}__null").alias("null_values"),
                F.col(f"{m}__parsed").alias("parsed_values"),
                F.col(f"{m}__bad").alias("bad_values"),
            )
            for m in measures
        ]
    )
    return row.select(F.inline(entries))


def duplicate_symbols(holdings: DataFrame) -> DataFrame:
    """Non-null symbols on two or more holdings lines, compared exactly."""
    return (
        holdings.where(F.col("Symbol").isNotNull())
        .groupBy("Symbol")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") >= 2)
    )


def cache_duplicate_keys(locations: DataFrame) -> DataFrame:
    """Places cached more than once, with their count of distinct coordinate pairs.

    A null coordinate is a value of its own: the pair is counted as a
    struct, which is never null itself.
    """
    return (
        locations.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("cache_rows"),
            F.count_distinct(F.struct("lat", "lon")).alias("coordinate_pairs"),
        )
        .where(F.col("cache_rows") >= 2)
    )


def enrich_fanout(holdings: DataFrame, locations: DataFrame) -> DataFrame:
    """Holdings matched by two or more cache rows, and how many match.

    The cache is first reduced to its repeated places, so the join with the
    holdings only carries those few keys.
    """
    repeated = (
        locations.groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") >= 2)
        .select(*[F.col(k).alias(f"__loc_{k}") for k in KEYS], "matches")
    )
    keys = holdings.select("row_id", *KEYS)
    condition = [keys[k].eqNullSafe(repeated[f"__loc_{k}"]) for k in KEYS]
    return keys.join(repeated, condition, "inner").select("row_id", "matches")


def faulty_lines(holdings: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """The holdings lines that lose a measure as a number or repeat an earlier line, with their ``reasons``.

    A measure is lost when its text is neither a number nor one of the usual spellings of a missing value.  Lines
    are compared by a SHA-256 of all columns but ``row_id``, so a group of repeated lines costs one row per task.
    """
    # The length in front of each text keeps neighbouring columns and nulls apart.
    parts = [F.col(f"`{c}`").cast("string") for c in holdings.columns if c != "row_id"]
    line = F.sha2(F.concat(*(F.coalesce(F.concat(F.length(p), F.lit(":"), p), F.lit("-")) for p in parts)), 256)
    firsts = holdings.groupBy(line.alias("line")).agg(F.min("row_id").alias("row_id"))
    firsts = firsts.select("row_id", F.lit(True).alias("__first"))
    lost = [
        F.when(~F.col(m).isin(*MISSING_TOKENS) & to_number(holdings, m).isNull(), F.lit(m)) for m in measures
    ]
    repeated = F.when(F.col("__first").isNull(), F.lit("repeated"))
    judged = holdings.join(firsts, "row_id", "left").withColumn("reasons", F.concat_ws(", ", *lost, repeated))
    return judged.where("reasons <> ''").select(*holdings.columns, "reasons")
