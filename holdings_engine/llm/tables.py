"""Reading text tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdings_engine.session import checkpoint_dir

# Short rows, such as pairs of ids, that one task takes, and the tasks that even the smallest table may keep.
TASK_ROWS, LEAST_TASKS = 25_000, 6


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs only the tasks that it ran.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def dealt(df: DataFrame, rows: int | None) -> DataFrame:
    """The same rows, in no more tasks than so many short rows need; None leaves the tasks as they are.

    The session's number of shuffle partitions suits its largest tables.  Each task writes files and log entries of
    its own, so repeated joins of short tables would fill the disk with those.
    """
    return df if rows is None else df.coalesce(max(LEAST_TASKS, -(-rows // TASK_ROWS)))


def looked_up(df: DataFrame, rows: int) -> DataFrame:
    """A table of so many short rows for the right side of a join: sent to every task if one task could hold it."""
    return F.broadcast(dealt(df, rows)) if rows <= TASK_ROWS else dealt(df, rows)


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Only the id and the text, under fixed names, so that no other column can clash.

    With ``carry``, all other columns follow as the struct ``rest``.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (doc_id, text)]
    rest = [F.struct(*rest, F.lit(None).cast("byte").alias("none")).alias("rest")] if carry else []
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), *rest)


def with_fields(schema: str, rows: DataFrame, *names: str) -> StructType:
    """The schema, followed by columns of ``rows`` if they are there."""
    return StructType(StructType.fromDDL(schema).fields + [rows.schema[n] for n in names if n in rows.columns])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep_rows(docs: DataFrame, kept: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``kept``; rows without an id stay, as no result names them."""
    named = docs.join(kept.select(F.col("doc_id").alias(doc_id)), doc_id, "left_semi").select(docs.columns)
    return named.unionByName(docs.where(F.col(doc_id).isNull()))
