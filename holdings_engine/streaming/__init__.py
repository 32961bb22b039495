"""Structured Streaming versions of the enrichment and the summaries.

Holdings arrive as files in a folder; the geocode cache is a static table
read when the query starts.  Every query keeps its progress and aggregation
state in a checkpoint folder, so a restart after a stop resumes where the
last committed micro-batch ended, without losing or repeating input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdings_engine import KEYS
from holdings_engine.functions.numeric import sum0
from holdings_engine.functions.text import location_key, strip_white_space
from holdings_engine.operators import allocation, geocoding
from holdings_engine.operators.enrich import enrich_holdings
from holdings_engine.schemas import LOCATION_SCHEMA
from holdings_engine.session import checkpoint_dir
from holdings_engine.sources.location_cache import add_places, started_with


# Parts that a frequent value is split into before it is de-duplicated.
SALTS = 64


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first.

    By default a micro-batch takes every file that has arrived since the
    last one; ``files_per_trigger`` caps that number, for example to bound
    the size of a batch after a long stop.
    """
    # Spark skips files much older than the newest one seen, seven days by
    # default; a file that was copied late must still be read.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


def _trigger(writer, until_done: bool):
    return writer.trigger(availableNow=True) if until_done else writer.trigger(processingTime="10 seconds")


def append_enriched(stream: DataFrame, locations: DataFrame, sink: str, checkpoint: str,
                    until_done: bool = True) -> StreamingQuery:
    """Enrich each arriving holding against the static cache and append it to ``sink``.

    A stream-static left join needs no state; the Parquet file sink commits
    each micro-batch once through its metadata log.
    """
    writer = enrich_holdings(stream, locations).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    return _run(_trigger(writer, until_done).start(), until_done)


def maintain_result(aggregated: DataFrame, result: str, checkpoint: str,
                    finish: Callable[[DataFrame], DataFrame] | None = None,
                    until_done: bool = True) -> StreamingQuery:
    """Keep ``result`` equal to the current value of a streaming aggregation.

    The aggregation's state lives in the checkpoint; after each micro-batch
    the complete result (optionally reshaped by ``finish``) is written as a new
    version under ``result``, and ``current_result`` reads the newest complete one.
    A re-run batch writes its version again.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        table = finish(batch) if finish else batch
        table.write.mode("overwrite").parquet(f"{result}/version={batch_id:012d}")

    writer = aggregated.writeStream.outputMode("complete").foreachBatch(store)
    writer = writer.option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, until_done).start(), until_done)


def current_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest version that ``maintain_result`` has completed.

    A version counts once Spark has put its success marker next to the data, so a
    reader never meets a table that is still being written.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{result}/version=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    if not found:
        raise FileNotFoundError(f"no complete version under {result}")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))


def sector_summary_stream(stream: DataFrame, locations: DataFrame) -> DataFrame:
    return allocation.sector_summary(enrich_holdings(stream, locations))


def country_summary_stream(stream: DataFrame, locations: DataFrame) -> DataFrame:
    return allocation.country_summary(enrich_holdings(stream, locations))


def headline_increments_stream(stream: DataFrame, locations: DataFrame) -> DataFrame:
    """What moves the headline: each symbol, sector and country the first time
    the stream sees it, and every holding's weight.

    Streaming de-duplication keeps one state entry per distinct value, so a
    micro-batch passes on only the values that are new to the whole stream.
    The weights need no state.
    """
    enriched = enrich_holdings(stream, locations)
    values = F.array(
        *[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in
          (("symbol", "Symbol"), ("sector", "Sector"), ("country", "Country"))]
    )
    firsts = (
        enriched.select("row_id", F.inline(values))
        .where(F.col("value").isNotNull())
        # Most rows can share one country, so values are first thinned out per salt.
        .withColumn("salt", F.pmod(F.col("row_id"), F.lit(SALTS)))
        .dropDuplicates(["kind", "value", "salt"])
        .dropDuplicates(["kind", "value"])
        .select("kind", F.lit(None).cast("double").alias("w"))
    )
    weights = enriched.select(F.lit("weight").alias("kind"), F.col("Weight").alias("w"))
    return firsts.unionByName(weights)


def headline_stream(stream: DataFrame, locations: DataFrame) -> DataFrame:
    """The headline of every holding the stream has delivered, as one streaming row.

    A single-group aggregation over ``headline_increments_stream``: its state
    is one row of running counts and the weight total, updated from each
    micro-batch's new values alone, and kept exactly once by the checkpoint.
    """
    increments = headline_increments_stream(stream, locations)
    return increments.agg(
        F.count_if(F.col("kind") == "symbol").alias("total_companies"),
        F.count_if(F.col("kind") == "sector").alias("total_sectors"),
        F.count_if(F.col("kind") == "country").alias("total_countries"),
        sum0("w").alias("total_weight"),
    )


def places_by_key(holdings: DataFrame) -> DataFrame:
    """Every headquarters place of the holdings with the key that it is looked up by."""
    places = holdings.select(*KEYS).distinct()
    return places.withColumn("full_location", strip_white_space(location_key(*[F.col(k) for k in KEYS])))


def place_of_key(key: str = "full_location") -> list:
    """``City, State, Country`` as a lookup key names them; a key of other than three parts is all city."""
    parts = F.split(key, ", ")
    named = F.size(parts) == 3
    city, state, country = (F.when(named & (parts[k] != ""), parts[k]) for k in range(3))
    return [F.when(named, city).otherwise(F.col(key)).alias("City"), state.alias("State"), country.alias("Country")]


def fill_shared_cache(replies: DataFrame, cache_path: str, checkpoint: str, holdings: DataFrame | None = None,
                      until_done: bool = True) -> StreamingQuery:
    """Add places to the shared geocode cache as the geocoder's answers arrive.

    An answer counts when its status is present and below 400 and its body has coordinates, however late it comes:
    the query keeps no time-based state.  It adds every headquarters place of ``holdings`` that its key stands for, or
    without holdings the place that the key names.  Keys that the cache started with add nothing.  Since a place is added
    once whoever finds it, other writers may run at the same time, and a micro-batch that is repeated after a
    stop changes nothing.
    """
    spark = replies.sparkSession
    checkpoint_dir(spark)
    places = places_by_key(holdings).checkpoint() if holdings is not None else None

    def add(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        good = batch.where(F.col("http_status").isNotNull() & (F.col("http_status") < 400))
        answers = geocoding.parse_replies(good)
        # The batch's few keys are looked for in the cache, not the cache's in the batch.
        known = started_with(session, cache_path).select("full_location").join(answers, "full_location", "left_semi").distinct()
        found = answers.join(known, "full_location", "left_anti")
        if places is None:
            found = found.select(*place_of_key(), "full_location", "lat", "lon")
        else:
            found = found.join(places, "full_location").select([f.name for f in LOCATION_SCHEMA.fields])
        add_places(session, found, cache_path)

    writer = replies.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _run(_trigger(writer, until_done).start(), until_done)


def append_rows(stream: DataFrame, sink: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Append a stateless stream to a Parquet sink with exactly-once commits."""
    writer = stream.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", sink)
    return _run(_trigger(writer, until_done).start(), until_done)
