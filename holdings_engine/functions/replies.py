"""Parsing geocoder reply bodies.

A good body is ``{"results": [{"geometry": {"location": {"lat": .., "lng": ..}}}, ..]}``
and the first result is the answer.  Bodies are parsed strictly with
``try_parse_json`` into a VARIANT, which is null for truncated or otherwise
invalid JSON (``from_json`` would return partial structs instead), and the
coordinates count only when they are JSON numbers, not numeric strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_LOCATION = "$.results[0].geometry.location"
# Variant type names of JSON numbers.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

OK, EMPTY, MALFORMED, FAILURE = "ok", "empty", "malformed", "failure"


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, null when it is null or not valid JSON."""
    return F.call_function("try_parse_json", body)


def _variant_at(variant: Column, path: str) -> Column:
    return F.call_function("variant_get", variant, F.lit(path), F.lit("variant"))


def _variant_type(variant: Column, path: str) -> Column:
    return F.call_function("schema_of_variant", _variant_at(variant, path))


def _number_at(variant: Column, path: str) -> Column:
    return F.call_function("variant_get", variant, F.lit(path), F.lit("double"))


def first_coordinates(variant: Column) -> Column:
    """``struct(lat, lon)`` of the first result, null unless both are JSON numbers."""
    lat_ok = _variant_type(variant, FIRST_LOCATION + ".lat").rlike(NUMERIC_VARIANT)
    lng_ok = _variant_type(variant, FIRST_LOCATION + ".lng").rlike(NUMERIC_VARIANT)
    return F.when(
        lat_ok & lng_ok,
        F.struct(
            _number_at(variant, FIRST_LOCATION + ".lat").alias("lat"),
            _number_at(variant, FIRST_LOCATION + ".lng").alias("lon"),
        ),
    )


def body_kind(variant: Column, coordinates: Column) -> Column:
    """``ok``, ``empty`` (results absent, null or an empty array) or ``malformed``.

    A body that is not JSON at all is malformed.  The HTTP status is judged
    separately by the caller.
    """
    results_type = _variant_type(variant, "$.results")
    first = _variant_at(variant, "$.results[0]")
    empty = variant.isNotNull() & (
        results_type.isNull() | (results_type == "VOID") | (results_type.startswith("ARRAY") & first.isNull())
    )
    return F.when(coordinates.isNotNull(), F.lit(OK)).when(empty, F.lit(EMPTY)).otherwise(F.lit(MALFORMED))


def is_failure(http_status: Column) -> Column:
    """No reply, a failed connection (null status) or an HTTP error status."""
    return http_status.isNull() | (http_status >= 400)
