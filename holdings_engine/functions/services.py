"""Reading the JSON answers of the text, place and weather services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdings_engine.functions.replies import is_failure, parse_body


def answer(http_status: Column, body: Column) -> Column:
    """The parsed body, null for a failed request and for text that is not valid JSON."""
    return F.when(~is_failure(http_status), parse_body(body))


def at(parsed: Column, path: str, kind: str = "string") -> Column:
    """The value at a JSON path, null if it is absent or of another kind."""
    return F.try_variant_get(parsed, path, kind)
