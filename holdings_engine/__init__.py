"""Spark-native analytics for tables of investment holdings.

The library ingests a holdings export, coerces its text measures to numbers,
ranks headquarters cities by market capitalisation, keeps an incremental
geocode cache filled under a request budget, attaches coordinates to every
holding and answers allocation questions by sector, country and city.

Every public operator takes and returns a ``pyspark.sql.DataFrame`` and is
built from Spark's own primitives so that Catalyst can prune, push down and
plan it.  Only the I/O helpers, the jobs and the streaming runners execute
actions.
"""

KEYS = ("City", "State", "Country")
MEASURES = ("Currentprice", "Marketcap", "Ebitda", "Revenuegrowth", "Fulltimeemployees", "Weight")

__all__ = ["KEYS", "MEASURES"]
