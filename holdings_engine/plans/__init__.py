"""Query plans over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder that holds
``holdings.parquet``, ``locations.parquet`` and ``geocode_replies.parquet``,
and returns the lazy result DataFrame of one question.
"""
