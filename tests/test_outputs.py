"""Outputs without a fixed SQL form, checked by round trip and against direct computation."""

import json

from pyspark.sql import functions as F

from holdings_engine.operators import drilldown
from holdings_engine.plans import dashboard, portfolio
from tests.oracle import differences, tables_dir


def test_city_points_round_trip_to_the_exposure_coordinates(spark):
    folder = tables_dir("sf0.01")
    exposure = {r.position: (r.lon, r.lat) for r in portfolio.city_exposure(spark, folder).collect()}
    points = portfolio.city_points(spark, folder).collect()
    assert len(points) == len(exposure) > 0
    for point in points:
        geometry = json.loads(point.geometry)
        assert geometry["type"] == "Point"
        assert tuple(geometry["coordinates"]) == exposure[point.position]


def test_dashboard_panels_equal_the_questions_over_the_tables(spark):
    folder = tables_dir("sf0.01")
    panels = {r.panel: (r.rows, r.path) for r in dashboard.dashboard_refresh(spark, folder).collect()}
    direct = {
        "headline": portfolio.headline_metrics(spark, folder),
        "sector_rank_weight": portfolio.sector_rank_weight(spark, folder),
        "country_ranking": portfolio.country_ranking(spark, folder),
        "facet_countries": portfolio.facet_countries(spark, folder),
        "facet_sectors": drilldown.facet_values(portfolio.enriched_rows(spark, folder), "Sector"),
        "city_exposure": portfolio.city_exposure(spark, folder),
        "city_points": portfolio.city_points(spark, folder),
        "city_centre": portfolio.city_centre(spark, folder),
    }
    for name, expected in direct.items():
        rows, path = panels[name]
        stored = spark.read.parquet(path).select(*expected.columns).collect()
        assert rows == len(stored), name
        assert differences(stored, expected.collect()) == [], name
    assert spark.read.parquet(panels["headline"][1]).where(F.col("total_companies") > 0).count() == 1
