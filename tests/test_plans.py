"""Physical plan shapes that keep the queries cheap at scale."""

from holdings_engine.plans import geocode, portfolio
from tests.oracle import tables_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_a_small_cache(spark):
    plan = plan_text(portfolio.sector_summary(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_top_cities_is_a_top_k_over_four_columns(spark):
    df = portfolio.top_cities(spark, tables_dir("sf0.01"))
    plan = plan_text(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<Marketcap:string,City:string,State:string,Country:string>" in plan


def test_sector_filter_reaches_the_scan(spark):
    plan = plan_text(portfolio.city_exposure_sector(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(Sector), EqualTo(Sector,Machinery)]" in plan


def test_no_python_in_the_batch_queries(spark):
    folder = tables_dir("sf0.01")
    for query in (portfolio.number_labels, portfolio.company_profiles_all, portfolio.enrich_holdings,
                  geocode.geocode_budget, portfolio.numeric_coercion_failures):
        plan = plan_text(query(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan, query.__name__


def test_per_sector_top_cities_limit_before_the_shuffle(spark):
    plan = plan_text(portfolio.city_exposure_all_sectors(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_symbol_pick_list_is_numbered_across_ranges(spark):
    plan = plan_text(portfolio.facet_symbols(spark, tables_dir("sf0.01")))
    # The only single-partition exchange carries the per-range counts, one row per range.
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) == 1
    assert "__part" in plan.split("SinglePartition")[1].splitlines()[1]


def test_company_cards_join_no_locations_and_sort_no_groups(spark):
    plan = plan_text(portfolio.company_profiles_all(spark, tables_dir("sf0.01")))
    assert "SortAggregate" not in plan
    assert "locations.parquet" not in plan


def test_reconciliation_scans_holdings_once(spark):
    plan = plan_text(portfolio.allocation_reconciliation(spark, tables_dir("sf0.01")))
    assert plan.count("holdings.parquet") == 1
