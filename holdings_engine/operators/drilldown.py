"""Company drill-down: pick lists, company cards and display labels.

A widget choice is a function argument that must match exactly (null never
matches); for the country, ``None`` stands for the "all" entry.  Optional columns are detected in the schema while the plan is
built, so a card can be drawn from an enriched table that lacks the name,
summary, growth, billions or state columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdings_engine.functions.labels import with_labels
from holdings_engine.functions.numeric import to_number
from holdings_engine.functions.text import hq_label, name_label, sector_label, summary_text
from holdings_engine.operators.ordering import ascending, with_position

CARD_COLUMNS = (
    "Symbol",
    "name_label",
    "sector_label",
    "hq_label",
    "weight_label",
    "marketcap_label",
    "growth_label",
    "summary",
)


def filter_choices(df: DataFrame, **choices: str | None) -> DataFrame:
    """Keep rows whose columns equal the given choices.

    Only the country has an "all" entry: ``None`` there skips its filter, and
    for any other column it matches nothing.
    """
    for column, value in choices.items():
        if value is not None or column != "Country":
            df = df.where(F.col(column) == F.lit(value))
    return df


def facet_values(df: DataFrame, column: str, **choices: str | None) -> DataFrame:
    """Sorted distinct non-null values of ``column`` after the choices, with positions."""
    values = filter_choices(df, **choices).where(F.col(column).isNotNull()).select(column).distinct()
    return with_position(values, [ascending(column)])


def first_value(df: DataFrame, column: str, **choices: str | None) -> str | None:
    """The smallest non-null value of ``column`` after the choices (position 1 of
    ``facet_values``), from a partial ``min`` aggregate; one scalar to the caller."""
    return filter_choices(df, **choices).agg(F.min(column).alias("first")).first()["first"]


def busiest_value(df: DataFrame, column: str, **choices: str | None) -> str | None:
    """The non-null value of ``column`` on most rows, ties to the smaller text.

    Used to pick a default selection; returns one scalar to the caller.
    """
    counts = filter_choices(df, **choices).where(F.col(column).isNotNull()).groupBy(column).count()
    first = counts.orderBy(F.col("count").desc(), ascending(column)).limit(1).collect()
    return first[0][column] if first else None


def _optional(df: DataFrame, name: str) -> Column | None:
    return F.col(name) if name in df.columns else None


def with_card_labels(rows: DataFrame) -> DataFrame:
    """Add the labels of a company card to each row.

    Name falls back to the symbol, summary to a default text and the state
    to empty text when their columns are absent or null.  Without
    ``MarketcapBillions`` the raw market cap is shown in scientific form,
    and without ``Revenuegrowth`` there is no growth label.
    """
    labelled = rows.withColumns(
        {
            "name_label": name_label(_optional(rows, "Longname"), F.col("Symbol")),
            "sector_label": sector_label(F.col("Sector"), F.col("Industry")),
            "hq_label": hq_label(F.col("City"), _optional(rows, "State"), F.col("Country")),
            "summary": summary_text(_optional(rows, "Longbusinesssummary")),
        }
    )
    labels = {"weight_label": ("fixed2", F.col("Weight"))}
    if "MarketcapBillions" in rows.columns:
        labels["marketcap_label"] = ("fixed2", F.col("MarketcapBillions"))
    else:
        labels["marketcap_label"] = ("scientific2", F.col("Marketcap"))
    if "Revenuegrowth" in rows.columns:
        labels["growth_label"] = ("percent2", F.col("Revenuegrowth"))
    labelled = with_labels(labelled, labels)
    if "Revenuegrowth" not in rows.columns:
        labelled = labelled.withColumn("growth_label", F.lit(None).cast("string"))
    return labelled


def _card_inputs(df: DataFrame) -> list[str]:
    wanted = (
        "row_id", "Symbol", "Longname", "Sector", "Industry", "City", "State", "Country",
        "Weight", "MarketcapBillions", "Marketcap", "Revenuegrowth", "Longbusinesssummary",
    )
    return [c for c in wanted if c in df.columns]


def company_profile(enriched: DataFrame, country: str | None, sector: str, symbol: str) -> DataFrame:
    """The card of the first matching row in file order; no match gives no row.

    ``orderBy(row_id).limit(1)`` plans as a top-1 per task, not a sort.
    """
    rows = filter_choices(enriched, Country=country, Sector=sector, Symbol=symbol).select(*_card_inputs(enriched))
    first = rows.orderBy(F.col("row_id").asc()).limit(1)
    return with_card_labels(first).select(*CARD_COLUMNS)


def company_profiles_all(holdings: DataFrame) -> DataFrame:
    """Cards for every (Country, Sector, Symbol) with all three non-null.

    ``holdings`` has its measures as numbers and one row per ``row_id``; a card
    needs no coordinates.  A hash aggregation finds each combination's first row
    from the keys alone, and only those rows' long texts are then fetched.
    """
    keyed = holdings.where(F.col("Country").isNotNull() & F.col("Sector").isNotNull() & F.col("Symbol").isNotNull())
    firsts = keyed.groupBy("Country", "Sector", "Symbol").agg(F.min("row_id").alias("row_id")).select("row_id")
    rows = holdings.select(*_card_inputs(holdings)).join(firsts, "row_id")
    return with_card_labels(rows).select("Country", "Sector", *CARD_COLUMNS)


def number_labels(holdings: DataFrame) -> DataFrame:
    """Weight, market cap (billions and scientific) and growth labels per holding."""
    numbers = holdings.select(
        "row_id",
        to_number(holdings, "Weight").alias("Weight"),
        to_number(holdings, "Marketcap").alias("Marketcap"),
        to_number(holdings, "Revenuegrowth").alias("Revenuegrowth"),
    )
    labelled = with_labels(
        numbers,
        {
            "weight_label": ("fixed2", F.col("Weight")),
            "marketcap_bil_label": ("fixed2", F.col("Marketcap") / 1e9),
            "marketcap_sci_label": ("scientific2", F.col("Marketcap")),
            "growth_label": ("percent2", F.col("Revenuegrowth")),
        },
    )
    return labelled.select("row_id", "weight_label", "marketcap_bil_label", "marketcap_sci_label", "growth_label")


def text_labels(holdings: DataFrame) -> DataFrame:
    """Name, sector and headquarters texts per holding; nothing trimmed or recased."""
    return holdings.select(
        "row_id",
        name_label(F.col("Longname"), F.col("Symbol")).alias("name_label"),
        sector_label(F.col("Sector"), F.col("Industry")).alias("sector_label"),
        hq_label(F.col("City"), F.col("State"), F.col("Country")).alias("hq_label"),
    )
