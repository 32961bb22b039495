"""Text keys and display texts built from a holding's columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Python's str.isspace() treats as white space: ASCII
# tab to carriage return, the four information separators U+001C to U+001F,
# space, next line, no-break space, ogham space mark, the spaces U+2000 to
# U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
OUTER_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"

NO_SUMMARY = "No summary available."


def location_key(city: Column, state: Column, country: Column) -> Column:
    """``City, State, Country`` joined by ``", "``; a null part is empty text.

    ``concat_ws`` alone would drop the separator of a null part, so every part
    is coalesced first: ``(Dublin, null, Ireland)`` gives ``Dublin, , Ireland``.
    """
    return F.concat_ws(", ", *[F.coalesce(c, F.lit("")) for c in (city, state, country)])


def strip_white_space(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(text, OUTER_WHITE_SPACE, "")


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def name_label(longname: Column | None, symbol: Column) -> Column:
    """``<Longname> (<Symbol>)``; the name falls back to the symbol, then to empty."""
    name = F.coalesce(longname, symbol, F.lit("")) if longname is not None else empty_if_null(symbol)
    return F.concat(name, F.lit(" ("), empty_if_null(symbol), F.lit(")"))


def sector_label(sector: Column, industry: Column) -> Column:
    return F.concat(F.lit("Sector: "), empty_if_null(sector), F.lit(" | Industry: "), empty_if_null(industry))


def hq_label(city: Column, state: Column | None, country: Column) -> Column:
    """``Headquarters: <City>, <State>, <Country>``; null or absent parts are empty."""
    state_text = empty_if_null(state) if state is not None else F.lit("")
    return F.concat(
        F.lit("Headquarters: "), empty_if_null(city), F.lit(", "), state_text, F.lit(", "), empty_if_null(country)
    )


def summary_text(summary: Column | None) -> Column:
    return F.coalesce(summary, F.lit(NO_SUMMARY)) if summary is not None else F.lit(NO_SUMMARY)
