"""Display labels for numbers, rounded exactly as Python's format mini-language.

Python rounds the exact binary value of a double, halves to even, so 0.125
becomes ``0.12`` and 2.675 (stored just below 2.675) becomes ``2.67``.  Java's
own formatting prints shortest round-trip digits instead, which differ from the
exact value once a double has few fractional bits, and its ``%e`` rounds half
up (1.125e9 gives ``1.13e+09`` where Python gives ``1.12e+09``).  So labels are
assembled from exact integer arithmetic:

* the whole part is a ``bigint`` below 2^63, and a product of ``bigint``
  base-10^9 limbs from there on;
* two decimals come from the fraction times 100 rounded to even, which is
  exact whenever that product is not within 1e-9 of a half; near a half the
  fraction goes through DecimalFormat, which rounds the exact binary value;
* three significant digits come from ``bigint`` division of the whole part
  by a power of ten, the remainder and fraction deciding halves.

Every intermediate is a SQL expression parsed once on the JVM, and labels are
added by ``with_labels``, which computes stage k of every label in one
``withColumns``.  Catalyst keeps such projections apart when an intermediate
is used more than once, so no expression is generated twice.  One label's
fused code fits within what HotSpot compiles; several side by side may not,
which is why the recommended session settings let Spark fall back to
per-operator code for such a stage (``spark.sql.codegen.hugeMethodLimit``).
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_53 = float(2**53)
TWO_POW_63 = float(2**63)
LIMB = 10**9
# A product fraction * 100 this close to a half may have been rounded across it.
TIE_MARGIN = 1e-9

_counter = itertools.count()


@dataclass
class _LabelPlan:
    """Stages of one label: first its input columns, then SQL intermediates,
    then the label itself."""

    first: dict[str, Column]
    sql_stages: list[dict[str, str]]
    final_text: str
    stages: list[dict[str, Column]] = field(init=False)
    final: Column = field(init=False)

    def __post_init__(self) -> None:
        self.stages = [self.first] + [{n: F.expr(sql) for n, sql in s.items()} for s in self.sql_stages]
        self.final = F.expr(self.final_text)


def _names(out: str, *parts: str) -> list[str]:
    t = f"__{out}_{next(_counter)}"
    return [f"{t}_{p}" for p in parts]


def _whole_stages(out: str, a: str) -> tuple[list[dict[str, str]], str, str]:
    """Stages giving the exact floor of a finite ``a >= 0``.

    Returns the stages, the column holding floor(a) as bigint below 2^63 and
    the column holding its digit string from there on.
    Such a value is m * 2^k with m below 2^55.  The product is formed in limbs of
    nine digits, lowest first, multiplying by up to 2^29 at a time so that every
    intermediate is a bigint.
    """
    small, k, m, limbs, big = _names(out, "small", "k", "m", "limbs", "big")

    def times(limbs: str, factor: str) -> str:
        start = "named_struct('carry', 0L, 'limbs', CAST(array() AS ARRAY<BIGINT>))"
        step = (
            f"named_struct('carry', (x * {factor} + s.carry) div {LIMB}L, "
            f"'limbs', concat(s.limbs, array((x * {factor} + s.carry) % {LIMB}L)))"
        )
        return f"aggregate({limbs}, {start}, (s, x) -> {step}, s -> concat(s.limbs, array(s.carry)))"

    stages = [
        {
            small: f"CASE WHEN {a} < {TWO_POW_63!r}D THEN CAST(floor({a}) AS BIGINT) END",
            # One bit of slack below the exponent, so a log2 rounded up cannot leave m inexact.
            k: f"CASE WHEN {a} >= {TWO_POW_63!r}D AND {a} < double('inf') "
            f"THEN greatest(CAST(floor(log2({a})) AS INT) - 53, 0) END",
        },
        {m: f"CAST({a} / pow(2D, {k}) AS BIGINT)"},
        {
            limbs: f"CASE WHEN {k} IS NOT NULL THEN aggregate(sequence(0, {k} div 29), array({m} % {LIMB}L, {m} div {LIMB}L), "
            f"(held, i) -> {times('held', f'shiftleft(1L, least(29, {k} - 29 * i))')}) END"
        },
        {
            big: f"regexp_replace(array_join(transform(reverse({limbs}), x -> lpad(CAST(x AS STRING), 9, '0')), ''), '^0+', '')"
        },
    ]
    return stages, small, big


def _merge(*stage_lists: list[dict[str, str]]) -> list[dict[str, str]]:
    """Stage lists side by side: stage k of the result holds stage k of each."""
    merged: list[dict[str, str]] = []
    for stages in stage_lists:
        for depth, stage in enumerate(stages):
            if depth == len(merged):
                merged.append({})
            merged[depth].update(stage)
    return merged


def _sign(v: str) -> str:
    """``-`` for negative values and negative zero, else empty."""
    return f"CASE WHEN {v} < 0D OR ({v} = 0D AND CAST({v} AS STRING) LIKE '-%') THEN '-' ELSE '' END"


def _specials(v: str, finite: str, suffix: str = "") -> str:
    """Null stays null; NaN and infinities print as Python prints them."""
    body = f"concat({finite}, '{suffix}')" if suffix else finite
    return (
        f"CASE WHEN {v} IS NULL THEN CAST(NULL AS STRING) WHEN isnan({v}) THEN 'nan{suffix}' "
        f"WHEN {v} = double('inf') THEN 'inf{suffix}' WHEN {v} = double('-inf') THEN '-inf{suffix}' "
        f"ELSE {body} END"
    )


def _fixed2_plan(out: str, value: Column, suffix: str = "") -> _LabelPlan:
    v, a, frac, cents = _names(out, "v", "a", "frac", "cents")
    whole, small, big = _whole_stages(out, a)
    y = f"({frac} * 100D)"
    own = [
        {},
        {frac: f"CASE WHEN {a} < {TWO_POW_53!r}D THEN {a} - CAST(floor({a}) AS DOUBLE) ELSE 0D END"},
        {
            cents: f"CASE WHEN abs({y} - floor({y}) - 0.5D) > {TIE_MARGIN!r}D THEN CAST(rint({y}) AS INT) "
            f"ELSE CAST(replace(format_number({frac}, '0.00'), '.', '') AS INT) END"
        },
    ]
    # Cents of 100 carry into the whole part; only values below 2^53 have a
    # fraction, and their whole part is a bigint.
    whole_text = (
        f"CASE WHEN {small} IS NOT NULL THEN CAST({small} + CASE WHEN {cents} = 100 THEN 1 ELSE 0 END AS STRING) "
        f"ELSE {big} END"
    )
    exact = f"concat({_sign(v)}, {whole_text}, '.', lpad(CAST({cents} % 100 AS STRING), 2, '0'))"
    finite = f"CASE WHEN {small} IS NOT NULL OR {big} IS NOT NULL THEN {exact} ELSE format_number({v}, '0.00') END"
    first = {v: value.cast("double"), a: F.abs(value.cast("double"))}
    return _LabelPlan(first, _merge(whole, own), _specials(v, finite, suffix))


def _percent2_plan(out: str, value: Column) -> _LabelPlan:
    return _fixed2_plan(out, value.cast("double") * 100.0, suffix="%")


def _scientific2_plan(out: str, value: Column) -> _LabelPlan:
    """Three significant digits and a signed exponent of at least two digits.

    From 1000 up the exponent is the number of whole digits less one.  Below
    2^63 the three digits are the whole part divided by a power of ten, and
    the remainder and any fraction decide halves (to even); above, the same
    is read from the digit string.  Below 1000 DecimalFormat rounds at
    ``2 - exponent`` decimals, where the third significant digit lies.  A
    carry such as 9.996 -> 10.0 raises the exponent.
    """
    v, a, e0, e_small, ndigits, unit, q, big_e, digits, e, exponent = _names(
        out, "v", "a", "e0", "esmall", "ndigits", "unit", "q", "bige", "digits", "e", "exponent"
    )
    whole, small, big = _whole_stages(out, a)
    own = [
        {},
        {e0: f"CASE WHEN {a} > 0D AND {a} < 1000D THEN CAST(floor(log10({a})) AS INT) END"},
        {
            e_small: f"CASE WHEN {a} >= pow(10D, {e0} + 1) THEN {e0} + 1 "
            f"WHEN {a} < pow(10D, {e0}) THEN {e0} - 1 ELSE {e0} END",
            ndigits: f"CASE WHEN {a} >= 1000D THEN length(CAST({small} AS STRING)) END",
        },
        # Powers of ten up to 10^18 are exact doubles.
        {unit: f"CAST(pow(10D, {ndigits} - 3) AS BIGINT)"},
        {q: f"{small} div {unit}"},
    ]
    merged = _merge(whole, own)

    remainder = f"({small} - {q} * {unit})"
    half = f"({unit} div 2L)"
    has_fraction = f"({a} < {TWO_POW_53!r}D AND {a} > CAST(floor({a}) AS DOUBLE))"
    round_small = f"{remainder} > {half} OR ({remainder} = {half} AND ({has_fraction} OR {q} % 2L = 1L))"
    leading = f"CAST(substring({big}, 1, 3) AS INT)"
    next_digit = f"substring({big}, 4, 1)"
    round_big = (
        f"{next_digit} > '5' OR ({next_digit} = '5' AND (substring({big}, 5) RLIKE '[1-9]' OR {leading} % 2 = 1))"
    )
    pattern = f"CASE WHEN {e_small} = 2 THEN '0' ELSE concat('0.', repeat('0', 2 - {e_small})) END"
    small_digits = f"regexp_replace(regexp_replace(format_number({a}, {pattern}), '[^0-9]', ''), '^0+', '')"
    merged.append(
        {
            digits: f"CASE WHEN {q} IS NOT NULL THEN CAST({q} + CASE WHEN {round_small} THEN 1 ELSE 0 END AS STRING) "
            f"WHEN {big} IS NOT NULL THEN CAST({leading} + CASE WHEN {round_big} THEN 1 ELSE 0 END AS STRING) "
            f"WHEN {a} < 1000D THEN {small_digits} END",
            big_e: f"length({big}) - 1",
        }
    )
    merged.append({e: f"coalesce({ndigits} - 1, {big_e}, {e_small})"})
    merged.append({exponent: f"CASE WHEN length({digits}) > 3 THEN {e} + 1 ELSE {e} END"})

    exact = (
        f"concat({_sign(v)}, substring({digits}, 1, 1), '.', substring({digits}, 2, 2), 'e', "
        f"CASE WHEN {exponent} < 0 THEN '-' ELSE '+' END, CASE WHEN abs({exponent}) < 10 THEN '0' ELSE '' END, CAST(abs({exponent}) AS STRING))"
    )
    finite = (
        f"CASE WHEN {a} = 0D THEN concat({_sign(v)}, '0.00e+00') "
        f"WHEN {digits} IS NULL THEN format_string('%.2e', {v}) ELSE {exact} END"
    )
    first = {v: value.cast("double"), a: F.abs(value.cast("double"))}
    return _LabelPlan(first, merged, _specials(v, finite))


_KINDS = {"fixed2": _fixed2_plan, "percent2": _percent2_plan, "scientific2": _scientific2_plan}


def with_labels(df: DataFrame, labels: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add label columns: ``{out: (kind, value)}`` with kind ``fixed2`` (``.2f``),
    ``percent2`` (``.2%``) or ``scientific2`` (``.2e``).  Null values give null."""
    plans = [_KINDS[kind](out, value) for out, (kind, value) in labels.items()]
    temps = [t for p in plans for stage in p.stages for t in stage]
    for depth in range(max(len(p.stages) for p in plans)):
        df = df.withColumns({k: c for p in plans if depth < len(p.stages) for k, c in p.stages[depth].items()})
    df = df.withColumns({out: p.final for out, p in zip(labels, plans)})
    return df.drop(*temps)


def with_fixed2(df: DataFrame, out: str, value: Column) -> DataFrame:
    """Add ``out`` = ``f"{value:.2f}"``: two decimals, no grouping, ``inf`` for infinity."""
    return with_labels(df, {out: ("fixed2", value)})


def with_percent2(df: DataFrame, out: str, value: Column) -> DataFrame:
    """Add ``out`` = ``f"{value:.2%}"``: times 100, two decimals, then ``%``."""
    return with_labels(df, {out: ("percent2", value)})


def with_scientific2(df: DataFrame, out: str, value: Column) -> DataFrame:
    """Add ``out`` = ``f"{value:.2e}"``, such as ``2.50e+09``."""
    return with_labels(df, {out: ("scientific2", value)})
