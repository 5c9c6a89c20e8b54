"""Column functions for the text fields of the site export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. 'NaN', 'Infinity', '1d' and '38.9 N'
# are not numerals.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Dash-like characters read as a range separator: U+2010 to U+2015 and the
# minus sign U+2212.
DASH_CHARACTERS = "‐‑‒–—―−"

# Statuses that mark a site as emerging (proposed or being built).
EMERGING_STATUSES = ["Proposed", "Pre-proposal",
                     "Approved/Permitted/Under construction", "Expanding"]


def finite_or_null(x: Column) -> Column:
    """NaN and infinities become NULL."""
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(None)).otherwise(x)


def parse_numeral(text: Column) -> Column:
    """Trim spaces and read a plain decimal numeral as double; anything else is NULL."""
    t = F.trim(text)
    value = F.when(t.rlike(NUMERAL_PATTERN), t.cast("double"))
    return finite_or_null(value).cast("double")


def parse_number_without_commas(text: Column) -> Column:
    """Remove thousands commas, then parse as a numeral ('1,500' gives 1500)."""
    return parse_numeral(F.regexp_replace(text, ",", ""))


def parse_range(text: Column) -> tuple[Column, Column]:
    """Split a capacity text into (minimum, maximum).

    Commas are removed and every dash-like character becomes '-'. A text with
    a '-' is split at every '-': the first piece is the minimum, the second the
    maximum; otherwise both are the whole text. Ends are not reordered.
    """
    s = F.translate(F.regexp_replace(text, ",", ""), DASH_CHARACTERS, "-" * len(DASH_CHARACTERS))
    pieces = F.split(s, "-", -1)
    has_dash = F.instr(s, "-") > 0
    lo = F.when(has_dash, parse_numeral(F.get(pieces, 0))).otherwise(parse_numeral(s))
    hi = F.when(has_dash, parse_numeral(F.get(pieces, 1))).otherwise(parse_numeral(s))
    return lo, hi


def is_blank(text: Column) -> Column:
    """NULL, or empty once every space is removed."""
    return text.isNull() | (F.regexp_replace(text, " ", "") == "")


def normalize_label(text: Column) -> Column:
    """Trim spaces and title-case each space-separated word ('  HIGH ' -> 'High')."""
    return F.initcap(F.trim(text))


def emerging_flag(status: Column) -> Column:
    """True for an emerging status, false for any other, NULL for NULL."""
    return F.when(status.isNull(), F.lit(None).cast("boolean")).otherwise(
        status.isin(EMERGING_STATUSES))


def site_slug(state: Column, name: Column) -> Column:
    """'state_name' with every space as '_' and every '/' as '-'."""
    return F.translate(F.concat(state, F.lit("_"), name), " /", "_-")


def grouped_number(x: Column) -> Column:
    """Thousands grouped by ',', at most three decimals rounded half away from
    zero, trailing zeros dropped; NULL prints 'n/a' and NaN prints 'NaN'."""
    rounded = F.round(x, 3)
    text = F.call_function("format_number", rounded, F.lit("#,##0.###"))
    return (F.when(x.isNull(), F.lit("n/a"))
            .when(F.isnan(x), F.lit("NaN"))
            .otherwise(text))
