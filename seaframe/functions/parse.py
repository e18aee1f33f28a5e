"""Lenient text parsing for uploaded cells and typed form input, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that mean "no value", as pandas reads them by default (after trimming).
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "nan")

# A plain ASCII decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO date or date-time: T or space, seconds and fraction optional, Z or +-HH:MM offset.
ISO_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
               r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?)?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})?$")
# US style month/day/year with hours and minutes.
US_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(x) -> Column:
    """Trim ASCII whitespace (spaces, tabs, CR, LF) at both ends."""
    return F.regexp_replace(_c(x), r"^\s+|\s+$", "")


def null_token(x) -> Column:
    """The text, or NULL when it is one of the missing-value tokens."""
    c = _c(x)
    return F.when(~strip(c).isin(*NULL_TOKENS), c)


def parse_double(x) -> Column:
    """Trimmed decimal or exponent text as a finite double; anything else (overflow too) is NULL."""
    t = strip(x)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def parse_integral(x) -> Column:
    """A whole number, also written as an integral decimal like 3.0; anything else is NULL."""
    t, d = strip(x), parse_double(x)
    # Whole-number text goes straight to a 64-bit integer, as a double holds only 53 bits.
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")).when((d == F.floor(d)) & (F.abs(d) < F.lit(9.0e18)), d.try_cast("bigint"))


def parse_timestamp(x) -> Column:
    """ISO date or date-time, or MM/DD/YYYY HH:MM, as a UTC timestamp_ntz; invalid text is NULL.

    A date alone means midnight; a zone offset is converted to UTC.
    """
    t = strip(x)

    def iso(i: int) -> Column:
        return F.regexp_extract(t, ISO_PATTERN, i)

    def us(i: int) -> Column:
        return F.regexp_extract(t, US_PATTERN, i)

    frac = F.substring(F.rpad(iso(7), 6, "0"), 1, 6)
    sec = F.concat(F.when(iso(6) == "", F.lit("00")).otherwise(iso(6)), F.lit("."), frac)
    iso_local = F.try_make_timestamp_ntz(
        iso(1).cast("int"), iso(2).cast("int"), iso(3).cast("int"),
        F.when(iso(4) == "", F.lit(0)).otherwise(iso(4).cast("int")),
        F.when(iso(5) == "", F.lit(0)).otherwise(iso(5).cast("int")),
        sec.cast("decimal(16,6)"),
    )
    zone = iso(8)
    offset_min = (F.when((zone == "") | (zone == "Z"), F.lit(0))
                  .otherwise((F.substring(zone, 2, 2).cast("int") * 60
                              + F.substring(zone, 5, 2).cast("int"))
                             * F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))))
    iso_utc = F.timestamp_add("MINUTE", -offset_min, iso_local)
    us_local = F.try_make_timestamp_ntz(
        us(3).cast("int"), us(1).cast("int"), us(2).cast("int"),
        us(4).cast("int"), us(5).cast("int"), F.lit(0).cast("decimal(16,6)"),
    )
    seconds_ok = (iso(6) == "") | (iso(6) <= "59")
    zone_ok = zone.isin("", "Z") | ((F.substring(zone, 2, 2) <= "18") & (F.substring(zone, 5, 2) <= "59"))
    return (F.when(t.rlike(ISO_PATTERN), F.when(seconds_ok & zone_ok, iso_utc))
            .when(t.rlike(US_PATTERN), us_local))
