"""Lenient and strict parsers for times, numbers and model orders.

All are Column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An ISO-8601 local date-time: date, 'T' or a space, hh:mm with optional
# seconds and fraction, then an optional offset that is ignored.  Group 1 is
# the wall-clock part.
ISO_LOCAL_DATETIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)"
                      r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$")
# A plain decimal: optional sign, digits with an optional point among, before or after them, optional exponent.
DECIMAL_TEXT = r"\A([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
EXPORT_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def lenient_timestamp(text: Column) -> Column:
    """Local wall-clock time of an ISO-8601 date-time; anything else is null.

    One regular-expression pass extracts the wall-clock part (empty when the
    text does not match), and the cast turns empty or impossible dates into null.
    """
    return F.regexp_extract(text, ISO_LOCAL_DATETIME, 1).try_cast("timestamp_ntz")


def lenient_number(text: Column) -> Column:
    """A decimal number with surrounding spaces ignored; other text, NaN included, is null."""
    return F.regexp_extract(F.trim(text), DECIMAL_TEXT, 1).try_cast("double")


def strict_date_midnight(text: Column, what: str = "datetime") -> Column:
    """A 'yyyy-MM-dd' date at midnight; any other text fails the job."""
    parsed = F.when(text.rlike(EXPORT_DATE), text.try_cast("date"))
    return F.when(parsed.isNotNull(), parsed.cast("timestamp_ntz")).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: "), F.coalesce(text, F.lit("NULL"))))
    ).cast("timestamp_ntz")


def finite(value: Column) -> Column:
    """Null for NaN, the value otherwise: NaN means missing everywhere."""
    return F.when(~F.isnan(value), value)


def order_text(order: Column) -> Column:
    """An order array as the tracking store writes it, e.g. '(1, 1, 1)'."""
    return F.when(order.isNotNull(),
                  F.concat(F.lit("("), F.array_join(F.transform(order, lambda x: x.cast("string")), ", "),
                           F.lit(")")))


def parse_order_text(text: Column) -> Column:
    """The integers of an order text, back as array<int>."""
    return F.when(text.isNotNull(),
                  F.transform(F.regexp_extract_all(text, F.lit(r"(-?[0-9]+)"), 1), lambda x: x.cast("int")))
