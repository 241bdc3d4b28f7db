"""Interaction count parsing and zero filling.

Short-number rules (the same for JSON counters and page text): the text is
trimmed and loses commas and no-break spaces; digits and dots with an optional
K/M suffix are scaled in double precision and truncated ('32.3K' gives 32299,
'4.1M' gives 4099999) and an invalid number such as '1.2.3' gives NULL;
otherwise the first run of digits is taken ('1.2B' gives 1, '-5' gives 5,
'about 40 people' gives 40); empty or digit-free text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions import variant as V
from postlake.functions.variant import Expr

# Leading and trailing Unicode white space, as Python's str.strip() removes it.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain number with an optional thousands or millions suffix, e.g. 1.2K or 3m.
SCALED = r"^([0-9.]+)([KkMm]?)$"
# Characters dropped from count text: thousands commas and no-break spaces.
DROPPED = ",\u00a0"


def short_number(s: Expr) -> Expr:
    """Parse a count written as text ('1,234', '1.2K', '3m', '12 likes') to BIGINT."""
    def of(t: Expr) -> Expr:
        num = f"try_cast(regexp_extract({t}, r'{SCALED}', 1) AS DOUBLE)"
        scale = (
            f"CASE upper(regexp_extract({t}, r'{SCALED}', 2)) WHEN 'K' THEN 1000D"
            f" WHEN 'M' THEN 1000000D ELSE 1D END"
        )
        return (
            f"(CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(NULL AS BIGINT)"
            f" WHEN {t} RLIKE r'{SCALED}' THEN try_cast({num} * {scale} AS BIGINT)"
            f" ELSE try_cast(nullif(regexp_extract({t}, r'([0-9]+)', 1), '') AS BIGINT) END)"
        )

    return V.let(f"translate(regexp_replace({s}, r'{EDGE_SPACE}', ''), '{DROPPED}', '')", of)


def truncate_number_of(x: Expr) -> Expr:
    """A JSON number truncated toward zero as BIGINT (NULL when out of range)."""
    return (
        f"coalesce(try_cast(try_variant_get({x}, '$', 'decimal(38,6)') AS BIGINT),"
        f" try_cast(try_variant_get({x}, '$', 'double') AS BIGINT))"
    )


def counter_value(v: Expr) -> Expr:
    """Parse an interaction counter value of any JSON type.

    Absent or null gives NULL; a number is truncated toward zero; true counts
    as 1; a string follows the short-number rules; other values are read
    through their JSON text.
    """
    def of(x: Expr) -> Expr:
        def by_schema(s: Expr) -> Expr:
            return (
                f"(CASE WHEN {x} IS NULL OR {s} = 'null' THEN CAST(NULL AS BIGINT)"
                f" WHEN {s} RLIKE '{V.NUMBER_KINDS}' THEN {truncate_number_of(x)}"
                f" WHEN {s} = 'BOOLEAN' THEN CASE WHEN try_variant_get({x}, '$', 'boolean') THEN 1L ELSE 0L END"
                f" ELSE {short_number(V.text_of(x))} END)"
            )

        return V.let(V.schema_of(x), by_schema)

    return V.let(v, of)


def plain_int(v: Expr) -> Expr:
    """Integer conversion of a counter as the dashboard's fallback reader does it.

    Empty values give 0, numbers are truncated, true is 1, and strings of
    digits (optionally signed and padded) convert.  Anything else gives NULL,
    which the caller treats as a failed conversion.
    """
    def of(x: Expr) -> Expr:
        def by_schema(s: Expr) -> Expr:
            digits = f"regexp_replace(try_variant_get({x}, '$', 'string'), r'{EDGE_SPACE}', '')"
            return (
                f"(CASE WHEN NOT {V.nonempty_of(x)} THEN 0L"
                f" WHEN {s} RLIKE '{V.NUMBER_KINDS}' THEN {truncate_number_of(x)}"
                f" WHEN {s} = 'BOOLEAN' THEN 1L"
                f" WHEN {s} = 'STRING' AND {digits} RLIKE r'^[+-]?[0-9]+(_[0-9]+)*$'"
                f" THEN try_cast(replace({digits}, '_', '') AS BIGINT)"
                f" ELSE CAST(NULL AS BIGINT) END)"
            )

        return V.let(V.schema_of(x), by_schema)

    return V.let(v, of)


def zero_filled(c: Column) -> Column:
    """A count with NULL (or a non-numeric value) replaced by 0."""
    return F.coalesce(V.try_cast(V.try_cast(c, "double"), "bigint"), F.lit(0).cast("bigint"))
