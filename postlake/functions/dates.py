"""ISO publish dates: rewriting, UTC conversion and local calendar dates.

A date is "rewritable" when it is 'YYYY-MM-DD', optionally followed by
'THH:MM', ':SS', a fraction of 1 to 6 digits and an offset ('Z' or +HH:MM /
-HH:MM), and the parts form a real date and time.  Everything else passes
through unchanged and never fails a row.

Helpers take and return Spark SQL expression text; wrap with ``F.expr``.
"""

from __future__ import annotations

from postlake.functions.variant import Expr, let

ISO_DATE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _part(s: Expr, i: int) -> Expr:
    return f"regexp_extract({s}, r'{ISO_DATE}', {i})"


def _or(s: Expr, i: int, default: str) -> Expr:
    return f"coalesce(nullif({_part(s, i)}, ''), '{default}')"


def _date(s: Expr) -> Expr:
    return f"concat({_part(s, 1)}, '-', {_part(s, 2)}, '-', {_part(s, 3)})"


def _clock(s: Expr) -> Expr:
    return f"concat({_or(s, 4, '00')}, ':', {_or(s, 5, '00')}, ':', {_or(s, 6, '00')})"


def _local_time(s: Expr) -> Expr:
    """The written wall-clock time as TIMESTAMP_NTZ (no session time zone involved); NULL if invalid."""
    def num(i: int, default: str) -> str:
        return f"try_cast({_or(s, i, default)} AS INT)"

    seconds = f"try_cast(concat({_or(s, 6, '00')}, '.', rpad({_part(s, 7)}, 6, '0')) AS DECIMAL(8, 6))"
    return (
        f"(CASE WHEN {num(4, '00')} <= 23 AND {num(5, '00')} <= 59 AND {num(6, '00')} <= 59 THEN"
        f" try_make_timestamp_ntz(try_cast({_part(s, 1)} AS INT), try_cast({_part(s, 2)} AS INT),"
        f" try_cast({_part(s, 3)} AS INT), {num(4, '00')}, {num(5, '00')}, {seconds}) END)"
    )


def _offset_minutes(s: Expr) -> Expr:
    off = _part(s, 8)
    return (
        f"(CASE WHEN {off} IN ('', 'Z') THEN 0 ELSE"
        f" (CASE WHEN startswith({off}, '-') THEN -1 ELSE 1 END)"
        f" * (try_cast(substring({off}, 2, 2) AS INT) * 60 + try_cast(substring({off}, 5, 2) AS INT)) END)"
    )


def _valid(s: Expr) -> Expr:
    off = _part(s, 8)
    off_ok = (
        f"({off} IN ('', 'Z') OR (try_cast(substring({off}, 2, 2) AS INT) <= 23"
        f" AND try_cast(substring({off}, 5, 2) AS INT) <= 59))"
    )
    return (
        f"coalesce({s} RLIKE r'{ISO_DATE}' AND {_part(s, 1)} != '0000'"
        f" AND {_local_time(s)} IS NOT NULL AND {off_ok}, false)"
    )


def is_rewritable(s: Expr) -> Expr:
    """True when the text is an ISO date of the accepted form with valid values; never NULL."""
    return let(s, _valid)


def normalize_date(s: Expr) -> Expr:
    """Rewrite a rewritable date as YYYY-MM-DDTHH:MM:SS[.ffffff][+HH:MM]; pass others through.

    The fraction appears, padded to six digits, only when non-zero; 'Z' (and a
    zero offset written '-00:00') reads '+00:00'; a bare date gains 'T00:00:00'.
    """
    def of(x: Expr) -> Expr:
        frac = f"rpad({_part(x, 7)}, 6, '0')"
        frac_out = f"CASE WHEN try_cast({frac} AS INT) != 0 THEN concat('.', {frac}) ELSE '' END"
        off = _part(x, 8)
        off_out = f"CASE WHEN {off} = '' THEN '' WHEN {_offset_minutes(x)} = 0 THEN '+00:00' ELSE {off} END"
        rewritten = f"concat({_date(x)}, 'T', {_clock(x)}, {frac_out}, {off_out})"
        return f"(CASE WHEN {_valid(x)} THEN {rewritten} ELSE {x} END)"

    return let(s, of)


def utc_time(s: Expr) -> Expr:
    """The instant of a rewritable date in UTC as TIMESTAMP_NTZ; NULL otherwise.

    A value without an offset is taken as UTC; a bare date is midnight.
    """
    def of(x: Expr) -> Expr:
        shifted = f"timestampadd(MINUTE, -({_offset_minutes(x)}), {_local_time(x)})"
        return f"(CASE WHEN {_valid(x)} THEN CAST({shifted} AS TIMESTAMP_NTZ) END)"

    return let(s, of)


def local_date(s: Expr) -> Expr:
    """The calendar date written in a rewritable date, in its own offset; NULL otherwise."""
    return let(s, lambda x: f"(CASE WHEN {_valid(x)} THEN to_date({_date(x)}) END)")
