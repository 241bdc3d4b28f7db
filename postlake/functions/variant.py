"""Spark SQL expressions over VARIANT values decoded from JSON-LD.

Post fields come from loosely typed JSON-LD: a value may be a string, a number,
an object, a list or null, and a field counts as missing when it is "empty"
(absent, null, '', 0, false, [] or {}).  These helpers state those rules once.

Helpers take and return Spark SQL expression text, so a whole output column is
handed to Spark as one ``F.expr`` (building the same tree through the Column
API costs one gateway call per node).  Each helper binds its argument once
with ``let``; without that, nesting helpers (the name of the first object of a
list under the posting's author ...) would repeat sub-expressions and grow the
plan exponentially.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"

_names = itertools.count()

Expr = str


def col(expr: Expr) -> Column:
    return F.expr(expr)


def try_cast(c: Column, dtype: str) -> Column:
    """Column cast that yields NULL instead of failing under ANSI mode."""
    return c.try_cast(dtype)


def fresh() -> str:
    """A lambda variable name unique within the process."""
    return f"lv{next(_names)}"


def lam(body: Callable[..., Expr], arity: int = 1) -> Expr:
    names = [fresh() for _ in range(arity)]
    params = names[0] if arity == 1 else "(" + ", ".join(names) + ")"
    return f"{params} -> {body(*names)}"


def let(value: Expr, body: Callable[[Expr], Expr]) -> Expr:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable."""
    return f"get(transform(array({value}), {lam(body)}), 0)"


def field(v: Expr, key: str) -> Expr:
    """The value under ``key`` of an object; SQL NULL when absent or not an object."""
    return f"try_variant_get({v}, '$[\"{key}\"]', 'variant')"


def as_array(v: Expr) -> Expr:
    """The elements of a JSON list as ARRAY<VARIANT>; NULL for anything else."""
    return f"try_variant_get({v}, '$', 'array<variant>')"


def schema_of(x: Expr) -> Expr:
    """'null' for a JSON null, else the variant's schema text (e.g. 'OBJECT<...>', 'STRING')."""
    return f"(CASE WHEN is_variant_null({x}) THEN 'null' ELSE schema_of_variant({x}) END)"


def schema(v: Expr) -> Expr:
    return let(v, schema_of)


def is_object(v: Expr) -> Expr:
    return f"coalesce({schema(v)} LIKE 'OBJECT%', false)"


def is_array(v: Expr) -> Expr:
    return f"coalesce({schema(v)} LIKE 'ARRAY%', false)"


def is_string(v: Expr) -> Expr:
    return f"coalesce({schema(v)} = 'STRING', false)"


def is_number(v: Expr) -> Expr:
    return f"coalesce({schema(v)} RLIKE '{NUMBER_KINDS}', false)"


def nonempty_of(x: Expr) -> Expr:
    def test(s: Expr) -> Expr:
        return (
            f"coalesce(CASE WHEN {x} IS NULL OR {s} = 'null' THEN false"
            f" WHEN {s} = 'STRING' THEN try_variant_get({x}, '$', 'string') != ''"
            f" WHEN {s} = 'BOOLEAN' THEN try_variant_get({x}, '$', 'boolean')"
            f" WHEN {s} LIKE 'OBJECT%' THEN {s} != 'OBJECT<>'"
            f" WHEN {s} LIKE 'ARRAY%' THEN size({as_array(x)}) > 0"
            f" ELSE coalesce(try_variant_get({x}, '$', 'double') != 0, true) END, false)"
        )

    return let(schema_of(x), test)


def nonempty(v: Expr) -> Expr:
    """True unless the value is absent, null, '', 0, false, [] or {}; never NULL."""
    return let(v, nonempty_of)


def first_nonempty(*values: Expr) -> Expr:
    """The first value that is not empty, else SQL NULL."""
    picks = [let(v, lambda x: f"CASE WHEN {nonempty_of(x)} THEN {x} END") for v in values]
    return picks[0] if len(picks) == 1 else "coalesce(" + ", ".join(picks) + ")"


def text_of(x: Expr) -> Expr:
    return (
        f"(CASE WHEN {x} IS NULL OR is_variant_null({x}) THEN CAST(NULL AS STRING)"
        f" WHEN {schema_of(x)} = 'STRING' THEN try_variant_get({x}, '$', 'string')"
        f" ELSE to_json({x}) END)"
    )


def text(v: Expr) -> Expr:
    """A string as itself; any other non-null value as its JSON text; null and absent as NULL."""
    return let(v, text_of)


def type_text(obj: Expr) -> Expr:
    """An object's type: '@type' if non-empty, else 'type'; a list joined by spaces; else ''."""
    def of(t: Expr) -> Expr:
        joined = f"array_join(transform({as_array(t)}, {lam(lambda e: f'coalesce({text_of(e)}, \'\')')}), ' ')"
        return f"(CASE WHEN {t} IS NULL THEN '' WHEN {schema_of(t)} LIKE 'ARRAY%' THEN {joined} ELSE {text_of(t)} END)"

    return let(first_nonempty(field(obj, "@type"), field(obj, "type")), of)


def as_list(stats: Expr) -> Expr:
    """A JSON list as its elements, an object as a list of one, anything else as no elements."""
    def of(x: Expr) -> Expr:
        return (
            f"coalesce(CASE WHEN {schema_of(x)} LIKE 'OBJECT%' THEN array({x})"
            f" WHEN {schema_of(x)} LIKE 'ARRAY%' THEN {as_array(x)} END, CAST(array() AS ARRAY<VARIANT>))"
        )

    return let(stats, of)


def sql_string(s: str) -> str:
    """A SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
