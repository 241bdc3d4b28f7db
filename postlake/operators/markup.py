"""The one Python pass over raw page markup.

Spark has no HTML tokenizer, so each page goes once through the standard
library's ``html.parser`` inside an Arrow-batched ``mapInArrow`` task.  The pass
returns only raw parts of the page (meta tags, the canonical link, the first
title, image sources, JSON-LD values, visible text); every rule that turns
those parts into a post record is a Spark expression elsewhere.

JSON-LD is decoded here with Python's ``json`` because Spark's
``try_parse_json`` accepts ``{"a":1}{"b":2}`` as its first object and rejects
duplicate keys, both of which would change results.  Decoded values are
re-emitted as clean JSON text (NaN and infinities become null) so Spark can
``parse_json`` them into VARIANT.

This module imports only the standard library and pyarrow, and registers itself
to be pickled by value, so executors need not have the package installed.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSONLD_TYPE = "application/ld+json"

# Bytes of pages or JSON that are Python objects at one time; a longer single text is taken alone.
PART_BYTES = 1 << 20

# Elements whose text is not part of the visible page text.
HIDDEN_TEXT_ELEMENTS = ("script", "style", "template")

# Elements that hold text and character references only; tags inside them are text.
TEXT_ONLY_ELEMENTS = ("title", "textarea")

# Elements that never have content, so they are closed as soon as they open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr".split()
)

META_TYPE = StructType(
    [
        StructField("property", StringType()),
        StructField("name", StringType()),
        StructField("content", StringType()),
    ]
)
JSONLD_VALUE_TYPE = StructType(
    [StructField("kind", StringType()), StructField("json", StringType())]
)

DOC_TYPE = StructType(
    [
        StructField("metas", ArrayType(META_TYPE)),
        StructField("canonical", StringType()),
        StructField("title", StringType()),
        StructField("imgs", ArrayType(StringType())),
        StructField("jsonld", ArrayType(JSONLD_VALUE_TYPE)),
        StructField("whole_objects", ArrayType(StringType())),
        StructField("n_scripts", IntegerType()),
        StructField("bad_jsonld", BooleanType()),
        StructField("text", StringType()),
    ]
)

_ARROW_META = pa.struct(
    [("property", pa.string()), ("name", pa.string()), ("content", pa.string())]
)
_ARROW_DOC = pa.struct(
    [
        ("metas", pa.list_(_ARROW_META)),
        ("canonical", pa.string()),
        ("title", pa.string()),
        ("imgs", pa.list_(pa.string())),
        ("jsonld", pa.list_(pa.struct([("kind", pa.string()), ("json", pa.string())]))),
        ("whole_objects", pa.list_(pa.string())),
        ("n_scripts", pa.int32()),
        ("bad_jsonld", pa.bool_()),
        ("text", pa.string()),
    ]
)

# The place between '}' and '{', white space included: where concatenated objects meet.
_OBJECT_SEAM = re.compile(r"(?<=\})\s*(?=\{)")


class _PageScanner(HTMLParser):
    """Collects the parts of one page while tokenizing it once.

    Text runs are split at every tag, comment or declaration, as a DOM builder
    would split text nodes.  An end tag closes the most recent open element of
    that name; one with no open match is ignored, so unclosed tags hide nothing.
    """

    # Newer tokenizers treat text-only elements by themselves; here it is always done below.
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.hidden_depth = 0
        self.pending: list[str] = []
        self.text_nodes: list[str] = []
        self.metas: list[dict] = []
        self.canonical: str | None = None
        self.canonical_seen = False
        self.imgs: list[str] = []
        self.scripts: list[str] = []
        self.in_jsonld = False
        self.script_buf: list[str] = []
        self.title: str | None = None
        self.titles_seen = 0

    # text runs -------------------------------------------------------------
    def _flush(self) -> None:
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if self.titles_seen == 1 and self.stack[-1:] == ["title"]:
            self.title = data
        if self.in_jsonld:
            self.script_buf.append(data)
        elif self.hidden_depth == 0:
            stripped = data.strip()
            if stripped:
                self.text_nodes.append(stripped)

    # tags ------------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._flush()
        amap = {}
        for k, v in attrs:
            amap[k] = "" if v is None else v
        if tag == "meta":
            self.metas.append(
                {"property": amap.get("property"), "name": amap.get("name"), "content": amap.get("content")}
            )
        elif tag == "link":
            if not self.canonical_seen and "rel" in amap and "canonical" in amap["rel"].split():
                self.canonical_seen = True
                self.canonical = amap.get("href")
        elif tag == "img":
            if "src" in amap:
                self.imgs.append(amap["src"])
        if tag in VOID_ELEMENTS:
            return
        self.stack.append(tag)
        if tag in HIDDEN_TEXT_ELEMENTS:
            self.hidden_depth += 1
        if tag == "script" and amap.get("type") == JSONLD_TYPE:
            self.in_jsonld = True
            self.script_buf = []
        if tag in TEXT_ONLY_ELEMENTS:
            self.titles_seen += tag == "title"
            self.set_cdata_mode(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)
            self.clear_cdata_mode()

    def handle_endtag(self, tag):
        self._flush()
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top in HIDDEN_TEXT_ELEMENTS:
                self.hidden_depth -= 1
            if top == "script" and self.in_jsonld:
                self.in_jsonld = False
                self.scripts.append("".join(self.script_buf))
            if top == tag:
                break

    def handle_data(self, data):
        self.pending.append(unescape(data) if self.cdata_elem in TEXT_ONLY_ELEMENTS else data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self) -> None:
        self.close()
        if self.cdata_elem in TEXT_ONLY_ELEMENTS and self.rawdata:
            self.handle_data(self.rawdata)  # never closed, so the rest of the page is its text
        self._flush()
        if self.in_jsonld:
            self.in_jsonld = False
            self.scripts.append("".join(self.script_buf))


def _clean(value):
    """JSON value with NaN and infinities replaced by null, so any JSON reader accepts it."""
    if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
        return None
    if isinstance(value, dict):
        return {k: _clean(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_clean(v) for v in value]
    return value


def _dumps(value) -> str | None:
    """Clean JSON text of a decoded value, or None when it is nested too deeply to be written.

    Half of a surrogate pair, as text cut inside an emoji leaves it, becomes U+FFFD.
    """
    try:
        try:
            text = json.dumps(value, ensure_ascii=False, allow_nan=False)
        except ValueError:
            text = json.dumps(_clean(value), ensure_ascii=False)
    except RecursionError:
        return None
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def _decoded(text: str) -> list:
    """The one JSON value that ``text`` holds, in a list; an empty list when it holds none."""
    try:
        return [json.loads(text)]
    except (ValueError, RecursionError):
        return []


def _parts(texts: pa.Array) -> Iterator[slice]:
    """Runs of rows with at most ``PART_BYTES`` of text each, so that memory does not grow with the batch."""
    start = size = 0
    for row, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if row > start and size + n > PART_BYTES:
            yield slice(start, row)
            start, size = row, 0
        size += n
    if len(texts):
        yield slice(start, len(texts))


def _single_json(texts: pa.Array) -> pa.Array:
    def clean(part: pa.Array) -> pa.Array:
        return pa.array([_dumps(value[0]) if (value := _decoded(text or "")) else None for text in part.to_pylist()], pa.string())

    return pa.concat_arrays([pa.array([], pa.string()), *(clean(texts[part]) for part in _parts(texts))])


def _single_json_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each batch answered in parts, so that a worker never holds the clean JSON of a whole batch."""
    for texts in batches:
        for part in _parts(texts):
            yield _single_json(texts[part])


def single_json(text: Column | str) -> Column:
    """``text`` as clean JSON when it is exactly one JSON value, else NULL.

    It is marked as nondeterministic so that Spark does not copy it into filters on
    the result, which would decode every text again in further Python workers.
    """
    return F.arrow_udf(_single_json_batches, "string").asNondeterministic()(text)


def _kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def decode_scripts(scripts: list[str]) -> tuple[list[dict], list[str], bool]:
    """JSON-LD values of a page's ld+json scripts, in document order.

    Returns the values the standard rules see (a top-level list opened one
    level; a script that fails to decode split where objects meet), the
    objects the minimal rules see (each script decoded whole, lists not
    opened), and whether some non-blank script failed to decode whole.
    """
    values: list[dict] = []
    whole_objects: list[str] = []
    bad = False
    for raw in scripts:
        whole_objects += [text for whole in _decoded(raw) if isinstance(whole, dict) and (text := _dumps(whole)) is not None]
        script = raw.strip()
        if not script:
            continue
        found = _decoded(script)
        if found and isinstance(found[0], list):
            found = found[0]
        elif not found:
            bad = True
            parts = _OBJECT_SEAM.split(script)
            found = [value for part in parts for value in _decoded(part)] if len(parts) > 1 else []
        values += [{"kind": _kind(value), "json": text} for value in found if (text := _dumps(value)) is not None]
    return values, whole_objects, bad


def scan_page(html: str) -> dict:
    """Markup parts of one page as a plain dict matching ``DOC_TYPE``."""
    scanner = _PageScanner()
    try:
        scanner.feed(html)
        scanner.finish()
    except Exception:
        # html.parser can raise on pathological declarations; keep what was read.
        scanner._flush()
    values, whole_objects, bad = decode_scripts(scanner.scripts)
    return {
        "metas": scanner.metas,
        "canonical": scanner.canonical,
        "title": scanner.title,
        "imgs": scanner.imgs,
        "jsonld": values,
        "whole_objects": whole_objects,
        "n_scripts": len(scanner.scripts),
        "bad_jsonld": bad,
        "text": " ".join(scanner.text_nodes),
    }


def _as_text(raw) -> str:
    if raw is None:
        return ""
    if isinstance(raw, (bytes, bytearray, memoryview)):
        return bytes(raw).decode("utf-8", errors="ignore")
    return raw


def _scan_batches(html_col: str, out_col: str):
    def run(batches):
        for batch in batches:
            names = batch.schema.names
            keep = [i for i, n in enumerate(names) if n != html_col]
            schema = pa.schema([batch.schema.field(i) for i in keep] + [pa.field(out_col, _ARROW_DOC)])
            for part in _parts(batch.column(names.index(html_col))):
                pages = batch[part]
                docs = pa.array([scan_page(_as_text(raw.as_py())) for raw in pages.column(names.index(html_col))], type=_ARROW_DOC)
                yield pa.RecordBatch.from_arrays([pages.column(i) for i in keep] + [docs], schema=schema)

    return run


def with_markup(pages: DataFrame, html_col: str = "raw_html", out_col: str = "doc") -> DataFrame:
    """Replace the HTML column (bytes or text) with a ``doc`` struct of its markup parts.

    Bytes are decoded as UTF-8 with invalid bytes dropped.  One output row per
    input row; no shuffle.  Callers select only the columns they need first,
    so the task carries nothing else beside the page body.
    """
    fields = [f for f in pages.schema.fields if f.name != html_col]
    out_struct = StructType(fields + [StructField(out_col, DOC_TYPE)])
    return pages.mapInArrow(_scan_batches(html_col, out_col), out_struct)
