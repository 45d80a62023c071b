"""Extended-event XML as typed columns, parsed on the JVM with ``from_xml``.

An event document is ``event[@name]`` with repeated ``data[@name]`` and ``action[@name]`` elements,
each holding a ``value`` (and sometimes a ``text``) child. One ``from_xml`` call per document
turns it into arrays of (name, value, text) structs; fields are then picked by name with array
filters, so a document is parsed once however many fields are read. Documents that do not parse
are flagged through the corrupt-record column instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.functions.time import col_

_ITEM = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("text", T.StringType()),
])

EVENT_XML_SCHEMA = T.StructType([
    T.StructField("_name", T.StringType()),
    T.StructField("data", T.ArrayType(_ITEM)),
    T.StructField("action", T.ArrayType(_ITEM)),
    T.StructField("_corrupt_record", T.StringType()),
])

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
            "ignoreSurroundingSpaces": "false"}


# Parts of a document in which markup means nothing.
_OPAQUE = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"


def ends_with_event(xml: Column) -> Column:
    """Whether nothing but white space, comments and instructions follows the document's ``event`` element;
    the parser itself would not notice text or a second element there."""
    at_end = F.instr(xml, "</event>") == F.char_length(xml) - 7  # the usual case, without a closer look
    return at_end | ~F.regexp_replace(xml, _OPAQUE, "").rlike(r"(?s)(</event\s*>|^\s*<event[^<>]*/>)\s*\S")


def parse_event(xml) -> Column:
    """Parse an event document into a struct of ``data`` and ``action`` arrays; NULL if more than one
    document is there."""
    x = col_(xml)
    return F.from_xml(F.when(ends_with_event(x), x), EVENT_XML_SCHEMA, _OPTIONS)


def is_malformed(parsed) -> Column:
    p = col_(parsed)
    return p.isNull() | p["_corrupt_record"].isNotNull()


def _first(items: Column, name: str, child: str) -> Column:
    return F.get(F.filter(items, lambda x: x["_name"] == name), 0)[child]


def event_field(parsed, name: str, child: str = "value") -> Column:
    """Child ``child`` of the first ``data`` element named ``name``, else of the first ``action``."""
    p = col_(parsed)
    return F.coalesce(_first(p["data"], name, child), _first(p["action"], name, child))


def event_data(parsed, name: str, child: str = "value") -> Column:
    """Child ``child`` of the first ``data`` element named ``name`` only."""
    return _first(col_(parsed)["data"], name, child)


def event_action(parsed, name: str, child: str = "value") -> Column:
    """Child ``child`` of the first ``action`` element named ``name`` only."""
    return _first(col_(parsed)["action"], name, child)


def hash_key(decimal_text) -> Column:
    """A 64-bit hash written in decimal (unsigned, or signed two's complement) as 16 upper-case hex
    digits, the form plan-cache statistics use; NULL when absent, not a number or beyond 64 bits."""
    t = F.trim(col_(decimal_text))
    fits = t.try_cast("decimal(38,0)").between(F.lit(Decimal(-2 ** 63)), F.lit(Decimal(2 ** 64 - 1)))
    return F.when(t.rlike("^-?[0-9]+$") & fits, F.lpad(F.upper(F.conv(t, 10, 16)), 16, "0"))
