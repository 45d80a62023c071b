"""Text helpers: statement cut-out by UTF-16 offsets, marker extraction, name matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.functions.time import col_


def statement_text(batch, start, end) -> Column:
    """Cut a statement out of its batch by the byte offsets of its UTF-16 text.

    Code units from ``start/2`` (0-based) through ``end/2`` inclusive; ``end = -1`` means to the
    end of the batch. Surrogate pairs stay intact, so emoji and accents survive the cut.
    """
    b = F.encode(col_(batch), "UTF-16LE")
    s_unit = F.floor(col_(start) / 2).cast("int")
    e_unit = F.floor(col_(end) / 2).cast("int")
    pos = s_unit * 2 + 1
    length = F.when(col_(end) == -1, F.octet_length(b) - s_unit * 2).otherwise((e_unit - s_unit + 1) * 2)
    cut = F.substring(b, pos, F.greatest(length, F.lit(0)))
    return F.decode(cut, "UTF-16LE")


def utf16_length(text) -> Column:
    """Number of UTF-16 code units of a string."""
    return (F.octet_length(F.encode(col_(text), "UTF-16LE")) / 2).cast("int")


def between_markers(text, left: str, right: str) -> Column:
    """Text between the first ``left`` marker and the next ``right`` marker; NULL if absent."""
    import re

    pattern = re.escape(left) + "(.*?)" + re.escape(right)
    t = col_(text)
    return F.when(t.rlike(pattern), F.regexp_extract(t, pattern, 1))


def after_last(text, delimiter: str) -> Column:
    """What follows the last ``delimiter``; NULL if there is none."""
    t = col_(text)
    return F.when(F.contains(t, F.lit(delimiter)), F.substring_index(t, delimiter, -1))


def name_key(name, ignore_accents: bool = False) -> Column:
    """Matching key for database and object names that ignores case and, if asked, accents."""
    return F.collate(col_(name), "UNICODE_CI_AI") if ignore_accents else F.lower(col_(name))


def contains_ci(text, term: str) -> Column:
    """True when ``text`` contains the literal ``term`` ignoring case (Unicode lower-casing)."""
    return F.contains(F.lower(col_(text)), F.lower(F.lit(term)))
