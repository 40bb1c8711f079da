"""Text helpers: UTF-16 ordering, Java double notation, tokens and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_key(col: Column | str) -> Column:
    """Sort key ordering strings by UTF-16 code units.

    Spark compares strings by UTF-8 bytes, which differs from UTF-16 order
    only between U+E000..U+FFFF and characters above U+FFFF.  Big-endian
    UTF-16 bytes compare exactly like UTF-16 code units.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.encode(col, "UTF-16BE")


def java_double(col: Column | str) -> Column:
    """A double in Java notation: 0.25, 0.0, 7.874418037545503E-7."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("string")


def entry_line(w1="w1", w2="w2", w3="w3", p="p") -> Column:
    """The text form of a knowledge base entry: 'w1 w2 w3<TAB>p'."""
    return F.concat(F.concat_ws(" ", F.col(w1), F.col(w2), F.col(w3)), F.lit("\t"), java_double(p))


def tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, \\n and \\r, in order."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^ \t\n\r]+"), 0)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
