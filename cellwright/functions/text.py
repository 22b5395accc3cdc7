"""Text, byte and line handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as str.strip() understands it: tab, LF, VT, FF, CR, the
# separators 0x1C-0x1F, space, NEL, no-break space, ogham space mark, U+2000 to
# U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space. Byte 0x01 is not whitespace.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# JSON's insignificant whitespace plus FF and VT, which may surround a reading.
ASCII_SPACE = " \t\n\r\x0c\x0b"

BYTE_ORDER_MARK = "\ufeff"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner characters stay."""
    return F.trim(col, F.lit(UNICODE_SPACE))


def strip_ascii_space(col: Column) -> Column:
    """Remove ASCII whitespace at either end."""
    return F.trim(col, F.lit(ASCII_SPACE))


def utf8_text(value: Column) -> Column:
    """Binary message to text, or null when it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def drop_trailing_cr(col: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def drop_leading_bom(col: Column) -> Column:
    """Remove one byte-order mark at the very start."""
    return F.regexp_replace(col, f"^{BYTE_ORDER_MARK}", "")
