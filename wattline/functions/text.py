"""Text helpers for raw export lines and broker payloads."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s under UNICODE_CHARACTER_CLASS: tab, CR, U+0085, U+00A0,
# U+3000, ...) plus the information separators U+001C-U+001F.  Zero-width space and the
# byte-order mark are not white space and survive.
_OUTER_WHITESPACE = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"


def strip_outer_whitespace(col: Column) -> Column:
    """Remove Unicode white space at both ends of a string; inner text is untouched."""
    return F.regexp_replace(col, _OUTER_WHITESPACE, "")


def standard_code(col: Column) -> Column:
    """A code in one spelling: full-width characters as ASCII, a-z in upper case, no outer white space."""
    ascii_marks = "".join(map(chr, range(0x21, 0x7F)))
    full_width = "".join(chr(ord(c) + 0xFEE0) for c in ascii_marks)
    return F.translate(strip_outer_whitespace(col), full_width + string.ascii_lowercase, ascii_marks.upper() + string.ascii_uppercase)


def decode_utf8(col: Column) -> Column:
    """Bytes to text as UTF-8, replacing invalid byte sequences with U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(col.cast("string"))


def encode_utf8(col: Column) -> Column:
    """Text to its UTF-8 bytes."""
    return F.encode(col, "UTF-8")
