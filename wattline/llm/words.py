"""Words of UTF-8 texts, cut with byte tables so that every text is read once in C code."""

from __future__ import annotations

import pyarrow as pa

#: Lower-cases A-Z.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

#: Lower-cases A-Z and turns ASCII other than letters and digits into spaces; other bytes stay.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN).split()
