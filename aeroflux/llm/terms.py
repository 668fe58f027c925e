"""Search terms of whole texts, taken from their UTF-8 bytes.

A term is a run of letters and digits, where every character outside ASCII
counts as a letter. Only A-Z are lower-cased, so terms are the same on every
machine, whatever its Unicode tables.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa


def _byte_table(digits: bool) -> bytes:
    """Lower-cases A-Z and turns every byte that ends a term into a space."""
    kept = bytes(b for b in range(256) if b >= 128 or (chr(b).isalnum() and (digits or not chr(b).isdigit())))
    return bytes(ord(chr(b).lower()) if b < 128 and b in kept else b if b in kept else 32 for b in range(256))


def term_splitter(digits: bool = True) -> Callable[[bytes | None], list[bytes]]:
    """A function from a text's bytes to its terms, with repeats; null has none."""
    table = _byte_table(digits)

    def split(text: bytes | None) -> list[bytes]:
        return text.translate(table).split() if text else []

    return split


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of every text of a column."""
    return column.cast(pa.large_binary()).to_pylist()
