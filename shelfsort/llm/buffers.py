"""Texts of an Arrow column as byte strings, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of text handled at a time by the array code of this package.
PIECE = 1 << 20


def pieces(texts: pa.Array, size: int = PIECE) -> Iterator[list[bytes]]:
    """Lists of UTF-8 texts of about ``size`` bytes; null counts as empty.

    A text is never cut: one longer than ``size`` comes alone.
    """
    piece, held = [], 0
    for text in texts:
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        if piece and held + len(data) > size:
            yield piece
            piece, held = [], 0
        piece.append(data)
        held += len(data)
    if piece:
        yield piece
