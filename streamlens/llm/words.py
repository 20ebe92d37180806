"""Reading words out of UTF-8 text in pieces of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: ASCII letters and digits, and every character beyond ASCII.
ALNUM_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Everything but the six ASCII white-space characters.
SPACED_WORD = re.compile(rb"[^\t-\r ]+")
_ALNUM_CUT = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_SPACE_CUT = re.compile(rb"[\t-\r ]")

BLOCK_BYTES = 1 << 22


def word_blocks(data: bytes | None, spaced: bool, block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, A-Z lower-cased, as lists that each cover about ``block_bytes``.

    ``spaced`` words are separated by ASCII white space only; the others consist of ASCII
    letters, digits and characters beyond ASCII. A null text has no words. No word is split
    between two lists, however long it is.
    """
    if not data:
        return
    word, cut = (SPACED_WORD, _SPACE_CUT) if spaced else (ALNUM_WORD, _ALNUM_CUT)
    start = 0
    while start < len(data):
        end = start + block_bytes
        if end < len(data):
            gap = cut.search(data, end)
            end = gap.start() if gap else len(data)
        piece = data[start:end].lower()
        yield piece.split() if spaced else word.findall(piece)
        start = end
