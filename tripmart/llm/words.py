"""Words of whole texts as bytes, in slices of bounded size however long a text is."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of one text that are split into words at once.
SLICE_BYTES = 2**20


def word_slices(text: bytes | None, size: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    r"""Words of a UTF-8 text between the separators ``[\x20\x09-\x0D]``, about ``size`` bytes at a time.

    No word is cut: a slice goes on to the end of the word it would end in.
    NULL has no words.
    """
    if text is None:
        return
    if len(text) <= size:
        yield text.split()
        return
    rest = b""
    for at in range(0, len(text), size):
        piece = text[at : at + size]
        words = piece.split()
        if not words:  # only separators
            if rest:
                yield [rest]
                rest = b""
            continue
        if rest and not piece[:1].isspace():
            words[0] = rest + words[0]
        elif rest:
            words.insert(0, rest)
        rest = b"" if piece[-1:].isspace() else words.pop()
        yield words
    if rest:
        yield [rest]
