"""Words of a text as byte strings: runs of letters, or of letters and digits.

Only A to Z are lower-cased, and every character outside ASCII belongs to a word, so
words are cut from the UTF-8 bytes without looking at characters: all other bytes
become blanks in one step.
"""

from __future__ import annotations

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_DIGITS = b"0123456789"


def _blanked(kept: bytes) -> bytes:
    lowered = bytes(range(256)).translate(bytes.maketrans(_LETTERS.upper(), _LETTERS))
    return bytes(byte if byte >= 0x80 or byte in kept else 0x20 for byte in lowered)


LETTERS = _blanked(_LETTERS)
LETTERS_AND_DIGITS = _blanked(_LETTERS + _DIGITS)


def words(text: str | None, kept: bytes = LETTERS) -> list[bytes]:
    """The words of ``text`` in order; null has none."""
    return text.encode("utf-8", "surrogatepass").translate(kept).split() if text else []
