"""Words of a text as UTF-8 bytes, the form the text operators count and compare."""

from __future__ import annotations

# ASCII letters and digits and everything beyond ASCII belong to words; A-Z is lower-cased.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def folded_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation; a null text has none."""
    return text.encode().translate(_FOLD).split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """What stands between ASCII white space; a null text has no words."""
    return text.encode().split() if text else []
