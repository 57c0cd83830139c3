"""The pieces that byte-pair tokenizers encode one by one, found for many texts at once.

Both patterns split texts at changes between letters, numbers, white space and
other characters, so the pieces follow from each character's class and those of
its neighbours.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER, BREAK = range(5)
SHORT_ENDINGS = [ord(c) for c in "stmd"]
LONG_ENDINGS = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, everything):
            a, b = ord(found[0][0]), ord(found[0][-1])
            classes[a : b + 1] = kind
    return classes


def _layout(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points and classes of all texts, each followed by one break."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = character_classes()[points]
    classes[np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1] = BREAK
    return points, classes


def _cut_short_endings(points: np.ndarray, starts: np.ndarray) -> None:
    """Makes 's 't 'm 'd 're 've 'll pieces of their own where a piece begins with the apostrophe."""
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    at = np.flatnonzero(starts & (points == 0x27))
    one, two = padded[at + 1], padded[at + 2]
    long = np.zeros(len(at), bool)
    for a, b in LONG_ENDINGS:
        long |= (one == a) & (two == b)
    short = np.isin(one, SHORT_ENDINGS)
    starts[at[short | long] + 1] = False
    starts[at[short] + 2] = True
    starts[at[long] + 3] = True


def _spans(points, classes, starts, dropped) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and lengths of the pieces in the UTF-8 form, and each piece's text number."""
    widths = (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int64)
    bytes_before = np.concatenate([[0], np.cumsum(widths)])
    at = np.flatnonzero(starts)
    text = np.cumsum(classes == BREAK)[at]
    kept = ~np.isin(classes[at], dropped)
    text -= classes[at] == BREAK
    ends = np.append(at[1:], len(points))
    return bytes_before[at][kept], (bytes_before[ends] - bytes_before[at])[kept], text[kept]


def pieces_with_spaces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

    Starts are byte positions in the texts' UTF-8 form, each text followed by one line feed.
    """
    points, classes = _layout(texts)
    starts = np.concatenate([[True], classes[1:] != classes[:-1]])[: len(points)]
    before_word = np.flatnonzero((classes[:-1] == SPACE) & (classes[1:] != SPACE) & (classes[1:] != BREAK))
    starts[before_word] = True
    starts[before_word[points[before_word] == 0x20] + 1] = False
    _cut_short_endings(points, starts)
    starts[classes == BREAK] = True
    return _spans(points, classes, starts, [BREAK])


def pieces_without_spaces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``, positions as above."""
    points, classes = _layout(texts)
    starts = np.concatenate([[True], classes[1:] != classes[:-1]])[: len(points)]
    starts[classes == NUMBER] = True
    _cut_short_endings(points, starts)
    return _spans(points, classes, starts, [BREAK, SPACE])
