"""Statistics of a whole text that tell prose from junk in any language."""

from __future__ import annotations

import numpy as np

NAMES = ("bytes", "words", "word_length", "distinct_words", "repeated_words", "upper_case", "digits", "punctuation",
         "symbols", "exclamations", "beyond_ascii", "lines", "distinct_lines", "symbol_words")

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_PUNCTUATION = np.isin(_BYTES, list(b".,;:?'\"()-"))
_LETTER = _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | (_BYTES >= 128)
_SYMBOL = (_BYTES > 32) & ~(_LETTER | _DIGIT | _PUNCTUATION)
_CLASSES = np.array([_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _BYTES == ord("!"), _BYTES >= 128], float)


def text_statistics(text: str) -> np.ndarray:
    """One number for each of ``NAMES``. Shares are square roots, which spreads small shares; empty texts give zeros."""
    raw = text.encode()
    words, lines = raw.split(), raw.splitlines()
    if not words:
        return np.zeros(len(NAMES))
    shares = _CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    upper, digits, punctuation, symbols, exclamations, beyond = np.sqrt(shares)
    repeated = sum(map(bytes.__eq__, words[1:], words)) / len(words)
    # Words that end in a symbol, which is also how words alone between bars or stars look.
    marked = sum(word[-1] in b"!#$%&*|+=~^@<>\\/_" for word in words) / len(words)
    return np.array([
        np.log1p(len(raw)), np.log1p(len(words)), np.log(len(raw) / len(words)), len(set(words)) / len(words),
        np.sqrt(repeated), upper, digits, punctuation, symbols, exclamations, beyond, np.log1p(len(lines)),
        len(set(lines)) / len(lines), np.sqrt(marked)])
