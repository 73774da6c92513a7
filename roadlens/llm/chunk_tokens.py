"""Fast exact tokenization of whole texts through a cache of chunks.

A byte-pair tokenizer never merges across the places where it first splits a text. Texts of one corpus share most of
their words, so each worker encodes every distinct word once and looks up the rest.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import Any

import numpy as np
import tokenizers

# Chunks kept by a worker, in two halves: when the newer is full, the older goes. Longer chunks are encoded each time.
MOST_CHUNKS = 600_000
LONGEST_CHUNK = 100

# For a tokenizer that keeps white space: a word with the space before it, or white space that precedes no word.
SPACED_CHUNKS = re.compile(rb" ?\S+|\s+(?!\S)|\s")
# Between chunks that are encoded as one text. No tokenizer that drops white space joins it to anything else.
SEPARATOR = b" \x01 "
# Latin letters, most of them composed, and anything else.
LATIN = range(0x21, 0x250)
BEYOND_LATIN = re.compile(f"[^\\x00-{chr(LATIN[-1])}]")
# White space beyond ASCII, which may merge with the ASCII white space beside it.
OTHER_SPACE = re.compile("[" + "".join(map(chr, (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))) + "]")


class ChunkTokens:
    """What ``value`` makes of the token ids of each chunk of a text.

    ``keeps_space`` says whether the tokenizer encodes white space and case; if not, it must ignore both. Special tokens
    within texts are treated as the tokenizer does by default, and none is added.
    """

    def __init__(self, tokenizer_path: str, keeps_space: bool, value: Callable[[list[int]], Any]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space, self.value = keeps_space, value
        alone = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        self.separator = alone[0] if len(alone) == 1 and not keeps_space else None
        self.without_normalizer = self._without_normalizer()
        self.known: dict[bytes, Any] = {}
        self.older: dict[bytes, Any] = {}

    def __call__(self, text: str) -> Iterable[Any]:
        """Values of the chunks of ``text`` in order."""
        raw = text.encode() if self.keeps_space else text.encode().lower()
        if any(token in raw for token in self.special) or (
                self.keeps_space and not text.isascii() and OTHER_SPACE.search(text)):
            return [self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)]
        chunks = SPACED_CHUNKS.findall(raw) if self.keeps_space else raw.split()
        values = list(map(self.known.get, chunks))
        if None in values:
            found = self._find({chunk for chunk, value in zip(chunks, values) if value is None})
            values = [found[chunk] if value is None else value for chunk, value in zip(chunks, values)]
        return values

    def _find(self, missing: set[bytes]) -> dict[bytes, Any]:
        """Values of chunks that are not among the newer ones, which they join."""
        found = {chunk: self.older[chunk] for chunk in missing if chunk in self.older}
        unknown = list(missing.difference(found))
        if unknown:
            found.update(zip(unknown, map(self.value, self._encode(unknown))))
        if len(self.known) > MOST_CHUNKS // 2:
            self.older, self.known = self.known, {}
        self.known.update((chunk, value) for chunk, value in found.items() if len(chunk) <= LONGEST_CHUNK)
        return found

    def _without_normalizer(self) -> tokenizers.Tokenizer | None:
        """A tokenizer for lower-case Latin text, if that is all that the normalizer makes of Latin characters.

        It gives the same ids in half the time.
        """
        normalizer = self.tokenizer.normalizer
        if normalizer is None or any(
                normalizer.normalize_str(char) != char.lower() for char in map(chr, LATIN) if not char.isspace()):
            return None
        # The vocabulary is shared, as it takes most of a tokenizer's memory.
        plain = tokenizers.Tokenizer(self.tokenizer.model)
        plain.pre_tokenizer = self.tokenizer.pre_tokenizer
        return plain

    def _encode(self, chunks: list[bytes]) -> list[list[int]]:
        """Token ids of each chunk; all in one text where they can be told apart again, which is far faster."""
        if self.separator is None or any(SEPARATOR[1] in chunk for chunk in chunks):
            encoded = self.tokenizer.encode_batch_fast([x.decode() for x in chunks], add_special_tokens=False)
            return [x.ids for x in encoded]
        text, tokenizer = SEPARATOR.join(chunks).decode(), self.tokenizer
        if self.without_normalizer and not BEYOND_LATIN.search(text):
            text, tokenizer = text.lower(), self.without_normalizer
        ids = tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        ends = [*np.flatnonzero(np.array(ids) == self.separator).tolist(), len(ids)]
        return [ids[start + 1:end] for start, end in zip([-1, *ends], ends)]


@lru_cache(maxsize=4)
def chunk_tokens(tokenizer_path: str, keeps_space: bool, value: Callable[[list[int]], Any]) -> ChunkTokens:
    """The worker's own ``ChunkTokens``, kept from one task to the next."""
    return ChunkTokens(tokenizer_path, keeps_space, value)


def tokenizer_version(tokenizer_path: str) -> str:
    """Digest of a tokenizer file and of the library release that reads it."""
    with open(tokenizer_path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()
