"""How many guesses a password takes an attacker who knows how people choose them.

The password is cut into parts, each of which is a common word, a date, a repeat, a walk over neighbouring keys, or
characters without a pattern. The guesses of the parts multiply, and the cheapest cut counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

# Common parts of passwords and placeholders, most frequent first.
COMMON_WORDS = (
    "password", "admin", "secret", "welcome", "test", "example", "changeme", "default", "user", "root", "login",
    "master", "dragon", "monkey", "letmein", "football", "baseball", "sunshine", "princess", "shadow", "hello", "pass",
    "love", "summer", "winter", "spring", "autumn", "king", "hunter", "super", "star", "magic", "guest", "demo", "temp",
    "your", "my", "the", "key", "token", "here", "api", "none", "null", "true", "false", "string", "value", "name",
    "database", "server", "backup", "company", "office", "service", "public", "private", "local", "dev", "prod",
    "staging", "system", "access", "account", "security", "computer", "internet", "google", "orange", "banana", "apple",
    "cookie", "coffee", "cheese", "chocolate", "flower", "ginger", "purple", "yellow", "green", "black", "white", "red",
    "blue", "silver", "golden", "happy", "lucky", "angel", "tiger", "eagle", "monday", "friday", "sunday", "january",
    "april", "june", "july", "august", "october", "london", "paris", "berlin", "madrid")
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
# Letters behind common substitutions.
PLAIN = str.maketrans("@4301!$57", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:(?:19|20)?\d\d)")
DATE_LENGTHS = range(4, 11)
# A longer unit takes more guesses by itself than any secret needs.
LONGEST_UNIT = 32
# An attacker tries no more repetitions than this, so further ones add nothing.
MOST_REPEATS = 99
LONG_REPEATS = re.compile(rf"(.{{1,{LONGEST_UNIT}}}?)\1{{{MOST_REPEATS},}}", re.DOTALL)

_WALKS = tuple(walk for row in KEYBOARD_ROWS for walk in (row, row[::-1]))
_LONGEST_ROW = max(map(len, KEYBOARD_ROWS))


class GuessCost:
    """Costs for an attacker who tries ``COMMON_WORDS`` and then ``more_words``, most frequent first."""

    def __init__(self, more_words: Iterable[str] = ()):
        self.ranks: dict[str, int] = {}
        for word in (*COMMON_WORDS, *more_words):
            self.ranks.setdefault(word, len(self.ranks) + 1)
        self.longest_word = max(map(len, self.ranks))

    def __call__(self, password: str, enough: float = math.inf) -> float:
        """Decimal logarithm of the guesses that the cheapest segmentation takes; from ``enough`` on just ``enough``."""
        password = LONG_REPEATS.sub(lambda match: match[1] * MOST_REPEATS, password)
        each = _free_cost(password) / len(password) if password else 0.0
        cheapest, reached = defaultdict(lambda: enough, {0: 0.0}), 0
        for start in range(len(password)):
            cost = cheapest.pop(start, enough)
            if cost < enough:
                for end, more in chain([(start + 1, each)], self._patterns(password, start)):
                    if cost + more < cheapest[end]:
                        cheapest[end] = cost + more
                        reached = max(reached, end)
            elif start >= reached:
                return enough
        return cheapest[len(password)]

    def _patterns(self, password: str, start: int) -> Iterator[tuple[int, float]]:
        """End and cost of every word, walk, date and repeat that starts at ``start``."""
        for end in range(start + 1, min(len(password), start + self.longest_word) + 1):
            part = password[start:end]
            low = part.lower()
            if rank := self.ranks.get(low) or 2 * self.ranks.get(low.translate(PLAIN), 0):
                yield end, math.log10(rank * (1 if part == low else 2) + 1)
        for end in range(start + 3, min(len(password), start + _LONGEST_ROW) + 1):
            low = password[start:end].lower()
            if not any(low in walk for walk in _WALKS):
                break
            yield end, math.log10(2 * len(_WALKS) * 10 * len(low))
        if password[start].isdigit():
            for size in DATE_LENGTHS:
                if start + size <= len(password) and DATE.fullmatch(password, start, start + size):
                    yield start + size, math.log10(200 * (12 if size > 4 else 1) * (31 if size > 7 else 1))
        for size in range(1, min(LONGEST_UNIT, (len(password) - start) // 2) + 1):
            unit, times = password[start:start + size], 2
            while password.startswith(unit, start + (times - 1) * size):
                yield start + times * size, _free_cost(unit) + math.log10(min(times, MOST_REPEATS))
                times += 1


def _free_cost(part: str) -> float:
    """Guesses for characters without a pattern, from the kinds of characters that occur."""
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    size = sum(n for kind, n in kinds if any(map(kind, part)))
    return len(part) * math.log10(size + (33 if not part.isalnum() else 0) or 100)
