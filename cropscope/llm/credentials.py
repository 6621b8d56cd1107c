"""Find secrets in texts: clear ones by their form, weak ones by the company they keep.

A user name, a random-looking string or an address alone is no leak. Together they are a
working credential. Parts that look weak by themselves are therefore reported only where
the parts that complete them lie in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
MIN_ASSIGNED = 6
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"[0-9a-f]{24,}")

RANDOM_WORD = re.compile(r"[A-Za-z0-9+/_=-]{32,}")
NAMED_USER = re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]+""", re.IGNORECASE | re.ASCII)
MAIL_ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63})+", re.ASCII)
NAMED_HOST = re.compile(r"""\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[^\s"',;]+""", re.IGNORECASE | re.ASCII)
LOCATOR = re.compile(r"""\b[a-z][a-z0-9+.-]{0,30}://[^\s"'<>]+""", re.IGNORECASE | re.ASCII)
BLANK_LINES = re.compile(r"\n[^\S\n]*\n")

# Parts belong together within this many characters and with no blank line between them.
REACH = 300

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "identifier", "secret", "endpoint")


class Span(NamedTuple):
    start: int
    rank: int  # place of the kind in KINDS
    end: int


def _spans(kind: str, pattern: re.Pattern, text: str) -> list[Span]:
    return [Span(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]


def _clear_spans(text: str) -> list[Span]:
    assigned = ASSIGNED.finditer(text) if "=" in text or ":" in text else ()
    found = [Span(m.start(), 0, m.end()) for m in assigned if len(m[1]) >= MIN_ASSIGNED]
    return found + _spans("access", ACCESS_ID, text) + _spans("hex", HEX_KEY, text)


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """The spans that overlap none of the others, which are sorted and may overlap each other."""
    starts, reach = [o.start for o in others], []
    for o in others:
        reach.append(max(o.end, reach[-1]) if reach else o.end)

    def free(s: Span) -> bool:
        before = bisect_left(starts, s.end)
        return not before or reach[before - 1] <= s.start

    return [s for s in spans if free(s)]


def _joined(spans: list[Span], partners: list[Span], breaks: list[int]) -> list[Span]:
    """The spans with a partner in their scope.

    A scope reaches REACH characters to both sides, or to the next blank line. All starts
    are sorted, so the nearest partner on each side decides.
    """
    starts = sorted(p.start for p in partners)

    def near(a: int, b: int) -> bool:
        return abs(a - b) <= REACH and bisect_left(breaks, a) == bisect_left(breaks, b)

    def met(s: Span) -> bool:
        at = bisect_left(starts, s.start)
        return any(near(s.start, p) for p in starts[max(at - 1, 0):at + 1])

    return [s for s in spans if met(s)]


def _is_random(word: str) -> bool:
    """Capital and small letters and digits, as generated keys have them."""
    return any(map(str.isdigit, word)) and word.upper() != word != word.lower()


def secret_spans(text: str | None) -> list[Span]:
    """Clear secrets and completed weak ones, by start and then kind."""
    if not text:
        return []
    clear = sorted(_clear_spans(text))
    random = [s for s in _spans("secret", RANDOM_WORD, text) if _is_random(text[s.start:s.end])]
    if not clear and not random:
        return []
    random = _apart(random, clear)
    access = [s for s in clear if KINDS[s.rank] == "access"]
    secrets = [s for s in clear if KINDS[s.rank] != "access"] + random
    named = _spans("identifier", NAMED_USER, text) + (_spans("identifier", MAIL_ADDRESS, text) if "@" in text else [])
    named = _apart(named, clear)
    places = _spans("endpoint", NAMED_HOST, text) + (_spans("endpoint", LOCATOR, text) if "://" in text else [])
    places = _apart(places, clear)
    breaks = [m.start() for m in BLANK_LINES.finditer(text)]
    identifiers = named + access
    completed = _joined(random, identifiers, breaks) + _joined(named, secrets, breaks) \
        + _joined(_joined(places, identifiers, breaks), secrets, breaks)
    return sorted(clear + completed)


def _find(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in secret_spans(t)] for t in texts], dtype=object)


def find_secrets(text: Column | str) -> Column:
    """All secrets of a text as (kind, start, end), counted in characters, end exclusive.

    Clear kinds are ``assign`` (a password, secret, token or key set to a value), ``access``
    (a cloud access id) and ``hex`` (a long hexadecimal key). These weak kinds need others in
    their scope: a random ``secret`` needs an identifier, an ``identifier`` (a named user or a
    mail address) needs a secret, and an ``endpoint`` needs both.

    A null or empty text has none. Time grows with the length of a text, and with the
    logarithm of its number of parts. Equal texts give equal results.
    """
    return F.pandas_udf(_find, "array<struct<kind: string, start: long, end: long>>")(text)
