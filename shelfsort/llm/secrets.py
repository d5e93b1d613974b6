"""Secrets in texts: fixed patterns, and values that are hard to guess.

Besides access keys, long hexadecimal strings and plain assignments, a value
that follows a credential word is judged by how many guesses it would take.
Dynamic programming cuts the value into words, dates, repeats, keyboard walks
and brute-force characters at the least total cost; a value above the limit is
a secret, while ``changeme`` or ``password123`` is a placeholder.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from math import log10

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds in the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
#: log10 of the guesses from which a value counts as a secret.
HARD_TO_GUESS = 8.0
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_-]?key|credentials?)["']?\s*+(?:[:=]|(is)\s)\s*+["']?([^\s"'<>]{6,})""",
    re.IGNORECASE | re.ASCII,
)
#: What sets a credential apart from a word of a sentence, punctuation at its end aside: a digit or symbol among its letters.
_UNLIKE_A_WORD = re.compile(r"(?=[^a-z]*[a-z]).*[0-9#$%^&*+=@!?~|\\].*[^.,;:!?)]", re.IGNORECASE | re.DOTALL)
#: One of these is in every text that a credential pattern can match.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential")

# Words that people choose for passwords and placeholders, most common first.
_WORDS = (
    "password admin welcome login user test changeme secret letmein master example qwerty dragon monkey love hello "
    "sunshine princess football baseball shadow superman batman freedom summer winter spring autumn monday friday "
    "default guest root service system server database token access private public sample placeholder your here "
    "my the and for with this that from have not you are all one new key api pass word name value string none null "
    "true false enter insert replace required optional hidden redacted"
).split()
_RANK = {word: k for k, word in enumerate(_WORDS, 2)}
_LONGEST = max(map(len, _WORDS))
# Rows of neighbouring keys, with the digits and the alphabet in order.
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgb")
_STEPS = {pair for row in _ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:])}
_DATE = re.compile(
    r"(?:19|20)\d\d(?:([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.DOTALL)


def guesses_log10(value: str) -> float:
    """log10 of the guesses needed for ``value``, by its cheapest segmentation."""
    low = value.lower() if value.isascii() else "".join(c.lower() if c.isascii() else c for c in value)
    best = [0.0] + [float("inf")] * len(value)
    walk = repeated = 0
    for at, char in enumerate(low):
        here = best[at]

        def reach(end: int, cost: float) -> None:
            best[end] = min(best[end], here + cost)

        reach(at + 1, 1.0 if char.isdigit() else log10(26) if char.isalpha() else log10(33))
        for end in range(at + 3, min(at + _LONGEST, len(low)) + 1):
            if rank := _RANK.get(low[at:end]):
                reach(end, log10(rank) + (0 if value[at:end] == low[at:end] else log10(2)))
        if char.isdigit() and (date := _DATE.match(low, at)):
            reach(date.end(), log10(150) if date.end() - at == 4 else log10(150 * 365))
        # A repeat is taken whole, from its start: a long one is read once, not from each of its characters.
        if at >= repeated and (again := _REPEAT.match(low, at)):
            unit, repeated = again[1], again.end()
            reach(again.end(), len(unit) * log10(26) + log10(len(again[0]) / len(unit)))
        walk = max(walk, at)
        while walk + 1 < len(low) and (low[walk], low[walk + 1]) in _STEPS:
            walk += 1
        if walk - at >= 3:
            reach(walk + 1, log10(47) + log10(walk + 1 - at))
    return best[-1]


def find_secrets(text: str) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, guesses)`` by start, then kind; ends are exclusive.

    ``guesses`` is the log10 guess cost of the value after a credential word.
    Kind ``guess`` is such a value that fixed patterns don't cover whole; it may
    overlap their findings.
    """
    found = [("access", *m.span(), None) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        # A value that is too short still uses up its text: what follows is searched after it.
        found += [("assign", *m.span(), guesses_log10(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        starts, ends = [], []  # of the stretches that fixed patterns cover
        for start, end in sorted((start, end) for _, start, end, _ in found):
            if ends and start <= ends[-1]:
                ends[-1] = max(ends[-1], end)
            else:
                starts.append(start)
                ends.append(end)
        for m in _CONTEXT.finditer(text):
            if m[1] and not _UNLIKE_A_WORD.match(m[2]):
                continue  # "the password is incorrect" tells no password
            before = bisect_right(starts, m.start(2))
            if not before or ends[before - 1] < m.end(2):
                if (cost := guesses_log10(m[2])) >= HARD_TO_GUESS:
                    found.append(("guess", *m.span(2), cost))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def secrets_column(text: str) -> Column:
    """Findings of a text column as an array of structs; null counts as empty."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "guesses": pa.float64()}))

    def scan(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "guesses")
        return pa.array([[dict(zip(names, f)) for f in find_secrets(t.as_py() or "")] for t in texts], kind)

    return F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long,guesses:double>>")(F.col(text))


def mask_secrets(text: str) -> str:
    """``text`` with each secret, or run of overlapping secrets, masked."""
    out, done = [], 0
    for _, start, end, _ in find_secrets(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in column ``text`` masked; null stays null."""

    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([mask_secrets(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return docs.withColumn(text, F.arrow_udf(mask, "string")(F.col(text)))
