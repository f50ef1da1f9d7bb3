"""Secrets in texts: fixed patterns, and password-like values by their cost to guess.

The patterns find keys, tokens and passwords of some length.  Beyond them, a value that
stands where a credential belongs is taken for a secret if guessing it is expensive.
Its cost is that of the cheapest way to put it together from common words, other words,
dates, repeats, keyboard walks and single characters, found by dynamic programming.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A run of hexadecimal digits is matched as a whole or, if it is short, not at all.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
LEAST_ASSIGN, LEAST_ACCESS = 12, 18

# Names that announce a credential, with what may stand between them and the value.
CONTEXT = re.compile(
    r"""(?ia:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|(?:access|private|signing)[_-]?key|credentials?)"""
    r"""["']?\x20*(?::=|=>|[:=])\x20*["']?([^\x00-\x20"'<>]{6,})""")
CLOSING = ".,;:)]}"
# Log10 of the guesses from which a value counts as a secret: that of eight random letters and digits.
LEAST_COST = 8.0

KINDS = ("assign", "access", "hex", "guess")

COMMON_WORDS = """password secret admin login welcome letmein monkey dragon master shadow sunshine princess football
baseball superman batman trustno hello freedom whatever michael jordan hunter ranger buster thomas tigger robert soccer
killer charlie andrew michelle love jessica pepper daniel access joshua maggie starwars silver william dallas yankees
ashley hockey george computer internet service server root user guest test testing example sample demo default change
changeme replace your here none null true false token key value string placeholder redacted hidden private public
database mysql oracle postgres production staging develop summer winter spring autumn january february march april
june july august september october november december monday friday company office london paris berlin madrid""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("013457@$!", "oleastasi")

# Each letter with those that often follow it in words of European languages.
PAIRS = """aabcdfghiklmnoprstuvy baeilorsu cacehiklortu dadeiosu eacdefghilmnopqrstuvxz faefioru gaehinoru haeinort
iabcdefghjlmnoprstvz keit ladehilostuy mabeimops nacdefgilnostuvy obcdefgilmnoprstuvw paehiloprtu qu
racdeiklmnoprstuvy sacehilopstu taehilorstuyz uabcdefgilmnprstx vaeio waehino xcept yps zu""".split()
# A run of letters of which most pairs are such is taken for a word out of a large dictionary.
WORD_RUN = re.compile(r"[A-Z]?[a-z]{5,}|[A-Z]{6,}")
WORD_PAIRS, WORD_COST = 0.8, 5.0

# Source code often names where a credential comes from instead of holding it.
PLACEHOLDER = re.compile(r"[$%#]?[{(<\[]|\$[A-Za-z_]|\\")
ADDRESS = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[^\W\d_]+|\d{3,}")
CODE_WORDS = set("""arg args arn attr auth aws byte bytes char cfg conf config ctx db def dict doc env environ err file find flag float fmt
form func get getenv hex http id idx int io json kwargs jwt len list log map match max min model msg new nil obj opt optional opts os param
params parse pop ptr pwd query raw read ref req request resp res self session set settings sha size sql sys std str string strip sub sync tmp tuple
type uint url user usr util val var vec yaml""".split())
# A name holds a sign that joins or ends words in code, or capitals within a word, and this share of it is words.
NAME_SIGN = re.compile(r"[_.(\[]|->|[a-z](?:::?[a-z]|[A-Z])")
NAME_SHARE, NAME_PAIRS = 0.6, 0.6

# Letters and digits are guessed as one of so many, other characters as one of more.
CHAR_COST, SIGN_COST = 1.0, 1.5
LONGEST_WORD = max(map(len, COMMON_WORDS))


class Span(NamedTuple):
    start: int
    end: int
    kind: int
    value: int  # where the secret itself begins


def _walk_steps() -> dict[str, set[str]]:
    """For each key the ones that a walk along a row, either way, goes to next."""
    steps: dict[str, set[str]] = {}
    for row in KEYBOARD_ROWS:
        for a, b in zip(row, row[1:]):
            steps.setdefault(a, set()).add(b)
            steps.setdefault(b, set()).add(a)
    return steps


_WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(COMMON_WORDS, 1)}
_STEPS = _walk_steps()
_FOLLOWS = {a + b for a, *others in PAIRS for b in others}
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                   r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?\d\d|(?:19|20)\d\d)")


def guess_cost(value: str) -> float:
    """Log10 of the guesses for a value, over all ways to cut it into known spans."""
    n = len(value)
    lower = value.lower()
    plain = lower.translate(LEET)
    reach: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for i in range(n):
        for end in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            cost = _WORD_COST.get(lower[i:end], _WORD_COST.get(plain[i:end]))
            if cost is not None:
                capitals = value[i:end] != lower[i:end]
                swapped = lower[i:end] not in _WORD_COST
                reach[i].append((end, cost + 0.5 * capitals + 0.5 * swapped))
        if date := _DATE.match(value, i):
            reach[i].append((date.end(), 2.1 if date.end() - i == 4 else 4.6))
    for run in WORD_RUN.finditer(value):
        letters = run[0].lower()
        if sum(a + b in _FOLLOWS for a, b in zip(letters, letters[1:])) >= WORD_PAIRS * (len(letters) - 1):
            reach[run.start()].append((run.end(), WORD_COST + 0.5 * (letters != run[0])))
    # Runs of one character and walks are found from their first character on.
    i = 0
    while i < n:
        end = i + 1
        while end < n and value[end] == value[i]:
            end += 1
        if end - i >= 3:
            reach[i].append((end, CHAR_COST + math.log10(end - i)))
        i = end
    i = 0
    while i + 1 < n:
        end = i + 1
        while end < n and lower[end] in _STEPS.get(lower[end - 1], ()):
            end += 1
        if end - i >= 4:
            reach[i].append((end, 2.0 + math.log10(end - i)))
        i = max(end - 1, i + 1)
    # A unit of several characters that repeats costs as much as the unit.
    for unit in re.finditer(r"(.{2,16}?)\1+", value):
        if n > len(unit[1]):
            reach[unit.start()].append((unit.end(), guess_cost(unit[1]) + math.log10(len(unit[0]) / len(unit[1]))))
    cost = [0.0] + [math.inf] * n
    for i in range(n):
        step = CHAR_COST if value[i].isalnum() else SIGN_COST
        cost[i + 1] = min(cost[i + 1], cost[i] + step)
        for end, guesses in reach[i]:
            cost[end] = min(cost[end], cost[i] + guesses)
    return cost[n]


def _is_word(part: str) -> bool:
    part = part.lower()
    return part in CODE_WORDS or part in _WORD_COST or (
        len(part) > 3 and sum(a + b in _FOLLOWS for a, b in zip(part, part[1:])) >= NAME_PAIRS * (len(part) - 1))


def names_a_value(value: str) -> bool:
    """Whether a value is code, a placeholder or an address rather than a credential itself.

    Addresses with a user's name and password in them are credentials.
    """
    if PLACEHOLDER.match(value):
        return True
    if ADDRESS.match(value):
        return "@" not in value
    parts = NAME_PARTS.findall(value)
    return bool(NAME_SIGN.search(value)) and sum(len(p) for p in parts if _is_word(p)) >= NAME_SHARE * sum(map(len, parts))


def find_secrets(text: str, least_cost: float = LEAST_COST) -> list[Span]:
    """All spans by start, then kind.

    A credential value that patterns cover only in part is judged as a whole, and its span
    stands beside theirs.  Closing marks after a pattern's match don't make it longer.
    """
    found = [Span(m.start(), m.end(), 0, m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGN]
    if "AKIA" in text:
        found += [Span(m.start(), m.end(), 1, m.start()) for m in ACCESS.finditer(text)
                  if m.end() - m.start() >= LEAST_ACCESS]
    found += [Span(m.start(), m.end(), 2, m.start()) for m in HEX.finditer(text)]
    taken, at, covered = sorted(found), 0, 0
    for m in CONTEXT.finditer(text):
        # ``covered`` is how far spans reach without a gap from the value's start on.
        covered = max(covered, m.start(1))
        while at < len(taken) and taken[at].start <= covered:
            covered = max(covered, taken[at].end)
            at += 1
        whole = covered > m.start(1) and not text[covered:m.end()].strip(CLOSING)
        if not whole and not names_a_value(m[1]) and guess_cost(m[1]) >= least_cost:
            found.append(Span(m.start(), m.end(), 3, m.start(1)))
    return sorted(found)


def redact_text(text: str, mark: str) -> str:
    """The text with each secret's value replaced by ``mark``.

    Values that match a pattern but only name where a credential comes from stay.
    """
    out, at = [], 0
    for span in sorted(find_secrets(text), key=lambda s: s.value):
        if span.kind == 0 and names_a_value(text[span.value:span.end]):
            continue
        if span.value >= at:
            out += [text[at:span.value], mark]
        at = max(at, span.end)
    return "".join([*out, text[at:]]) if out else text


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets per row of ``docs``: counts by kind, all spans, and a digest of those by pattern.

    Spans read ``kind:start:end`` in characters, end exclusive.  A null text counts as empty and
    has no spans.  Repeated rows are scanned alike; other columns are left out.
    """
    schema = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_guess long"

    @pandas_udf(schema)
    def spans_of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = find_secrets(text or "")
            kinds = [s.kind for s in found]
            base = _listed([s for s in found if s.kind < 3])
            rows.append((kinds.count(0), kinds.count(1), kinds.count(2), hashlib.sha256(base.encode()).hexdigest(),
                         _listed(found), kinds.count(3)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess"])

    return docs.select("doc_id", spans_of("text").alias("_found")).select("doc_id", "_found.*")


def redact(text: Column, mark: str = "[SECRET]") -> Column:
    """A text column without its secrets; null stays null."""

    @pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else redact_text(t, mark) for t in texts], dtype=object)

    return redacted(text)
