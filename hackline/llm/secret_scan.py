"""Find credentials in text: known formats, and literals assigned to telling names.

Besides matching the formats that secrets have, the scan reads source and
configuration syntax. It pairs names with the literals assigned to them
(``name = "..."``, ``"name": "..."``, ``NAME=...``, ``name := a + b``), follows
constants into later assignments, and scores each literal by how sensitive the
receiving name is and how random the value looks. Private key blocks are found
with or without a name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hackline.llm.text import map_texts

#: Known formats, in the order in which kinds are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A private key in PEM form, line breaks written out or not; without its end, as far as its digits go.
PRIVATE_KEY = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*+(?<=PRIVATE KEY)|PGP PRIVATE KEY BLOCK)-----"
    r"(?:(?:(?!-----BEGIN ).)*?-----END \1-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++)", re.DOTALL)
ASSIGN_LENGTH = 8
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "literal")

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "secrets": 1.0,
    "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "secretkey": 1.0, "credential": 0.9,
    "credentials": 0.9, "auth": 0.7, "bearer": 0.9, "signature": 0.6, "salt": 0.6, "key": 0.6,
}
THRESHOLD = 0.5
PLACEHOLDER = re.compile(r"(?i)change.?me|example|placeholder|your[-_ ]|^(.)\1*$|^[<{$%]|^(?:true|false|none|null)$")
#: Two of these words make a value of several words a label or message, not a passphrase.
MESSAGE = re.compile(r"(?i)\b(?:enter|please|must|required?|invalid|incorrect|wrong|forgot|missing|expired|failed|cannot|field|"
                     r"value|characters|api|access|password|passphrase|token|secret|key|credentials?)\b")
#: What a value of several plain words counts, so that only the more telling names make it a secret.
PLAIN_WORDS = 0.7

#: A value put together from many parts is judged by those that make up its first so many characters.
JUDGED_LENGTH = 256

_TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[^\s"',;+(){}\[\]]++)"""
_ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])(?P<name>[A-Za-z_][\w.-]*+)["'\]]{{0,2}}[ \t]*+(?::=|=>|[:=])(?![=/:])[ \t]*+"""
    rf"""(?P<value>{_TERM}(?:[ \t]*+\+[ \t]*+{_TERM})*+)""")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def _name_score(name: str) -> float:
    parts = [p.lower() for p in _PART.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE.get(p, 0.0) for p in (*parts, *joined)), default=0.0)


def _value_score(value: str) -> float:
    """0 for placeholders and messages, else up to 1 by length and by letters that vary."""
    parts = value.split()
    if PLACEHOLDER.search(value) or len(parts) > 1 and len(MESSAGE.findall(value)) > 1:
        return 0.0
    counts = Counter(value).values()
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    plain = len(parts) > 1 and not any(c.isdigit() for c in value)
    return min(1.0, len(value) / 10) * min(1.0, bits / 2.5) * (PLAIN_WORDS if plain else 1.0)


class _Value:
    """What a name was given: literals written there, and values that other names had then."""

    __slots__ = ("places", "used", "start", "score")

    def __init__(self, places: list[tuple[int, int]], used: list[_Value], start: str):
        self.places, self.used, self.start, self.score = places, used, start, 0.0

    def mark(self, score: float) -> None:
        """Give the score to all literals in this value, except where they have as high a one."""
        open_values = [self]
        while open_values:
            value = open_values.pop()
            if value.score < score:
                value.score = score
                open_values += value.used


def _literals(text: str) -> list[tuple[int, int, float]]:
    """Places and scores of literals that reach a sensitive name.

    A value refers to earlier ones instead of repeating their literals, so
    strings that are built up over many lines take no more time than others.
    """
    latest: dict[str, _Value] = {}
    every: list[_Value] = []
    for match in _ASSIGNMENT.finditer(text):
        places: list[tuple[int, int]] = []
        used: list[_Value] = []
        beginning = ""
        for term in re.finditer(_TERM, text[match.start("value"):match.end("value")]):
            start, end = (match.start("value") + p for p in term.span())
            quoted = text[start] in "\"'"
            if not quoted and (known := latest.get(term[0])):
                used.append(known)
                part = known.start
            else:
                places.append((start + quoted, end - quoted))
                part = text[start + quoted:end - quoted]
            if len(beginning) < JUDGED_LENGTH:
                beginning += part
        value = latest[match["name"]] = _Value(places, used, beginning)
        every.append(value)
        if (name := _name_score(match["name"])) >= THRESHOLD and (score := name * _value_score(beginning)) >= THRESHOLD:
            value.mark(score)
    found: dict[tuple[int, int], float] = {}
    for value in every:
        if value.score:
            found |= {p: value.score for p in value.places if p[1] > p[0]}
    return [(*place, score) for place, score in found.items()]


def secrets_in(text: str) -> list[dict]:
    """All spans in a text by start, then kind; places are characters, end exclusive."""
    lower = text.lower()
    spans = [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text)]
    if any(name in lower for name in ASSIGN_NAMES):
        spans += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    literals = _literals(text) if "=" in text or ":" in text else []
    if "PRIVATE KEY" in text:
        literals += [(*m.span(), 1.0) for m in PRIVATE_KEY.finditer(text)
                     if not any(a <= m.start() and m.end() <= b for a, b, _ in literals)]
    known = [s[1:3] for s in spans]
    spans += [("literal", a, b, score) for a, b, score in literals if not any(x <= a and b <= y for x, y in known)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "score"), s)) for s in spans]


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Adds ``secrets``: an array of kind, start, end and score per document, empty for none.

    Kinds ``assign``, ``access`` and ``hex`` are known formats. ``literal`` is a
    value that a sensitive name receives, or a private key block, that no known format covers.
    """
    return map_texts(docs, "secrets array<struct<kind:string,start:bigint,end:bigint,score:double>>",
                     lambda texts: ([secrets_in(t) for t in texts],), keep, text)


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """The text with every secret replaced by a mark; overlapping secrets share one."""
    made, at = [], 0
    for span in secrets_in(text):
        if span["start"] >= at:
            made += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join([*made, text[at:]])


def redact_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Every document with its secrets replaced in ``text``; a null text becomes empty."""
    return map_texts(docs, f"`{text}` string", lambda texts: ([redact(t) for t in texts],), keep, text)
