"""Secret scans: a keyword automaton, anchored patterns near its hits, and checksum validation.

One Aho-Corasick pass over a text finds every keyword that a secret can begin
with. Patterns are tried only there, so texts without keywords cost one pass.
Keyless long hexadecimal runs are found by their own scan. Access tokens that
carry a checksum of their own are reported only when it is right.

Spans are counted in characters, end exclusive. Spans of one kind never
overlap; spans of different kinds may. Null and empty texts hold no secret.
"""

from __future__ import annotations

import re
from functools import cache
from zlib import crc32

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Spans in the order in which kinds are listed when they begin together.
KINDS = ("assign", "access", "hex", "github", "npm")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CHECKED = re.compile(r"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


def token_checksum(body: str) -> str:
    """The six characters that end a checked token: the CRC-32 of its body in base 62."""
    value, digits = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans ``(kind, start, end)`` of a text, by start and then by kind."""
    if not text:
        return []
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    over = {"assign": 0, "access": 0, "checked": 0}
    hits = ((end + 1 - length, kind) for end, (kind, length) in _automaton().iter(_lower(text)))
    for start, kind in sorted(hits):
        if start < over[kind]:
            continue
        pattern = ASSIGN if kind == "assign" else ACCESS if kind == "access" else CHECKED
        match = pattern.match(text, start)
        if match is None:
            continue
        # A match that turns out too short still takes its characters.
        over[kind] = match.end()
        if kind == "assign" and len(match[2]) >= 8 or kind == "access" and len(match[0]) >= 16:
            spans.append((kind, *match.span()))
        elif kind == "checked" and token_checksum(match[2]) == match[3]:
            spans.append(("npm" if match[1] == "npm" else "github", *match.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of ``kind, start, end``."""

    @pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return scan(text)


def redacted(text: Column) -> Column:
    """The text with every secret replaced by its kind in brackets; overlapping secrets become one."""

    @pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([_redact(t) for t in texts], dtype=object)

    return redact(text)


def _redact(text: str | None) -> str | None:
    parts, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
