"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain identifiers are matched in the text itself.  Disguised ones are matched in a
normalised copy (look-alike letters, ``name (at) host dot org``, spelled-out digits), and
their spans are carried back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.text import append_from_text

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,plain:boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_AT_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones, full-width forms and dashes.
_LOOK_ALIKES = str.maketrans(
    "авекмнорстухіјѕԁɡοανρτυικΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТУХ‐‑‒–—−․﹒。∙＠﹫"
    + "".join(chr(c) for c in range(0xFF01, 0xFF5F) if c != 0xFF20),
    "abekmhopctyxijsdgoavptuikABEZHIKMNOPTYXABEKMHOPCTYX------....@@"
    + "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F) if c != 0xFF20),
)
_FOREIGN = re.compile("[" + "".join(map(re.escape, map(chr, _LOOK_ALIKES))) + "­​-‍⁠﻿]")
_DIGIT_WORDS = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_SPELLED = "|".join(_DIGIT_WORDS)
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_DISGUISE = re.compile(
    rf"(?P<at>\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|\s+at\s+(?=[a-z0-9-]+{_DOT}[a-z0-9]))"
    rf"|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus\s+(?=(?:{_SPELLED}|[0-9])\b))"
    rf"|\b(?P<digit>{_SPELLED})\b(?:[\s,-]+(?=(?:{_SPELLED})\b))?"
    r"|(?P<hidden>[­​-‍⁠﻿]+)",
    re.IGNORECASE,
)
_HINT = re.compile(rf"[\[({{<]\s*(?:at|@|dot)\s*[\])}}>]|\sdot\s|\b(?:{_SPELLED})[\s,-]+(?:{_SPELLED})\b", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the identifiers written plainly, leftmost first in each kind.

    A match that fails its kind's test is skipped as a whole.
    """
    found = []
    free = 0
    for m in _AT_HOST.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _rewrite(m: re.Match) -> str:
    if m["digit"]:
        return _DIGIT_WORDS[m["digit"].lower()]
    return "@" if m["at"] else "." if m["dot"] else "+" if m["plus"] else ""


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in ``text`` of identifiers that only its normalised copy shows."""
    foreign = not text.isascii() and _FOREIGN.search(text)
    if not foreign and not _HINT.search(text):
        return []
    same_length = text.translate(_LOOK_ALIKES) if foreign else text
    # one entry for each stretch of the copy: where it starts there, its source start and end, copied or rewritten
    parts, starts, stretches, size, at = [], [], [], 0, 0

    def put(piece: str, source: int, end: int, copied: bool) -> None:
        nonlocal size
        if piece:
            parts.append(piece)
            starts.append(size)
            stretches.append((source, end, copied))
            size += len(piece)

    for m in _DISGUISE.finditer(same_length):
        put(same_length[at : m.start()], at, m.start(), True)
        put(_rewrite(m), m.start(), m.end(), False)
        at = m.end()
    put(same_length[at:], at, len(text), True)

    found = []
    for kind, start, end in plain_spans("".join(parts)):
        k = bisect_right(starts, start) - 1
        source, _, copied = stretches[k]
        first = source + (start - starts[k] if copied else 0)
        k = bisect_right(starts, end - 1) - 1
        source, stop, copied = stretches[k]
        found.append((kind, first, source + end - starts[k] if copied else stop))
    return found


def text_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans of a text by start, then kind: the plain ones, and disguised ones that
    overlap no plain one of their kind."""
    if not text:
        return []
    plain = plain_spans(text)
    # those of one kind follow one another, so only the last one that starts before an end can overlap
    ordered = {kind: [(s, e) for k, s, e in plain if k == kind] for kind in KINDS}

    def overlaps(kind: str, start: int, end: int) -> bool:
        before = bisect_left(ordered[kind], (end,))
        return before > 0 and ordered[kind][before - 1][1] > start

    more = [(*span, False) for span in disguised_spans(text) if not overlaps(*span)]
    return sorted([(*span, True) for span in plain] + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_pii(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with column ``pii_spans``: kind, start and end (code points, end exclusive)
    of every identifier, and whether it is written plainly.

    Null and empty texts have an empty array.  Other columns stay, but for one named
    ``pii_spans``.
    """

    def prepare():
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))

        def compute(texts):
            keys = ("kind", "start", "end", "plain")
            return [pa.array([[dict(zip(keys, s)) for s in text_spans(t)] for t in texts.to_pylist()], kind)]

        return compute

    return append_from_text(df, text_col, f"pii_spans {SPAN_TYPE}", prepare)


def redact(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in angle brackets; identifiers
    that overlap are replaced together, under the kind of the first."""
    out, at, stop = [], 0, 0
    for kind, start, end, _ in text_spans(text):
        if start >= stop:
            out += [text[at:start], f"<{kind.upper()}>"]
        stop = at = max(stop, end)
    return "".join(out) + text[at:] if out else text


def redact_pii(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with every identifier in its text column replaced; null stays null."""

    def prepare():
        return lambda texts: [pa.array([redact(t) for t in texts.to_pylist()], pa.string())]

    return append_from_text(df, text_col, f"{text_col} string", prepare, replace=True)
