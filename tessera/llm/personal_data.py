"""Personal data in texts, disguised or not, with spans in the original text.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found first. Then the text is
normalised: look-alike letters and full-width characters become ASCII, "[at]" and "(dot)" become signs,
spelled digits become digits. Every rewritten piece remembers where it came from, so what the same
detectors find in the normalised text is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import slices, strings, text_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of undisguised identifiers, matches of one kind not overlapping."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((start, free, "email"))
        at = text.find("@", at + 1)
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕАВЕКМНОРСТХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsABEKMHOPCTXIJSoapvABEZHIKMNOPTYX"))
FULL_WIDTH = {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
_ASCII = str.maketrans(LOOKALIKES | FULL_WIDTH)
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
_NUMBER = "|".join(SPELLED)
#: Disguises: invisible characters, bracketed or plain "at" and "dot", spelled digits with single digits among them.
_DISGUISE = re.compile(
    rf"""(?P<none>[{chr(0xAD)}{chr(0x200B)}-{chr(0x200D)}{chr(0x2060)}{chr(0xFEFF)}])
    |(?P<at>[ ]?[\[({{<][ ]?(?:at|@)[ ]?[\])}}>][ ]?|(?<=[A-Za-z0-9])[ ]at[ ](?=[A-Za-z0-9-]+(?:[ ]dot[ ][A-Za-z0-9-]+)+\b))
    |(?P<dot>[ ]?[\[({{<][ ]?(?:dot|\.)[ ]?[\])}}>][ ]?|(?<=[A-Za-z0-9])[ ]dot[ ](?=[A-Za-z0-9]))
    |(?P<plus>\bplus[ ](?=[0-9]))
    |(?P<digits>\b(?:[0-9][ -]){{0,2}}(?:{_NUMBER})\b(?:[ -]+(?:{_NUMBER}|[0-9])\b)*)""",
    re.IGNORECASE | re.VERBOSE,
)
#: Every disguise that matters holds one of these, in any case: a spelled digit does next to another digit.
_HINT = re.compile(
    rf"""[{chr(0xAD)}{chr(0x200B)}-{chr(0x200D)}{chr(0x2060)}{chr(0xFEFF)}]|[\[({{<][ ]?(?:at|dot|[.@])|[ ]dot[ ]
    |\b(?:{_NUMBER})[ ().-]+(?:{_NUMBER}|[0-9])|[0-9+][ ().-]*(?:{_NUMBER})\b""",
    re.IGNORECASE | re.VERBOSE,
)
_WORD = re.compile(rf"{_NUMBER}|[0-9]", re.IGNORECASE)


def normalize(text: str) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and where its pieces start in it and in the source.

    The pieces are in order; characters within one match the source's one by one, except that a rewritten
    piece stands for the whole source up to the next one.
    """
    text = text.translate(_ASCII)
    pieces, here, there = [], [0], [0]
    size = last = 0

    def put(piece: str, until: int) -> None:
        nonlocal size, last
        pieces.append(piece)
        size, last = size + len(piece), until
        here.append(size)
        there.append(until)

    for m in _DISGUISE.finditer(text) if _HINT.search(text) else ():
        put(text[last : m.start()], m.start())
        if m.lastgroup == "digits":
            for word in _WORD.finditer(text, m.start(), m.end()):
                put("", word.start())
                put(SPELLED.get(word[0].lower(), word[0]), word.end())
        else:
            put({"none": "", "at": "@", "dot": ".", "plus": "+"}[m.lastgroup], m.end())
    pieces.append(text[last:])
    return "".join(pieces), here, there


def disguised_spans(text: str) -> list[Span]:
    """(start, end, kind) in the source of what is found only after normalising it."""
    clean, here, there = normalize(text)
    if clean == text:
        return []
    found = []
    for start, end, kind in plain_spans(clean):
        first = bisect_right(here, start) - 1
        last = bisect_right(here, end - 1) - 1
        final = there[last] + end - here[last]
        if last + 1 < len(there):
            whole = end == here[last + 1]
            final = there[last + 1] if whole else min(final, there[last + 1])
        found.append((there[first] + start - here[first], final, kind))
    return found


def personal_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and the disguised ones that reach beyond every plain span of their kind."""
    plain = plain_spans(text)
    more = [] if text.isascii() and not _HINT.search(text) else disguised_spans(text)
    return plain, [s for s in more if not any(s[2] == p[2] and p[0] <= s[0] and s[1] <= p[1] for p in plain)]


def span_text(spans: list[Span]) -> str:
    """``kind:start:end`` by start and then in the order of ``KINDS``, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of plain identifiers of each kind, their SHA-256, and all spans as text.

    Positions count code points, the end is exclusive. ``base_sha256`` is the hash of the plain spans'
    text, ``spans`` adds the disguised ones and ``n_disguised`` counts them. Empty and NULL texts have none.
    """

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            results = [personal_spans(t) for t in strings(rows.column("text"))]
            counts = [pa.array([sum(s[2] == kind for s in plain) for plain, _ in results], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    *counts,
                    pa.array([span_text(plain) for plain, _ in results], pa.string()),
                    pa.array([span_text(plain + more) for plain, more in results], pa.string()),
                    pa.array([len(more) for _, more in results], pa.int64()),
                ],
                names=["id", *(f"n_{k}" for k in KINDS), "plain", "spans", "n_disguised"],
            )

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), text_of(text).alias("text"))
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return rows.mapInArrow(found, f"id long, {counts}, plain string, spans string, n_disguised long").select(
        F.col("id").alias(doc_id), *(f"n_{k}" for k in KINDS), F.sha2("plain", 256).alias("base_sha256"), "spans", "n_disguised"
    )
