"""Finding credentials in text, including ones whose parts only matter together.

Strong patterns (an assigned secret, an access key id, a long hexadecimal string) are reported
wherever they occur. Weak parts (an account name, a random-looking string, an endpoint) are
common in harmless text, so they are reported only when complementary parts lie near each
other in the same paragraph. Inside a paragraph the parts are joined by interval with one
sweep in text order, so the work is linear in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Span kinds in their reporting order: the strong patterns, then the linked weak parts.
STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("account", "opaque", "endpoint")
KIND_ORDER = {kind: i for i, kind in enumerate(STRONG_KINDS + WEAK_KINDS)}

#: What each kind contributes to a usable credential.
ROLE = {
    "assign": "secret", "hex": "secret", "opaque": "secret",
    "access": "identity", "account": "identity", "endpoint": "endpoint",
}

LINK_DISTANCE = 200  # characters between the nearest edges of two linked parts
NEAREST = 3  # parts of a role kept while sweeping: the nearest may overlap the current one

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ACCOUNT = re.compile(
    r"""(?i:client_?id|account|username|user|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""",
    re.ASCII,
)
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+""")
PARAGRAPH_END = re.compile(r"\n[ \t]*\n")

Span = tuple[str, int, int]

SCAN_SCHEMA = (
    "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
    "starts array<int>, ends array<int>"
)


def strong_spans(text: str) -> list[Span]:
    """The strong patterns of one text: leftmost, non-overlapping per kind, in code points."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans


def looks_random(value: str) -> bool:
    """True for strings that mix lower case, upper case and digits, as generated keys do."""
    return (
        any("a" <= c <= "z" for c in value)
        and any("A" <= c <= "Z" for c in value)
        and sum("0" <= c <= "9" for c in value) >= 2
    )


def weak_parts(text: str, strong: list[Span]) -> list[Span]:
    """Possible credential parts outside the strong spans."""
    found: list[Span] = []
    if ":" in text or "=" in text:
        found += [("account", *m.span()) for m in ACCOUNT.finditer(text)]
    if "://" in text:
        found += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    if found or strong:  # a random-looking string needs a partner, so look only when there is one
        found += [("opaque", *m.span()) for m in OPAQUE.finditer(text) if looks_random(m[0])]
    taken = sorted((start, end) for _, start, end in strong)
    kept, i = [], 0
    for kind, start, end in sorted(found, key=lambda s: s[1]):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            kept.append((kind, start, end))
    return kept


def link_parts(text: str, strong: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts that complete a credential: a secret with an identity or an endpoint
    within ``LINK_DISTANCE`` characters in the same paragraph. Parts that overlap, such as an
    address and a string in its path, don't complete each other.

    One sweep in each direction keeps, for each role, the parts nearest to the current one.
    """
    if not weak:
        return []
    breaks = [m.start() for m in PARAGRAPH_END.finditer(text)] + [len(text)]
    linked: set[Span] = set()
    parts = sorted([*strong, *weak], key=lambda s: (s[1], s[2], KIND_ORDER[s[0]]))

    def sweep(ordered: Iterable[Span], gap) -> None:
        nearest: dict[str, deque[tuple[int, Span]]] = {}
        for part in ordered:
            scope = scopes[part]
            role = ROLE[part[0]]
            partners = ("identity", "endpoint") if role == "secret" else ("secret",)
            for other in partners:
                for its_scope, its_part in nearest.get(other, ()):
                    if its_scope == scope and 0 <= gap(part, its_part) <= LINK_DISTANCE:
                        linked.update((part, its_part))
                        break
            nearest.setdefault(role, deque(maxlen=NEAREST)).appendleft((scope, part))

    scopes, at = {}, 0
    for part in parts:
        while breaks[at] < part[1]:
            at += 1
        scopes[part] = at
    sweep(parts, lambda part, before: part[1] - before[2])
    sweep(reversed(parts), lambda part, after: after[1] - part[2])
    return [part for part in weak if part in linked]


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KIND_ORDER[s[0]]))


def listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in in_order(spans))


def scan_text(text: str | None) -> tuple:
    text = text or ""
    strong = strong_spans(text)
    spans = in_order(strong + link_parts(text, strong, weak_parts(text, strong)))
    counts = [sum(kind == k for kind, _, _ in strong) for k in STRONG_KINDS]
    digest = hashlib.sha256(listed(strong).encode()).hexdigest()
    return *counts, digest, listed(spans), [s[1] for s in spans], [s[2] for s in spans]


SCAN_COLUMNS = ["n_assign", "n_access", "n_hex", "base_sha256", "spans", "starts", "ends"]


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([scan_text(t) for t in batch], columns=SCAN_COLUMNS)


def scan_secrets(df: DataFrame, text: str = "text", result: str = "secrets") -> DataFrame:
    """Adds a struct column with the credentials found in each whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the strong patterns and ``base_sha256``
    fingerprints them; ``spans`` lists every reported span as ``kind:start:end``, and
    ``starts`` and ``ends`` hold the same positions. Every row keeps its other columns; equal
    rows get equal results; a null or empty text has no spans.
    """
    return df.withColumn(result, F.pandas_udf(_scan, SCAN_SCHEMA)(F.col(text)))


def mask_text(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every reported span replaced; overlapping spans share one mask."""
    if not text:
        return text
    *_, starts, ends = scan_text(text)
    pieces, at = [], 0
    covered = -1
    for start, end in zip(starts, ends, strict=True):
        if start >= covered:
            pieces += [text[at:start], mask]
        at = covered = max(covered, end)
    return "".join(pieces) + text[at:]


def _mask(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([mask_text(t) for t in batch], dtype=object)


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replaces every reported span of the text column by ``[SECRET]``; rows without one, and
    null texts, are unchanged."""
    return df.withColumn(text, F.pandas_udf(_mask, "string")(F.col(text)))
