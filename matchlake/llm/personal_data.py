"""Personal-data spans: fixed patterns plus boosted trees over wider candidates.

Fixed patterns find well-formed e-mail addresses, IP addresses, payment cards
and phone numbers. High-recall generators then propose every stretch that
looks remotely like one: anything around an at sign or its written-out form,
any long or grouped number. Proposals may overlap. Boosted trees judge each
from its format (length, digits, separators, grouping) and its context (the
characters and the cue words around it), and a threshold per kind, calibrated
on held-out texts, decides which become spans. A chosen span is added only
where no stronger one lies, so every fixed-pattern span stays.

The trees learn from the texts themselves: a proposal that a validated fixed
pattern confirms is an example of its kind, and so is a confirmed address with
its signs written out. Others are counterexamples, except those that may well be
personal data no pattern can confirm: written-out addresses, and numbers without
a plus that are grouped like a confirmed phone number or follow a cue word. What a validator checks (checksums, number ranges, the leading
plus) is no feature, so the trees have to go by format and context.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.llm.boosting import BoostedTrees, precise_threshold

KINDS = ("email", "ip", "card", "phone")

# Documents the trees learn from at most, and the precision a threshold must reach on held-out ones.
SAMPLE_DOCUMENTS = 4_000
PRECISION = 0.95

Span = tuple[int, int, int]  # start, kind (index in KINDS), end; sorts by start, then kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9])++")
_AT = re.compile(r"@|\x20?[\[(\x20](?:at|AT)[\])\x20]")
_LOCAL_BEFORE = re.compile(r"[A-Za-z0-9._%+-]{1,64}$")
_DOMAIN_AFTER = re.compile(r"\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[(\x20](?:dot|DOT)[\])\x20]\x20?)[A-Za-z0-9-]{1,63}){1,8}")
# Words that announce personal data, in the languages of the texts.
_CUES = re.compile(r"mail|phone|tel|call|fax|mobil|contact|card|carte|karte|tarjeta|visa|\bip\b|addr|host", re.IGNORECASE)

_PHONE_CUES = re.compile(r"phone|tel|call|fax|mobil|contact", re.IGNORECASE)
# Ways to write out the at sign and the dots of an address.
_WRITTEN_OUT = ((" [at] ", " [dot] "), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" at ", " dot "))


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Validated matches of the four patterns, leftmost first and non-overlapping within a kind."""
    found: list[Span] = []
    free = at = 0
    while (at := text.find("@", at)) >= 0:
        # Walk back from the sign, so that long runs without one cost nothing.
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            found.append((start, 0, free))
            at = free
        else:
            at += 1
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def proposals(text: str) -> Iterator[Span]:
    """Candidate spans of every kind; they may overlap each other."""
    for m in _AT.finditer(text):
        before, after = _LOCAL_BEFORE.search(text, max(0, m.start() - 64), m.start()), _DOMAIN_AFTER.match(text, m.end())
        if before and after and (m[0] != " at " or " dot " in after[0]):
            yield before.start(), 0, after.end()
    for m in _NUMBER.finditer(text):
        digits = len(_digits(m[0]))
        if m[0].count(".") == 3 and digits <= 12:
            yield m.start(), 1, m.end()
        if 12 <= digits <= 19:
            yield m.start(), 2, m.end()
        if 7 <= digits <= 15:
            yield m.start() - (text[m.start() - 1 : m.start()] == "+"), 3, m.end()


def _features(text: str, start: int, end: int) -> list[float]:
    """Format of a span and its context; nothing that a validator checks."""
    span = text[start:end].lstrip("+")
    groups = re.split(r"[^0-9]+", span.strip("()"))
    before, after = text[max(0, start - 24) : start], text[end : end + 8]
    cue = None
    for cue in _CUES.finditer(before):
        pass
    return [
        len(span),
        len(_digits(span)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        span.count(" "),
        span.count("-"),
        span.count("."),
        span.count("("),
        sum(c.isalpha() for c in span),
        before[-1:].isalnum(),
        before[-1:] in (" ", "\n", ""),
        after[:1].isalnum(),
        after[:1] in (" ", "\n", ""),
        sum(c.isdigit() for c in before),
        sum(c.isdigit() for c in after),
        24 - cue.start() if cue else 99,
    ]


def _written_out(text: str, start: int, end: int) -> Iterator[list[float]]:
    """Features of an address in its place, with its signs written out in each way."""
    before, after = text[max(0, start - 24) : start], text[end : end + 8]
    local, domain = text[start:end].split("@")
    for at, dot in _WRITTEN_OUT:
        address = local + at + domain.replace(".", dot)
        yield _features(before + address + after, len(before), len(before) + len(address))


def _grouping(number: str) -> str:
    """How a number is grouped; empty for plain digits, which say nothing."""
    shape = re.sub(r"[0-9]", "0", number.lstrip("+"))
    return shape if shape.strip("0") else ""


class SpanJudge:
    """Trees and a threshold for each kind."""

    def __init__(self, texts: Iterable[str], precision: float = PRECISION) -> None:
        """Fit on ``texts``: three quarters grow the trees, the others set the thresholds."""
        rows: dict[tuple[int, bool], list[list[float]]] = {}
        labels: dict[tuple[int, bool], list[int]] = {}
        groupings: set[str] = set()  # of confirmed phone numbers
        open_numbers: list[tuple[str, tuple[int, bool], list[float]]] = []  # counterexamples unless grouped like one

        def learn(group: tuple[int, bool], features: list[float], label: int) -> None:
            rows.setdefault(group, []).append(features)
            labels.setdefault(group, []).append(label)

        for i, text in enumerate(texts):
            fixed = fixed_spans(text)
            known, others = set(fixed), _Taken(fixed)
            for start, kind, end in proposals(text):
                group, features = (kind, i % 4 == 3), _features(text, start, end)
                if (start, kind, end) in known:
                    learn(group, features, 1)
                    if kind == 3:  # the plus is no feature, so this is also an example without it
                        groupings.add(_grouping(text[start:end]))
                elif kind in (1, 2) or not others.is_free((start, kind, end)):
                    learn(group, features, 0)
                elif kind == 3 and not _PHONE_CUES.search(text, max(0, start - 24), start):
                    open_numbers.append((_grouping(text[start:end]), group, features))
                elif kind == 0 and "@" in text[start:end]:
                    learn(group, features, 0)
            for start, kind, end in fixed:
                if kind == 0:
                    for features in _written_out(text, start, end):
                        learn((kind, i % 4 == 3), features, 1)
        for grouping, group, features in open_numbers:
            if not grouping or grouping not in groupings:
                learn(group, features, 0)
        self.models: dict[int, tuple[BoostedTrees, float]] = {}
        for kind in range(len(KINDS)):
            if (kind, False) in rows and (kind, True) in rows:
                trees = BoostedTrees().fit(np.array(rows[kind, False], float), np.array(labels[kind, False], float))
                chances = trees.chances(np.array(rows[kind, True], float))
                self.models[kind] = trees, precise_threshold(chances, np.array(labels[kind, True]), precision)

    def choose(self, text: str, fixed: list[Span]) -> list[Span]:
        """``fixed`` and the chosen proposals that touch none of them or of each other, in order."""
        likely: list[tuple[float, Span]] = []
        spans = list(proposals(text))
        for kind, (trees, least) in self.models.items():
            own = [s for s in spans if s[1] == kind]
            if own:
                chances = trees.chances(np.array([_features(text, a, b) for a, _, b in own], float))
                likely += [(-c, s) for c, s in zip(chances, own, strict=True) if c >= least]
        taken = _Taken(fixed)
        return sorted(fixed + [s for _, s in sorted(likely) if taken.add(s)])


class _Taken:
    """Disjoint stretches of a text that spans already cover."""

    def __init__(self, spans: list[Span]) -> None:
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, _, end in spans:  # in order of start; fixed spans of two kinds may overlap
            if self._ends and start < self._ends[-1]:
                self._ends[-1] = max(self._ends[-1], end)
            else:
                self._starts.append(start)
                self._ends.append(end)

    def is_free(self, span: Span) -> bool:
        """Whether nothing taken touches ``span``."""
        at = bisect_left(self._starts, span[2])
        return not (at and self._ends[at - 1] > span[0])

    def add(self, span: Span) -> bool:
        """Take ``span`` if it is free."""
        if not self.is_free(span):
            return False
        start, _, end = span
        at = bisect_left(self._starts, end)
        self._starts.insert(at, start)
        self._ends.insert(at, end)
        return True


def span_text(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def fit_judge(docs: DataFrame, text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> SpanJudge:
    """Fit a judge on ``documents`` distinct texts with a digit or an at sign, those a fixed hash puts first."""
    hashed = docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9]|@")).withColumn("h", F.xxhash64("t"))
    last = hashed.select("h").distinct().orderBy("h").limit(documents).agg(F.max("h")).first()[0]
    sample = hashed.where(F.col("h") <= F.lit(last)).groupBy("h").agg(F.min("t").alias("t")).orderBy("h")
    return SpanJudge(r["t"] for r in sample.toLocalIterator())


def personal_spans(docs: DataFrame, judge: SpanJudge, text: str = "text") -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``spans`` appended.

    Both list spans as ``kind:start:end``, comma-joined, by start and then kind;
    positions count code points and the end is exclusive. ``spans`` holds the
    fixed ones and those the judge adds. Null and empty texts have none.
    Columns of ``docs`` that bear one of the two names are replaced; the others
    pass through unchanged.
    """
    names = ["fixed_spans", "spans"]
    docs = docs.drop(*names)
    where = docs.columns.index(text)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for t in frame.iloc[:, where]:
                fixed = fixed_spans(t) if isinstance(t, str) else []
                found.append((span_text(fixed), span_text(judge.choose(t, fixed)) if isinstance(t, str) else ""))
            yield pd.concat([frame, pd.DataFrame(found, columns=names, index=frame.index, dtype=object)], axis=1)

    return docs.mapInPandas(find, StructType([*docs.schema.fields, *(StructField(n, StringType()) for n in names)]))
