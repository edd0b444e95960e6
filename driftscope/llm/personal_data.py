"""Personal data in texts: addresses, card and phone numbers.

Spans that match the exact patterns always count.  Looser candidates (written
out addresses, local phone numbers, card numbers with a wrong digit) are put
to three voters: the form of the span, lists of known parts, and the words
before it.  Expectation-maximisation estimates from all votes how far each can
be trusted, and a classifier trained on the outcome decides on every span.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from driftscope.llm.quality_rules import estimate

KINDS = ("email", "ip", "card", "phone")
#: Characters before a span that may speak for or against it.
CONTEXT = 40
#: Endings of common mail domains.
ENDINGS = frozenset("com org net edu gov info io de fr es it uk nl eu ch at us ca au jp br".split())
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# No match begins inside a run of digits, so a long run is tried only once.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A full stop and a space may end the sentence: only a known ending is read on.
SPOKEN_EMAIL = re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}(?:(?: ?[(\[] ?dot ?[)\]] ?| ?\.(?: (?=(?:"
                          + "|".join(sorted(ENDINGS)) + r")\b))?)[A-Za-z0-9-]{1,63}){1,5}")
#: Where one sentence ends and the next begins, as no address does.
SENTENCE = re.compile(r"[a-z]\.[A-Z][a-z]")
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: First digits of the large card issuers.
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65")
NEAR = {"email": re.compile(r"mail|contact|write to", re.I), "ip": re.compile(r"\b(?:ip|host|server|address)\b", re.I),
        "card": re.compile(r"card|visa|credit|payment", re.I), "phone": re.compile(r"phone|call|tel\b|mobile|fax", re.I)}
AGAINST = re.compile(r"isbn|version|serial|order|invoice|article|build", re.I)


def luhn(digits: str) -> bool:
    """Whether a number passes the check sum of card numbers."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def exact_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of every match of the exact patterns."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            taken = domain.end()
            yield start, 0, taken
        at = text.find("@", max(at + 1, taken))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            yield m.start(), 2, m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield m.start(), 3, m.end()


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what may be personal data in another form."""
    if "(" in text or "[" in text:
        yield from ((m.start(), 0, m.end()) for m in SPOKEN_EMAIL.finditer(text))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 10:
            digits = sum(c.isdigit() for c in m[0])
            if 13 <= digits <= 19:
                yield m.start(), 2, m.end()
    yield from ((m.start(), 3, m.end()) for m in LOCAL_PHONE.finditer(text))


def votes(text: str, start: int, kind: int, end: int, exact: bool) -> tuple[int, int, int]:
    """What form, known parts and context say: 1 for, -1 against, 0 nothing."""
    span, digits = text[start:end], re.sub("[^0-9]", "", text[start:end])
    before = text[max(0, start - CONTEXT):start]
    form = exact or (kind == 3 and len(digits) == 10) or (kind == 0 and not SENTENCE.search(span))
    known = {0: re.split("[^a-z0-9-]+", span.lower())[-1] in ENDINGS,
             1: not span.startswith(("0.", "255.")), 2: bool(ISSUERS.match(digits)),
             3: span[0] == "+" or digits[:1] not in ("0", "1")}[kind]
    context = 1 if NEAR[KINDS[kind]].search(before) else -1 if AGAINST.search(before) else 0
    return (1 if form else -1), (1 if known else 0 if exact else -1), context


SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("start", "kind", "end", "exact")]
                             + [StructField("votes", StringType())]))


def spans_of(text: str) -> list[dict]:
    """All spans of a text by start and kind; exact matches come once."""
    exact = set(exact_spans(text))
    loose = {x for x in loose_spans(text) if x not in exact}
    if loose and exact:
        starts, ends = zip(*sorted((s, e) for s, _, e in exact))
        reach = list(accumulate(ends, max))
        # A span overlaps an exact one if any that begins before its end reaches past its start.
        loose = {x for x in loose if not (before := bisect_left(starts, x[2])) or reach[before - 1] <= x[0]}
    return [{"start": s, "kind": k, "end": e, "exact": int((s, k, e) in exact),
             "votes": ",".join(map(str, (k, *votes(text, s, k, e, (s, k, e) in exact))))} for s, k, e in sorted(exact | loose)]


@F.arrow_udf(SPANS)
def find_spans(texts: pa.Array) -> pa.Array:
    pa.default_memory_pool().release_unused()
    return pa.array([spans_of(t.as_py() or "") for t in texts], pa.list_(pa.struct(
        [(n, pa.int32()) for n in ("start", "kind", "end", "exact")] + [("votes", pa.string())])))


def train_span_classifier(counts: dict[str, int], steps: int = 400) -> set[str]:
    """The vote patterns that mean personal data.

    ``counts`` has how often each pattern "kind,form,known,context" occurs.
    Posteriors from expectation-maximisation are the labels of a logistic
    regression on kind and votes.
    """
    if not counts:
        return set()
    patterns = {tuple(map(int, p.split(","))): n for p, n in counts.items()}
    posterior: dict[tuple[int, ...], float] = {}
    grouped: dict[tuple[int, ...], int] = {}
    for p, n in patterns.items():
        grouped[p[1:]] = grouped.get(p[1:], 0) + n
    posterior = estimate(grouped)
    rows = sorted(patterns)
    x = np.array([[*(p[0] == k for k in range(len(KINDS))), *p[1:]] for p in rows], float)
    y = np.array([posterior[p[1:]] for p in rows])
    n = np.array([patterns[p] for p in rows], float)
    weight = np.zeros(x.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weight))
        slope = x.T @ (n * (y - guess)) - 1e-3 * weight
        curve = (x * (n * guess * (1 - guess))[:, None]).T @ x + np.eye(len(weight)) * (1e-3 + n.sum() * 1e-3)
        weight = np.clip(weight + np.linalg.solve(curve, slope), -20, 20)
    return {",".join(map(str, p)) for p, v in zip(rows, x @ weight) if v > 0}


def vote_counts(found: DataFrame, spans: str = "found") -> DataFrame:
    """(votes, count) of all spans; votes are null for rows without any.

    These rows stay in, as a filter on them would search every text a second
    time, in a second Python worker.
    """
    return found.select(F.explode_outer(spans).alias("s")).groupBy("s.votes").count()


def trusted_patterns(found: DataFrame, spans: str = "found") -> set[str]:
    """Train on the spans of all rows; at most 109 counts are gathered."""
    counts = vote_counts(found, spans).collect()
    return train_span_classifier({r["votes"]: r["count"] for r in counts if r["votes"] is not None})


def accepted(spans: Column, trusted: set[str]) -> Column:
    return F.filter(spans, lambda s: (s["exact"] == 1) | s["votes"].isin(*sorted(trusted)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind, as in "[EMAIL]".

    Overlapping spans are replaced together, under the kind of the first.
    Null and empty texts stay as they are, and so do all other columns.
    """
    trusted = trusted_patterns(docs.select(find_spans(F.col(text)).alias("found")))

    @F.arrow_udf(StringType())
    def cleaned(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        out = []
        for value in texts:
            whole = value.as_py()
            parts, done = [], 0
            for s in spans_of(whole or ""):
                if s["exact"] or s["votes"] in trusted:
                    if s["start"] >= done:
                        parts += [whole[done:s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                    done = max(done, s["end"])
            out.append("".join([*parts, whole[done:]]) if parts else whole)
        return pa.array(out, pa.string())

    return docs.withColumn(text, cleaned(F.col(text)))
