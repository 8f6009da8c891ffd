"""Personal data in texts: exact patterns, and a tagger for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual spelling.  A conditional random field over word shapes
adds spellings that the patterns leave out, such as phone numbers without a
country code or two card numbers in a row.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm import crf
from rsvpflow.llm.common import scratch_name
from rsvpflow.llm.pii_examples import EXAMPLES
from rsvpflow.llm.spans import Span, apart, digest, listed, replaced

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Only the first digit of a number can begin a match, so long numbers cost no second look.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """The check sum that payment card numbers carry."""
    double = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def _octet(part: str) -> bool:
    """Whether a run of digits, leading zeros aside, is at most 255."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) < 256


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def base_spans(text: str) -> list[Span]:
    """Matches of the four patterns, leftmost and without overlap within a kind."""
    out: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        s = at
        while s > end and text[s - 1] in LOCAL:
            s -= 1
        if s < at and (m := DOMAIN.match(text, at + 1)):
            out.append(("email", s, end := m.end()))
        at = text.find("@", at + 1)
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(_octet(x) for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return out


def labelled(lines: Sequence[str] = EXAMPLES) -> tuple[list[list[str]], list[list[str]]]:
    """Training runs and their tags, from lines with personal data written as ``{kind:...}``."""
    seqs, tags = [], []
    for line in lines:
        text, marks = "", []
        for piece in re.split(r"(\{\w+:[^}]*\})", line):
            if m := re.fullmatch(r"\{(\w+):([^}]*)\}", piece):
                marks.append((m[1], len(text), len(text) + len(m[2])))
                piece = m[2]
            text += piece
        for run in crf.runs(text):
            seqs.append([text[s:e] for s, e in run])
            tags.append([next((k for k, a, b in marks if a < e and s < b), "") for s, e in run])
    return seqs, tags


def train(lines: Sequence[str] = EXAMPLES) -> crf.Model:
    """Fit the tagger to labelled lines; it takes about a second."""
    return crf.Model(list(KINDS)).fit(*labelled(lines))


def _plausible(kind: str, s: str) -> bool:
    """Whether a tagged span can be what its tag says."""
    d = _digits(s)
    if kind == "email":
        name, _, rest = s.partition("@")
        return bool(name) and set(name) <= LOCAL and bool(DOMAIN.fullmatch(rest))
    if kind == "ip":
        return bool(IP.fullmatch(s)) and all(len(x) < 4 and int(x) < 256 for x in s.split("."))
    if kind == "card":
        return 13 <= len(d) <= 19 and not re.search(r"[^\x20\t0-9-]", s) and luhn(d)
    return 7 <= len(d) <= 15 and not re.search(r"[^\x20\t+().0-9/-]", s)


def _trimmed(text: str, s: int, e: int) -> tuple[int, int]:
    while s < e and not (text[s].isalnum() or text[s] in "+("):
        s += 1
    while s < e and not text[e - 1].isalnum():
        e -= 1
    return s, e


def tagged_spans(texts: Sequence[str], model: crf.Model) -> list[list[Span]]:
    """What the tagger finds in each text: neighbouring words of one kind together, or else one by one."""
    found = [(i, r) for i, t in enumerate(texts) for r in crf.runs(t)]
    out: list[list[Span]] = [[] for _ in texts]
    if not found:
        return out
    for (i, run), tags in zip(found, model.decode([[texts[i][s:e] for s, e in r] for i, r in found])):
        t, at = texts[i], 0
        while at < len(run):
            to = at + 1
            while to < len(run) and tags[to] == tags[at]:
                to += 1
            if tags[at]:
                whole = _trimmed(t, run[at][0], run[to - 1][1])
                if _plausible(tags[at], t[slice(*whole)]):
                    out[i].append((tags[at], *whole))
                else:
                    each = (_trimmed(t, *w) for w in run[at:to])
                    out[i] += [(tags[at], s, e) for s, e in each if _plausible(tags[at], t[s:e])]
            at = to
    return out


def find(texts: Sequence[str], model: crf.Model) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text: the patterns' spans, and the tagger's that stand apart from them."""
    for text, more in zip(texts, tagged_spans(texts, model)):
        base = base_spans(text)
        yield base, apart(more, base)


#: Texts handled together by the tagger.
BATCH = 256


def find_pii(docs: DataFrame, model: crf.Model | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, counts of the patterns' spans, their digest, and all spans.

    Places are code points of the whole text.  A null text counts as empty
    and has no spans.
    """
    model = model or train()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for at in range(0, len(b), BATCH):
                texts = [x or "" for x in b["text"].iloc[at : at + BATCH]]
                for base, more in find(texts, model):
                    n = [sum(k == x[0] for x in base) for k in KINDS]
                    out.append((*n, digest(base, KINDS), listed([*base, *more], KINDS)))
            cols = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), pd.DataFrame(out, columns=cols)], axis=1)

    d = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    kind = d.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return d.mapInPandas(rows, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def redact(docs: DataFrame, model: crf.Model | None = None, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` written as ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Null texts and all other columns stay as they are.
    """
    model = model or train()

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), BATCH):
            part = [x or "" for x in texts.iloc[at : at + BATCH]]
            out += [replaced(t, [*base, *more]) for t, (base, more) in zip(part, find(part, model))]
        return pd.Series(out, dtype=object).where(texts.notna().to_numpy(), None)

    new = scratch_name(docs)
    return docs.withColumn(new, cleaned(F.col(text))).select(
        *(F.col(new).alias(c) if c == text else F.col(c) for c in docs.columns)
    )
