"""Find personal data by weak supervision.

Fixed patterns find spans that are personal data by definition.  Looser patterns
propose more candidates, and three labelers vote on every candidate: the fixed
pattern, a gazetteer of prefixes and endings that such data have, and cue words
before the span.  Expectation-maximisation estimates from all candidates how
reliable each labeler is, without labelled data.  Its probabilities train a
logistic classifier of the candidate's shape and surroundings, which decides on
the spans that no fixed pattern found.

Candidates are counted by kind, votes and features, of which there are only so
many combinations; the models are fitted to these counts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates beyond the fixed patterns: addresses with the sign spelled out, and
# numbers in groups.
_SPELLED_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[\w-]{1,63}+(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]{1,63}+)+", re.I)
# Part of every such address, and quick to search for.
_SPELLED_SIGN = re.compile(r"at ?[)\]]", re.I)
_NUMBER = re.compile(r"(?<![\w.+(-])\(?[0-9](?:[ ().-]{0,2}[0-9]){8,18}+(?![\w-])")

# Common endings of mail domains.
_ENDINGS = frozenset("com org net edu gov io info biz de fr es uk eu ch at it nl".split())
# First digits of payment cards: Visa 4, Mastercard 51-55, American Express 34
# and 37, Discover 6011 and 65.
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
# Words before a span that speak for its kind, in English, German, French and
# Spanish, and words that speak for some other number.
_CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|kontakt|correo|courriel|write to)\b", re.I),
    "ip": re.compile(r"\b(?:ip|host|server|address|adresse|dirección)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|visa|mastercard|amex|karte|carte|tarjeta|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|telephone|call|fax|mobile|cell|telefon|téléphone|teléfono|anruf)\b", re.I),
}
_OTHER = re.compile(r"\b(?:isbn|issn|order|invoice|id|version|serial|ref|no|token|hash|article|sku)\b", re.I)
_REACH = 40


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time: the
    local part is what allowed characters stand before the @."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def fixed_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all personal data by the fixed patterns."""
    out = [(a, "email", b) for a, b in _emails(text)]
    out += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            out.append((m.start(), "card", m.end()))
    out += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def _votes(text: str, kind: str, start: int, end: int, fixed: bool) -> tuple[int, ...]:
    """Votes (1 for, -1 against, 0 none) of pattern, gazetteer and context, then
    the features of the span's shape."""
    span, before = text[start:end], text[max(0, start - _REACH):start]
    digits = _digits(span)
    if kind == "email":
        known = re.split(r"\W+", span.rstrip(")]"))[-1].lower() in _ENDINGS
    elif kind == "card":
        known = digits.startswith(_ISSUERS) and _luhn(digits)
    elif kind == "phone":
        known = len(digits) in (10, 11) and digits[-10] not in "01" and digits[-7] not in "01"
    else:
        known = digits[0] != "0"
    context = 1 if _CUES[kind].search(before) else -1 if _OTHER.search(before) else 0
    return (int(fixed), 1 if known else -1, context,
            int("(" in span), int(bool(re.search(r"[ .-]", span))), int(_luhn(digits or "0")), min(len(digits), 20))


def candidates(text: str) -> list[tuple[int, str, int, tuple[int, ...]]]:
    """(start, kind, end, votes and features); spans of looser patterns do not
    overlap those of fixed ones."""
    fixed = fixed_spans(text)
    out = [(a, k, b, _votes(text, k, a, b, True)) for a, k, b in fixed]
    loose = [(m.start(), "email", m.end()) for m in _SPELLED_EMAIL.finditer(text)] if _SPELLED_SIGN.search(text) else []
    loose += [(m.start(), "card" if len(_digits(m[0])) > 12 else "phone", m.end()) for m in _NUMBER.finditer(text)
              if not _IP.fullmatch(m[0])]
    taken = iter(sorted((a, b) for a, _, b in fixed))
    now = next(taken, None)
    for a, k, b in sorted(loose):
        while now and now[1] <= a:
            now = next(taken, None)
        if not now or now[0] >= b:
            out.append((a, k, b, _votes(text, k, a, b, False)))
    return out


def reliabilities(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by
    expectation-maximisation over labelers that err independently."""
    p = np.clip(0.5 + votes.sum(axis=1) / 6, 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.zeros(len(n))
        for share, side in ((p, 1), (1 - p, -1)):
            mass = n * share
            log_odds += side * np.log(mass.sum() + 1)
            for labeler in votes.T:
                by_vote = np.bincount(labeler + 1, mass, 3) + 1
                log_odds += side * np.log(by_vote / by_vote.sum())[labeler + 1]
        p = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return p


def _shape(features: np.ndarray) -> np.ndarray:
    """Columns of the classifier: context both ways, gazetteer, shape, length."""
    known, context, rest, length = features[:, 1], features[:, 2], features[:, 3:6], features[:, 6]
    return np.column_stack([np.ones(len(features)), known > 0, context > 0, context < 0, rest,
                            length == 10, length == 11, length == 15, length == 16])


def fit_spans(patterns: pd.DataFrame) -> dict[str, np.ndarray]:
    """Classifier weights by kind from ``kind, features, n``."""
    weights = {}
    for kind, rows in patterns.groupby("kind"):
        features, n = np.array(rows["features"].tolist(), dtype=np.int64), rows["n"].to_numpy(float)
        target, x = reliabilities(features[:, :3], n), _shape(features).astype(float)
        w = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
            w += np.linalg.solve(curve, x.T @ (n * (target - p)) - w)
        weights[kind] = w
    return weights


def find_personal_data(docs: DataFrame, least: float = 0.9) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: ``start``, ``kind``, ``end`` (code
    points, end exclusive) and ``fixed``, in order of start and kind.

    Spans of the fixed patterns are always there; others where the classifier
    gives them at least ``least``.  Null and empty texts have none.
    """
    kind = "array<struct<start:int,kind:string,end:int,features:array<int>>>"

    @F.pandas_udf(kind)
    def proposed(text: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "kind", "end", "features"), c)) for c in candidates(t)] for t in text],
                         dtype=object)

    found = stored(docs.select("doc_id", proposed(F.coalesce("text", F.lit(""))).alias("found")), "candidates")
    patterns = (found.select(F.explode("found").alias("c")).groupBy("c.kind", "c.features")
                .agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "features").toPandas())
    weights = fit_spans(patterns)

    @F.pandas_udf("array<struct<start:int,kind:string,end:int,fixed:boolean>>")
    def decided(found: pd.Series) -> pd.Series:
        def spans(row):
            out = []
            for c in row:
                features = np.array([c["features"]], dtype=np.int64)
                p = 1 / (1 + np.exp(-float((_shape(features) @ weights[c["kind"]])[0])))
                if features[0, 0] or p >= least:
                    out.append({"start": c["start"], "kind": c["kind"], "end": c["end"], "fixed": bool(features[0, 0])})
            return sorted(out, key=lambda s: (s["start"], KINDS.index(s["kind"])))
        return pd.Series([spans(row) for row in found], dtype=object)

    return found.select("doc_id", decided("found").alias("spans"))
