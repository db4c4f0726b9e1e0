"""Finding personal data by rules and by the votes of weak labelers.

Four base rules find mail addresses, IP addresses, card and phone numbers; what
they find always counts. Other suspicious strings (numbers that fail a rule,
long mixed keys, spelled-out mail addresses) are candidates. Labelers vote on
base finds and candidates alike: the string's shape, a gazetteer of telling
words before it, its context, and its inner structure. Expectation-maximisation
estimates how reliable each labeler is from how they agree over the whole
corpus, and a logistic classifier learns the resulting labels and decides.

The votes on a string fit in a small number, so the model needs only the count
of each number over all documents, and it is applied by looking the number up.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantloom.llm.tables import read_table, written

KINDS = ["email", "ip", "card", "phone", "secret"]
BASE_KINDS = KINDS[:4]
#: Words that announce personal data.
GAZETTEER = ["account", "api", "call", "card", "contact", "credit", "email", "fax", "iban", "key", "mail", "mobile",
             "pass", "password", "phone", "pin", "pwd", "secret", "ssn", "tel", "token", "visa"]
SHAPE, WORD, CONTEXT, STRUCTURE = range(4)
LABELERS, VOTES = 4, 16  # votes of four labelers, as the bits of a number

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, so a search never begins inside a number.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")
_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")
_TELLING = re.compile(r"(?i)\b(?:" + "|".join(GAZETTEER) + r")\b")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        at, width = m.start(), 64
        while True:
            before = text[max(done, at - width):at]
            local = len(before) - len(before.rstrip(_LOCAL))
            if local < len(before) or at - width <= done:
                break
            width *= 4
        if local:
            done = m.end()
            yield at - local, done


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(start, kind, end) of the base rules' finds, and of matches they drop."""
    kept, dropped = [(a, 0, b) for a, b in _emails(text)], []
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        for m in pattern.finditer(text):
            found = m[0]
            if kind == 1:
                good = all(map(_small, found.split(".")))
            else:
                digits = re.sub("[^0-9]", "", found)
                good = 12 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 9 <= len(digits) <= 15
                if not good and len(digits) < 9:
                    continue
            (kept if good else dropped).append((m.start(), kind, m.end()))
    return kept, dropped


def _votes(text: str, start: int, kind: int, end: int, base: bool) -> int:
    found, before = text[start:end], text[max(0, start - 24):start]
    kinds_of_sign = bool(re.search("[0-9]", found)) + bool(re.search("[A-Za-z]", found))
    return ((base or kind == 4 and kinds_of_sign == 2 or kind == 0) << SHAPE
            | bool(_TELLING.search(before)) << WORD
            | bool(_ASSIGNED.search(before)) << CONTEXT
            | (base or kind == 4 and len(set(found)) >= 10) << STRUCTURE)


def spans_of(text: str) -> list[dict]:
    """All base finds and candidates of a text, in order, with their votes."""
    if not _ANY.search(text):
        return []
    kept, dropped = base_spans(text)
    candidates = dropped + [(m.start(), 4, m.end()) for m in _KEY.finditer(text) if re.search("[0-9]", m[0])]
    candidates += [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    taken = sorted((a, b) for a, _, b in kept)
    starts = [a for a, _ in taken]
    reach = list(accumulate((b for _, b in taken), max))  # finds may nest
    free = []
    for a, kind, b in candidates:
        before = bisect_left(starts, b)
        if not before or reach[before - 1] <= a:
            free.append((a, kind, b))
    return [{"start": a, "kind": kind, "end": b, "base": base, "votes": kind * VOTES + _votes(text, a, kind, b, base)}
            for a, kind, b, base in sorted([(*s, True) for s in kept] + [(*s, False) for s in free])]


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("base", pa.bool_()),
                   ("votes", pa.int32())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [spans_of(t.as_py() or "") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(_SPAN))], ["id", "spans"])


def labeler_model(votes: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Probability that a string with these votes is personal, per entry.

    ``votes`` holds 0 or 1 per labeler. A labeler is taken to be right more
    often than not, which settles which of the two classes is which.
    """
    right = np.full((2, votes.shape[1]), 0.8)  # for clean strings, for personal ones
    share = 0.5
    for _ in range(turns):
        clean = np.prod(np.where(votes == 0, right[0], 1 - right[0]), axis=1) * (1 - share)
        private = np.prod(np.where(votes == 1, right[1], 1 - right[1]), axis=1) * share
        p = private / (private + clean)
        for c, (weight, agrees) in enumerate((((1 - p) * counts, votes == 0), (p * counts, votes == 1))):
            right[c] = np.clip((weight @ agrees + 8) / (weight.sum() + 10), 0.5, 0.99)
        share = float(np.clip((p @ counts + 1) / (counts.sum() + 2), 0.01, 0.99))
    return p


def span_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """Scores of a logistic regression fitted to ``target`` by Newton steps."""
    x = np.column_stack((np.ones(len(features)), features))
    w, beta = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (w * (target - p)) - 1e-3 * beta
        beta += np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta)), slope)
    return 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))


def accepted_votes(counted: list[tuple[int, int]], threshold: float) -> list[int]:
    """The vote numbers that the trained model takes for personal data."""
    if not counted:
        return []
    numbers, counts = (np.array(c) for c in zip(*counted, strict=True))
    votes = numbers[:, None] % VOTES >> np.arange(LABELERS) & 1
    kinds = numbers[:, None] // VOTES == np.arange(len(KINDS))
    label = labeler_model(votes, counts)
    return numbers[span_classifier(np.column_stack((votes, kinds)), label, counts) >= threshold].tolist()


def private_spans(docs: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document row: its id and ``spans``, an array of ``start``,
    ``kind`` (its place in ``KINDS``), ``end`` and ``base``, in order. Offsets
    are code points, the end is exclusive.

    A null text has no spans. Repeated rows count and are answered one by one.
    Other columns are not read.
    """
    found = written(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).alias("text")).mapInArrow(
        _scan, "id bigint, spans array<struct<start:bigint,kind:int,end:bigint,base:boolean,votes:int>>"), "span_votes")
    # At most VOTES numbers for each kind.
    counted = found.select(F.explode("spans.votes").alias("votes")).groupBy("votes").count().collect()
    good = F.array(*[F.lit(v) for v in accepted_votes([tuple(r) for r in counted], threshold)]).cast("array<int>")
    kept = F.filter("spans", lambda s: s["base"] | F.array_contains(good, s["votes"]))
    return found.select(F.col("id").alias(id_col), F.transform(kept, lambda s: s.dropFields("votes")).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def documents_with_private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Job: the personal data of every document, counted and listed."""
    base = F.filter("spans", lambda s: s["base"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == k))).cast("long")
    return private_spans(read_table(spark, root, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(BASE_KINDS)],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
