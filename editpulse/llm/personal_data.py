"""Personal data in texts: known formats, and what resembles them elsewhere in the document.

Known formats are mail addresses, IP addresses, payment cards and phone numbers.
A skip-chain conditional random field labels the other numbers.  Its nodes are
the numbers of a document; neighbours in the text are linked, and so are distant
mentions that end in the same digits.  Loopy message passing then lets a number
written in another way take the label that its other mentions have.

Mail addresses spelled out ("jo (at) example dot com") have no neighbours in that
field.  Their only link is to the same address in the known format, which settles
their label without message passing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.llm.encoding import slices_by_bytes
from editpulse.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An @ and a dot as people write them to hide an address from programs.
AT = re.compile(r" {0,3}(?:[(\[{<] {0,3}(?:at|@) {0,3}[)\]}>]|(?<= )at(?= )|@) {0,3}", re.IGNORECASE)
DOT = r"(?:\.| {0,3}[(\[{<] {0,3}(?:dot|\.) {0,3}[)\]}>] {0,3}| {1,3}dot {1,3})"
SPELLED_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{DOT}[A-Za-z0-9-]+)+", re.IGNORECASE)
SPELLED_DOT = re.compile(DOT, re.IGNORECASE)
DIGITS = re.compile("[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile("[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers that the random field labels: seven digits or more, with the usual separators between them.
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
SAME_DIGITS = 7
# Weight of the link between such mentions. Two numbers end alike by chance once in ten million times.
SAME_ENDING = SAME_DIGITS * float(np.log(10))
# The least odds of a label, however many numbers of that length are none. One link to a known number overcomes it.
RAREST = 1e-3
# Log-potential of the other labels of a known number, which no number of links outweighs.
IMPOSSIBLE = -1e9
# A number counts as personal from this probability on.
CERTAIN = 0.9

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def known_formats(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind that hold up, in order."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:  # each address has one @, so the search goes from one to the next
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    ip_end = card_end = 0
    for run in DIGITS.finditer(text):  # such matches begin where a run of digits begins
        start = run.start()
        if start >= ip_end and (m := IP.match(text, start)):
            ip_end = m.end()
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append((start, 1, ip_end))
        if start >= card_end and (m := CARD.match(text, start)):
            card_end = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((start, 2, card_end))
    end, at = 0, text.find("+")
    while at >= 0:
        if m := PHONE.match(text, at):
            end = m.end()
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append((at, 3, end))
        at = text.find("+", max(at + 1, end))
    return sorted(spans)


def spelled_addresses(text: str, known: list[Span]) -> list[Span]:
    """Other spellings of the mail addresses among ``known``: same local part and domain, in any case."""
    addresses = {text[s:e].lower() for s, kind, e in known if kind == 0}
    taken = {s for s, kind, _ in known if kind == 0}
    spans, end = [], 0
    for at in AT.finditer(text) if addresses else ():
        start = at.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = SPELLED_DOMAIN.match(text, at.end()) if start < at.start() and start not in taken else None
        if domain and f"{text[start:at.start()]}@{SPELLED_DOT.sub('.', domain[0])}".lower() in addresses:
            end = domain.end()
            spans.append((start, 0, end))
    return spans


def mentions(text: str, spans: list[Span]) -> list[tuple[int, int, int, str]]:
    """Numbers in order: start, end, label (0: no known format) and digits."""
    found = [(s, e, kind, "".join(DIGITS.findall(text[s:e]))) for s, kind, e in spans if kind]
    taken, i = sorted((s, e) for s, _, e in spans), 0
    for m in NUMBER.finditer(text):
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            found.append((m.start(), m.end(), 0, "".join(DIGITS.findall(m[0]))))
    return sorted(found)


def links(numbers: list[tuple[int, int, int, str]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Neighbours in the text, and distant mentions that end in the same digits.

    Each is linked to the first in a known format, so that evidence does not fade
    from mention to mention, or to the one before it if none is known.
    """
    known, last, distant = {}, {}, []
    for i, (*_, label, digits) in enumerate(numbers):
        if label:
            known.setdefault(digits[-SAME_DIGITS:], i)
    for i, (*_, digits) in enumerate(numbers):
        key = digits[-SAME_DIGITS:]
        other = known.get(key, last.get(key, i))
        if other != i:
            distant.append((other, i))
        last[key] = i
    return [(i, i + 1) for i in range(len(numbers) - 1)], distant


def shape(digits: str) -> int:
    return min(len(digits), 20)


def train(docs: DataFrame) -> dict:
    """Weights of the random field, from the numbers in known formats in all documents.

    Learns how often numbers of each length have each label, and how much more
    often neighbours agree than differ.  At most a few dozen counts reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                numbers = mentions(text, known_formats(text))
                seen.update(f"{shape(d)}:{label}" for *_, label, d in numbers)
                seen.update(f"near:{int(numbers[a][2] == numbers[b][2])}" for a, b in links(numbers)[0] if numbers[a][2] or numbers[b][2])
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["what", "n"])

    counts = defaultdict(int, docs.select("text").mapInArrow(count, "what string, n bigint").groupBy("what").agg(F.sum("n")).collect())
    near = float(np.clip(np.log((counts["near:1"] + 1) / (counts["near:0"] + 1)), 0, 2))
    # A length alone never makes a number personal: no label is likelier than none.
    odds = [[counts[f"{n}:{label}"] / max(counts[f"{n}:0"], 1) for label in range(4)] for n in range(21)]
    lengths = np.log(np.clip(odds, RAREST, 1.0))
    lengths[:, 0] = 0.0
    return {"near": near, "lengths": lengths}


def propagate(own: np.ndarray, pairs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy message passing; ``own`` are log-potentials, linked nodes prefer equal labels."""
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    back, strength = np.roll(np.arange(len(source)), len(pairs)), np.expm1(np.tile(weights, 2))[:, None]
    messages = np.zeros((len(source), own.shape[1]))
    for _ in range(30):
        beliefs = own.copy()
        np.add.at(beliefs, target, messages)
        sent = beliefs[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        sent = np.log(sent.sum(axis=1, keepdims=True) + strength * sent)
        sent -= sent.max(axis=1, keepdims=True)
        done = np.abs(sent - messages).max(initial=0) < 1e-4
        messages = sent
        if done:
            break
    beliefs = own.copy()
    np.add.at(beliefs, target, messages)
    beliefs = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def personal_spans(text: str, model: dict) -> tuple[list[Span], list[Span]]:
    """Spans in known formats, and those with other spellings of addresses and the random field's numbers added."""
    known = known_formats(text)
    return known, sorted(known + spelled_addresses(text, known) + likely_numbers(text, known, model))


def likely_numbers(text: str, known: list[Span], model: dict) -> list[Span]:
    """Numbers outside the known formats that the random field labels."""
    if not any(kind for _, kind, _ in known):
        return []  # without a known number no other one can become likely
    numbers = mentions(text, known)
    near, distant = links(numbers)
    if all(label for *_, label, _ in numbers):
        return []
    if not distant and 2 * model["near"] < np.log(CERTAIN / (1 - CERTAIN)):
        return []  # two neighbours alone can't make a number certain
    own = np.array([model["lengths"][shape(d)] if not label else np.where(np.arange(4) == label, 0.0, IMPOSSIBLE) for *_, label, d in numbers])
    weights = np.array([model["near"]] * len(near) + [SAME_ENDING] * len(distant))
    chances = propagate(own, np.array(near + distant), weights)
    best = chances[:, 1:].argmax(axis=1) + 1
    return [(s, int(best[i]), e) for i, (s, e, label, _) in enumerate(numbers) if not label and chances[i, best[i]] >= CERTAIN]


def mask(text: str, spans: list[Span]) -> str:
    """The text with each personal span replaced by its kind in angle brackets."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"<{KINDS[kind]}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked, and ``n_chars`` brought up to date if there is one.

    All rows and other columns stay.  Null texts stay null, and texts without
    personal data stay as they are.
    """
    model = train(docs)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda text: None if text is None else mask(text, personal_spans(text, model)[1]))

    docs = docs.withColumn("text", masked("text"))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def find_personal_data(docs: DataFrame, model: dict) -> DataFrame:
    """Places of personal data in each row of ``docs(doc_id, text)``: ``doc_id, known, spans``.

    Both are lists of ``kind, start, end`` in characters: those in known formats,
    and all.  Null and empty texts have none; other columns are ignored.
    """
    listed = "array<struct<kind:string,start:int,end:int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        name = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]
        for batch in batches:
            for part in slices_by_bytes(batch):
                found = [personal_spans(t.as_py() or "", model) for t in part.column("text")]
                columns = [pa.array([name(f[i]) for f in found], kind) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *columns], ["doc_id", "known", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id bigint, known {listed}, spans {listed}")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs, train(docs)).select("doc_id", *counts, F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans"))
