"""Finding credentials in text by fixed forms and by learned formats.

Three fixed forms label credentials: values assigned to a password-like name,
access-key ids, and long hexadecimal strings.  From a bounded sample of all labelled
values an automaton is inferred for each form, and one more from the other long
tokens, without those that a labelled form explains: they are credentials nobody
labelled.  Every long token of the corpus is then scored: how much likelier one of
the credential formats makes it than ordinary text does.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.automata import Automaton, infer
from tidewater.llm.words import text_pieces
from tidewater.session import read_table

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

#: Shapes: each letter or digit becomes its class, so that automata learn formats and not values.
SHAPE = str.maketrans(
    {c: "9" for c in "0123456789"} | {chr(i): "a" for i in range(97, 123)} | {chr(i): "A" for i in range(65, 91)}
)
SYMBOLS = 8


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, position in :data:`KINDS` and end of the credentials of fixed form, in that order."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Long tokens that touch none of the spans, which are in the order of their starts."""
    first = 0
    for m in CANDIDATE.finditer(text):
        while first < len(spans) and spans[first][2] <= m.start():
            first += 1
        near = takewhile(lambda span: span[0] < m.end(), islice(spans, first, None))
        if not any(end > m.start() for _, _, end in near):
            yield m


@dataclass
class FormatModel:
    """One automaton per credential form and one for ordinary tokens; remembers scored shapes."""

    formats: dict[str, Automaton]
    ordinary: Automaton
    scores: dict[str, float] = field(default_factory=dict)

    def score(self, token: str) -> float:
        """Log-odds per character that a credential format made the token, not ordinary text."""
        shape = token.translate(SHAPE)
        if (known := self.scores.get(shape)) is None:
            best = best_likelihood(self.formats, shape)
            known = (best - self.ordinary.log_likelihood(shape, SYMBOLS)) / len(shape)
            if len(self.scores) < 100_000:
                self.scores[shape] = known
        return known


def best_likelihood(formats: dict[str, Automaton], shape: str) -> float:
    """The greatest logarithmic probability that one of the formats gives a shape."""
    return max((a.log_likelihood(shape, SYMBOLS) for a in formats.values()), default=-float("inf"))


def _place(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=7).digest(), "big")


def labelled_values(docs: DataFrame, most: int) -> dict[str, list[str]]:
    """At most ``most`` values of each fixed form, and as many other long tokens under the empty name.

    All documents take part.  Distinct values are chosen by the smallest hashes; other tokens by the
    hash of their place, so that common ones come often.  Each task keeps only what can still be chosen.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict[int, str]] = {kind: {} for kind in ("", *KINDS)}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                spans = fixed_spans(text or "")
                for start, kind, end in spans:
                    value = text[start:end]
                    value = ASSIGN.match(value)[2] if kind == 0 else value
                    held[KINDS[kind]][_place(value)] = value
                for m in other_tokens(text or "", spans):
                    held[""][_place(f"{doc_id} {m.start()} {m.group()}")] = m.group()
                for kind, values in held.items():
                    if len(values) > 8 * most:
                        held[kind] = dict(sorted(values.items())[:most])
        rows = [(kind, place, value) for kind, values in held.items() for place, value in sorted(values.items())[:most]]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))], ["kind", "place", "value"])

    found = docs.select("doc_id", "text").mapInArrow(run, "kind string, place bigint, value string").distinct()
    chosen = found.withColumn("n", F.row_number().over(Window.partitionBy("kind").orderBy("place", "value"))).where(F.col("n") <= most)
    out: dict[str, list[str]] = {}
    for row in chosen.orderBy("kind", "n").collect():
        out.setdefault(row["kind"], []).append(row["value"])
    return out


def learn_formats(docs: DataFrame, sample_values: int = 2_000) -> FormatModel:
    """Infer the credential formats from at most ``sample_values`` labelled values of each form in all of ``docs``."""
    examples = {kind: [v.translate(SHAPE) for v in values] for kind, values in labelled_values(docs, sample_values).items()}
    others = examples.pop("", [])
    formats = {kind: infer(shapes) for kind, shapes in examples.items()}
    # as likely, per character, as nine tenths of the labelled values are
    usual = {
        kind: sorted(formats[kind].log_likelihood(s, SYMBOLS) / len(s) for s in shapes)[len(shapes) // 10] for kind, shapes in examples.items()
    }
    explained = {
        s for s in set(others) if any("9" in s and f.log_likelihood(s, SYMBOLS) / len(s) >= usual[kind] for kind, f in formats.items())
    }
    return FormatModel(formats, infer(s for s in others if s not in explained))


def find_credentials(docs: DataFrame, model: FormatModel, threshold: float = 0.5) -> DataFrame:
    """Credentials of every document.

    Returns ``doc_id`` and ``spans``, an array of ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``score`` in the order of start and kind, one row per input row.  Kinds are
    ``assign``, ``access`` and ``hex`` for the fixed forms (no score) and ``format`` for tokens that
    only the learned formats find, with log-odds per character above ``threshold``.  A null or
    empty text has no spans.
    """
    span = T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType()),
    ])
    schema = T.StructType([docs.schema["doc_id"], T.StructField("spans", T.ArrayType(span))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    order = {kind: i for i, kind in enumerate((*KINDS, "format"))}
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def scan(text: str) -> list[dict]:
        fixed = fixed_spans(text)
        found = [{"kind": KINDS[k], "start": a, "end": b, "score": None} for a, k, b in fixed]
        for m in other_tokens(text, fixed):
            if (score := shipped.value.score(m.group())) > threshold:
                found.append({"kind": "format", "start": m.start(), "end": m.end(), "score": score})
        return sorted(found, key=lambda s: (s["start"], order[s["kind"]]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch):
                spans = [scan(t or "") for t in piece["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(spans, arrow)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of the ``documents`` table, as counts per fixed form and as text.

    ``spans`` lists every span as ``kind:start:end``; ``base_sha256`` is the digest of those of
    fixed form.
    """
    docs = read_table(spark, folder, "documents")
    found = find_credentials(docs, learn_formats(docs))
    text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(text.format("filter(spans, s -> s.kind <> 'format')")), 256).alias("base_sha256"),
        F.expr(text.format("spans")).alias("spans"),
    )
