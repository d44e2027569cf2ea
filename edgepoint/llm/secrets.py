"""Secret scans that link the parts of a credential.

Clear secrets are reported wherever they stand: assignments such as ``password = ...``,
access identifiers and long hexadecimal strings.  Access keys are useless in parts, so
weak candidates are reported only where complementary parts stand together: a short
identifier, a random-looking string or a service endpoint counts when the same scope
holds both other parts of a credential, or an identifier and a string.

A scope is a stretch of text without an empty line.  Null and empty texts have no
spans.  Texts are scanned whole, one document at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgepoint.llm.words import text_chunks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
CLEAR_KINDS = ("assign", "access", "hex")

# Weak parts: they say little alone.
IDENTIFIER = re.compile(r"\b(?:AKIA|ASIA|AGPA|AROA|AIDA)[A-Z0-9]{8,}|\b(?:client|user|account|key)_?id[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_-]{6,}|\baccount_?name[\"']?\x20*[:=]\x20*[\"']?[a-z0-9]{3,}", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}(?![A-Za-z0-9+/=_-])")
ENDPOINT = re.compile(r"\b(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,}", re.A)
WEAK_KINDS = ("identifier", "random", "endpoint")

KINDS = CLEAR_KINDS + WEAK_KINDS
_SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, int]  # start, number of the kind in KINDS, end


def clear_spans(text: str) -> list[Span]:
    """Assignments with a value of 12 characters or more, access identifiers and hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _apart(spans: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """The ``spans`` that overlap none of ``taken``, which are sorted."""
    if not len(taken):
        return spans
    # A span is taken when, of those that begin before its end, one ends after its start.
    reached = np.append(-1, np.maximum.accumulate(taken[:, 1]))
    return spans[reached[np.searchsorted(taken[:, 0], spans[:, 1])] <= spans[:, 0]]


def linked_spans(text: str, clear: list[Span]) -> list[Span]:
    """Weak parts in one scope with complementary ones: an identifier with a secret, or an endpoint with both.

    Clear access identifiers serve as identifiers, and other clear secrets as secrets.
    Weak parts that overlap a clear secret are not reported again, and the value of an
    identifier is no secret of its own.
    """
    weak = [np.array([m.span() for m in pattern.finditer(text)], int).reshape(-1, 2) for pattern in (IDENTIFIER, RANDOM, ENDPOINT)]
    if not any(map(len, weak)):
        return []
    as_array = lambda kinds: np.array(sorted((a, b) for a, k, b in clear if k in kinds), int).reshape(-1, 2)
    weak = [_apart(spans, as_array((0, 1, 2))) for spans in weak]
    weak[1] = _apart(weak[1], weak[0])
    merged = lambda a, b: np.array(sorted([*map(tuple, a.tolist()), *map(tuple, b.tolist())]), int).reshape(-1, 2)
    ids, secrets, endpoints = merged(weak[0], as_array((1,))), merged(weak[1], as_array((0, 2))), weak[2]
    ends = np.array([m.start() for m in _SCOPE_END.finditer(text)], int)
    scope = lambda spans: np.searchsorted(ends, spans[:, 0], "right")
    near = lambda part, others: np.isin(scope(part), scope(others))
    return [(int(a), 3 + k, int(b)) for k, spans, keep in (
        (0, weak[0], near(weak[0], secrets)), (1, weak[1], near(weak[1], ids)),
        (2, endpoints, near(endpoints, ids) & near(endpoints, secrets))) for a, b in spans[keep]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``spans``: array of (kind, start, end), in code points, by start and kind.

    A column named ``spans`` is replaced.
    """
    own = [f for f in docs.schema.fields if f.name not in ("text", "spans")]
    kind = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_chunks(batches):
            out = []
            for text in part.column("text").to_pylist():
                clear = clear_spans(text) if text else []
                spans = sorted(clear + linked_spans(text, clear)) if text else []
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in own], pa.array(out, arrow)], [*[f.name for f in own], "spans"])

    return docs.select(*[F.col(f"`{f.name}`") for f in own], "text").mapInArrow(run, T.StructType(own + [T.StructField("spans", T.ArrayType(kind))]))
