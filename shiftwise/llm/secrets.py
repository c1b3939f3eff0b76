"""Secrets in texts: known shapes, and credential values that are too hard to guess to be placeholders.

Three shapes are always reported: assignments to credential names
(``assign``), access key ids (``access``) and long hexadecimal runs (``hex``).
Beyond them, the value that follows a credential name in any looser form is
measured by ``guess_cost`` and reported as ``guess`` when it withstands
``10^min_cost`` guesses; words, sentences, dates, repeats and keyboard walks do not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.guess_cost import guess_cost
from shiftwise.llm.text_arrays import text_blocks

KINDS = ("assign", "access", "hex", "guess")
MIN_COST = 10.0
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# A credential name, a separator or "is", and a quoted value, which may hold blanks, or an unbroken one.
CONTEXT = re.compile(
    r"""(?:\bbearer\x20|(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_\x20-]?key|private[_\x20-]?key|access[_\x20-]?key|credentials?)"""
    r"""["'\])]{0,2}(?:\x20{0,3}(?::=|=>|[:=])\x20{0,3}|\x20is\x20))(?:"([^"\n]+)"|'([^'\s]+)'|'([^'\n]+)'(?!\w)|([^\s"'<>,;]+))""",
    re.ASCII | re.IGNORECASE)
CLOSING = ".:?!…)]}»”’"  # ends a sentence or bracket around an unquoted value
NAMES = re.compile(r"pass|pwd|secret|token|key|credential|bearer", re.ASCII | re.IGNORECASE)


def find_secrets(text: str, min_cost: float = MIN_COST) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order; positions count code points."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if NAMES.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex == 4:
                end = start + len(text[start:end].rstrip(CLOSING))
            if end - start >= min_cost and guess_cost(text[start:end]) >= min_cost:
                found.append((start, 3, end))
    return sorted(found)


def _listed(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(min_cost: float):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_blocks(batches, "text"):
            out = []
            for text in rows.column(1).to_pylist():
                spans = find_secrets(text, min_cost)
                kinds = [kind for _, kind, _ in spans]
                base = _listed(s for s in spans if s[1] < 3)
                out.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *columns],
                names=["id", "n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])
    return scan


def secret_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                 min_cost: float = MIN_COST) -> DataFrame:
    """Secrets of each document, one row per input row.

    Columns: the id, how many spans of each kind, base_sha256 (digest of the
    spans of the three fixed shapes, for comparing runs) and spans
    (``kind:start:end``, comma-joined by start, code points, end exclusive).  A null
    text is empty.  Spans of different kinds may overlap.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(_scan(min_cost), f"id {id_type}, n_assign long, n_access long, n_hex long, n_guess long, "
                                         "base_sha256 string, spans string")
            .withColumnRenamed("id", id_column))


def _masked(text: str | None, mask: str, min_cost: float) -> str | None:
    if not text:
        return text
    kept, out = 0, []
    for start, _, end in find_secrets(text, min_cost):
        if start >= kept:
            out += [text[kept:start], mask]
        kept = max(kept, end)
    return "".join([*out, text[kept:]])


def redact_secrets(documents: DataFrame, text_column: str = "text", *, mask: str = "[secret]",
                   min_cost: float = MIN_COST) -> DataFrame:
    """``documents`` with every secret in ``text_column`` replaced by ``mask``; a null text stays null."""
    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = pa.array([_masked(t.as_py(), mask, min_cost) for t in batch.column(at)], pa.string())
            yield batch.set_column(at, text_column, texts)
    return documents.mapInArrow(redact, documents.schema)
