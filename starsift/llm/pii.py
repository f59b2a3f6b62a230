"""PII detection and redaction using weakly supervised span classifiers (no labelled text needed).

Training scans the corpus once. Labelers vote on every candidate span, Spark counts each vote
pattern, and expectation-maximisation estimates labeler accuracies from those counts. The resulting
probabilistic labels train one classifier per PII kind. Detection is a second pass with no shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from starsift.functions.expressions import nested_literal
from starsift.llm.arrays import iter_text_slices
from starsift.llm.frames import map_texts, share
from starsift.llm.pii_labelers import KINDS, LABELERS, find_candidates
from starsift.llm.pii_rules import Span, certain_spans
from starsift.llm.weak_supervision import (
    TrainingExample,
    SpanClassifier,
    fit_classifier,
    fit_label_model,
)
from starsift.scratch import work_area

PiiModel = Mapping[str, SpanClassifier]

SPANS_SCHEMA = (
    "array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>"
)

_SPAN_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_())
_SPANS_ARROW_TYPE = pa.list_(pa.struct(zip(Span._fields, _SPAN_TYPES)))
_SIZES_SCHEMA = "map<string,long>"
_VOTES_SCHEMA = "kind string, votes array<int>, traits array<string>, n long"
_VOTE_TYPES = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.int64())


def _decode_texts(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            candidates = (
                candidate
                for text in _decode_texts(texts)
                for candidate in find_candidates(text)
            )
            if counts := Counter((c.kind, c.votes, c.traits) for c in candidates):
                columns = map(
                    pa.array, (*zip(*counts), list(counts.values())), _VOTE_TYPES
                )
                yield pa.record_batch(list(columns), ["kind", "votes", "traits", "n"])


def fit_pii_model(docs: DataFrame, examples_per_kind: int = 10_000) -> PiiModel:
    """Train one classifier per PII kind using only the `text` column.

    Labeler accuracies are estimated from all candidates; with four labelers, at most 81 vote
    patterns per kind are collected to the driver. Only the classifiers are trained on a hash-based
    sample: about `examples_per_kind` distinct candidates per kind, capped in total at twice that
    number times the number of kinds.

    Null text is treated as empty, and rows are not deduplicated. A kind with no candidates (every
    kind, if the input is empty) keeps its labelers' prior accuracies.
    """
    with work_area(docs.sparkSession, "pii") as area:
        partial_counts = docs.select("text").mapInArrow(_count_votes, _VOTES_SCHEMA)
        candidate_counts = area.table(
            partial_counts.groupBy("kind", "votes", "traits").agg(F.sum("n").alias("n"))
        )
        count_exprs = F.sum("n").alias("n"), count("*").alias("n_distinct")
        vote_patterns = sorted(
            candidate_counts.groupBy("kind", "votes").agg(*count_exprs).collect()
        )
        distinct_counts = {
            kind: sum(p.n_distinct for p in vote_patterns if p.kind == kind)
            for kind in KINDS
        }
        bucket = pmod(
            xxhash64("votes", "traits"),
            nested_literal(distinct_counts, _SIZES_SCHEMA)[col("kind")],
        )
        sample_df = candidate_counts.select("kind", "votes", "traits").filter(
            bucket < examples_per_kind
        )
        sample_rows = sorted(sample_df.take(2 * examples_per_kind * len(KINDS)))

    def fit_kind(kind: str) -> SpanClassifier:
        kind_patterns = [row for row in vote_patterns if row.kind == kind]
        votes = np.array([row.votes for row in kind_patterns]).reshape(
            -1, len(LABELERS)
        )
        label_model = fit_label_model(
            votes, np.array([row.n for row in kind_patterns]), list(LABELERS.values())
        )
        return fit_classifier(
            label_model,
            [TrainingExample(*row[1:]) for row in sample_rows if row.kind == kind],
        )

    return {kind: fit_kind(kind) for kind in KINDS}


def detect_spans(
    texts: Sequence[str], model: PiiModel, threshold: float = 0.5
) -> list[list[Span]]:
    """Return the PII spans in each text. See `find_pii`."""
    candidates_by_kind = defaultdict(list)
    likely = [[] for _ in texts]
    for row_idx, text in enumerate(texts):
        for candidate in find_candidates(text):
            candidates_by_kind[candidate.kind].append((row_idx, candidate))
    for kind, indexed_candidates in candidates_by_kind.items():
        scores = model[kind].scores([candidate for _, candidate in indexed_candidates])
        for (row_idx, candidate), score in zip(indexed_candidates, scores.tolist()):
            if score >= threshold:
                likely[row_idx].append(
                    Span(kind, candidate.start, candidate.end, score, False)
                )
    return list(map(_resolve_overlaps, texts, likely))


def _resolve_overlaps(text: str, likely: list[Span]) -> list[Span]:
    """Keep all rule-based spans, then add non-overlapping `likely` spans, highest score first."""
    spans, covered = [], bytearray(len(text))
    for span in certain_spans(text) + sorted(likely, key=lambda span: -span.score):
        if span.certain or covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def find_pii(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Add a `pii` column of PII spans in `text` (code point offsets), sorted by start, then kind.

    Matches from `pii_rules` are marked `certain` and always kept. The classifiers add candidates
    that score at least `threshold` and do not overlap a rule-based span. If candidates overlap
    each other, the higher score is kept, with ties broken by the order of `KINDS`.

    Null or empty text has no spans. Texts are scanned without truncation, in linear time and using
    about 1 KB of memory per candidate. Duplicate rows get identical spans, and empty input gives
    empty output. An existing `pii` column is overwritten; all other columns are preserved.
    """
    shared_model = share(docs.sparkSession, model)

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            detect_spans(_decode_texts(texts), shared_model.value, threshold),
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn("pii", map_texts("text", detect_batch, SPANS_SCHEMA))


def mask(text: str, spans: Sequence[Span]) -> str:
    """Replace spans, pre-sorted by start, with tags like `[EMAIL]`. Overlapping spans share a tag."""
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join([*parts, text[offset:]])


def redact(docs: DataFrame, model: PiiModel, threshold: float = 0.5) -> DataFrame:
    """Replace the spans that `find_pii` detects in `text` with tags. Nulls are preserved."""
    shared_model = share(docs.sparkSession, model)

    def redact_batch(texts: pa.Array) -> pa.Array:
        decoded = _decode_texts(texts)
        redacted = list(
            map(mask, decoded, detect_spans(decoded, shared_model.value, threshold))
        )
        return pa.array(redacted, pa.string(), mask=np.asarray(texts.is_null()))

    return docs.withColumn("text", map_texts("text", redact_batch, "string"))
