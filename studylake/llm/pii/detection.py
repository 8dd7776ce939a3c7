"""Train the span classifier on a corpus and use it to detect or redact PII.

Texts are scanned in full, and a null text has no spans. Rows are processed independently, so no ID
column is required and duplicate rows get identical results. Training on an empty table produces a
classifier that adds no spans.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, row_number, xxhash64

from studylake.functions.columns import column, quoted
from studylake.llm.columns import text_or_empty, unique_column_name
from studylake.llm.pii import model
from studylake.llm.pii.labelers import LABELERS, Labeler, Mention
from studylake.llm.pii.model import SpanClassifier
from studylake.llm.pii.patterns import KINDS, find_base_spans, find_candidate_spans
from studylake.llm.tasks import Batches, add_columns, map_batches, slice_batches
from studylake.workspace import ScratchSpace

EXAMPLES_PER_PATTERN = 200

# Conflicting votes score about 0.5, which is too low to justify redaction.
_ACCEPTANCE_THRESHOLD = 0.65

_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
)
_VOTES_SCHEMA = "kind int, votes array<byte>, slots array<int>"
_VOTE_ROWS_PER_BATCH = 10_000


def train_classifier(
    df: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    text_col: str = "text",
    examples_per_pattern: int = EXAMPLES_PER_PATTERN,
) -> SpanClassifier:
    """Apply the labelers to every candidate span and train a classifier on their votes.

    Labeler reliabilities depend only on the corpus-wide count of each *pattern*: a PII kind with
    one vote per labeler. The classifier is fitted on a hash-based sample of at most
    ``examples_per_pattern`` distinct candidates per pattern.
    """

    def label_spans(text: str) -> Iterator[tuple]:
        for span in {*find_base_spans(text), *find_candidate_spans(text)}:
            mention = Mention.at(text, span)
            votes = [labeler(mention) for labeler in labelers]
            yield KINDS.index(span.kind), votes, model.features(mention, votes)

    def label_batches(batches: Batches) -> Iterator[list]:
        texts = (
            text
            for batch in slice_batches(batches, "text")
            for text in batch["text"].to_pylist()
        )
        rows = (row for text in texts for row in label_spans(text))
        while chunk := list(islice(rows, _VOTE_ROWS_PER_BATCH)):
            yield [*map(list, zip(*chunk))]

    votes_df = map_batches(
        df.select(text_or_empty(text_col).alias("text")), label_batches, _VOTES_SCHEMA
    )
    with ScratchSpace(df.sparkSession) as scratch:
        candidates_df = scratch.write(
            votes_df.groupBy("kind", "votes", "slots").count()
        )
        pattern_counts = sorted(
            candidates_df.groupBy("kind", "votes").sum("count").collect()
        )
        window = Window.partitionBy("kind", "votes").orderBy(xxhash64("slots"), "slots")
        ranked_df = candidates_df.drop("count").withColumn(
            "place", row_number().over(window)
        )
        examples = sorted(
            ranked_df.filter(col("place") <= examples_per_pattern).collect()
        )

    def to_arrays(rows: list) -> list[np.ndarray]:
        kinds, votes, values = (
            np.array([row[index] for row in rows], np.int64) for index in range(3)
        )
        return [kinds, votes.reshape(len(rows), len(labelers)), values]

    reliabilities = model.estimate_reliabilities(*to_arrays(pattern_counts))
    kinds, votes, feature_ids = to_arrays(examples)
    weights = model.train_weights(
        feature_ids, model.compute_soft_labels(reliabilities, kinds, votes)
    )
    return SpanClassifier(labelers, reliabilities, weights)


def detect_pii(
    df: DataFrame,
    classifier: SpanClassifier,
    text_col: str = "text",
    output_col: str = "pii_spans",
) -> DataFrame:
    """Add each text's PII spans as the array ``output_col``, replacing any column of that name.

    Spans are sorted by kind and start offset. Rule-based spans have ``is_base`` set and are always
    kept. Classifier spans are added in descending score order, skipping any that overlap an
    already accepted span.
    """

    def detect_batch(texts: pa.Array) -> list:
        return [[_detect_spans(text, classifier) for text in texts.to_pylist()]]

    return add_columns(
        df, text_col, detect_batch, f"{quoted(output_col)} {_SPANS_TYPE}"
    )


def redact(
    df: DataFrame, classifier: SpanClassifier, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.
    Null texts, texts without spans and all other columns are left unchanged."""

    def redact_batch(texts: pa.Array) -> list:
        return [
            [
                _redact_text(text, _detect_spans(text, classifier))
                for text in texts.to_pylist()
            ]
        ]

    temp_col = unique_column_name(df, "redacted")
    redacted_df = add_columns(df, text_col, redact_batch, f"{temp_col} string")
    return redacted_df.withColumn(text_col, coalesce(temp_col, column(text_col))).drop(
        temp_col
    )


def _detect_spans(text: str, classifier: SpanClassifier) -> list[tuple]:
    spans = [(*span, True, 1.0) for span in find_base_spans(text)]
    scored = (
        (classifier.probability(Mention.at(text, span)), span)
        for span in find_candidate_spans(text)
    )
    if ranked := sorted(
        (-score, span) for score, span in scored if score >= _ACCEPTANCE_THRESHOLD
    ):
        covered = np.zeros(len(text), bool)
        for _, start, end, *_ in spans:
            covered[start:end] = True
        for negated_score, span in ranked:
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                spans.append((*span, False, -negated_score))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact_text(text: str, spans: list[tuple]) -> str | None:
    """Return the text with spans replaced by placeholders, or None if there are no spans."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
