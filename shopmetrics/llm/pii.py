"""PII detection using weak supervision, with no hand-labelled spans (based on Ratner et al., 2016).

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates each labeler's
reliability from their agreements and conflicts across the corpus. The resulting soft labels train a logistic
span classifier, which makes the final prediction for each candidate. The input text is scanned only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopmetrics.llm.logistic import fit_logistic, sigmoid
from shopmetrics.llm.pii_labelers import FEATURES, LABELERS, NO, YES, votes_and_features
from shopmetrics.llm.pii_patterns import find_spans
from shopmetrics.llm.tables import select_id_and_text, materialise

_CANDIDATE_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "is_base": pa.bool_()}
    | {"votes": pa.list_(pa.int8()), "features": pa.int64()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "candidates": pa.list_(_CANDIDATE_TYPE)}
)

# Beta prior on labeler reliability: its mean, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.8, 10
# Assume labelers are better than random, which rules out the label-flipped solution, but never perfect.
_RELIABILITY_RANGE = 0.55, 0.995
_MAX_EM_STEPS = 500


@dataclass(frozen=True)
class SpanModel:
    """A fitted span model: ``reliabilities`` by labeler and classifier ``coefficients`` by feature."""

    reliabilities: dict[str, float]
    coefficients: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the probability that a candidate is PII, given its feature bitmask."""
        terms = [
            F.getbit(features, F.lit(bit)) * self.coefficients[name]
            for bit, name in enumerate(FEATURES)
        ]
        return 1 / (1 + F.exp(-reduce(add, terms)))


def detect_pii(
    documents: DataFrame, threshold: float = 0.6, max_patterns: int = 100_000
) -> DataFrame:
    """Return each ``doc_id`` with its PII ``spans`` (``kind``, ``start``, ``end``, ``is_base``, ``probability``).

    Base spans (see :mod:`shopmetrics.llm.pii_patterns`) are always included. Other candidates must score at
    least ``threshold``; the default excludes those with evenly split evidence. Offsets are in code points, end
    exclusive. Spans are sorted by kind and then start, and spans of different kinds may overlap. Null or empty
    text has no spans. Duplicate rows and rows with a null id are processed normally, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    candidates = materialise(label_candidates(documents))
    return classify_spans(
        candidates, fit_span_model(candidates, max_patterns), threshold
    )


def label_candidates(documents: DataFrame) -> DataFrame:
    """Extract each document's ``candidates``: spans with their labeler ``votes`` and ``features``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            candidates = [
                [(*span, *votes_and_features(text, span)) for span in find_spans(text)]
                for text in texts
            ]
            yield pa.record_batch([batch["doc_id"], candidates], _CANDIDATES_SCHEMA)

    return select_id_and_text(documents).mapInArrow(
        label_batches, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


def fit_span_model(candidates: DataFrame, max_patterns: int = 100_000) -> SpanModel:
    """Estimate labeler reliabilities and train the classifier on the resulting soft labels.

    Pattern counts are aggregated in Spark. Reliabilities use all candidates, since there are at most
    ``3 ** len(LABELERS)`` vote patterns. The classifier is fitted on the ``max_patterns`` most frequent feature
    patterns, each weighted by its count.
    """
    spans = candidates.select(F.inline("candidates"))
    votes, counts = _votes_and_counts(
        spans.groupBy("votes").count().orderBy("votes").collect()
    )
    reliabilities = estimate_reliabilities(votes, counts)

    patterns = (
        spans.groupBy("votes", "features")
        .count()
        .orderBy(F.desc("count"), "features")
        .take(max_patterns)
    )
    votes, counts = _votes_and_counts(patterns)
    # Candidate generation favours recall, so treat a candidate with no positive vote as a negative example.
    soft_labels = np.where(
        (votes == YES).any(axis=1), _posterior(votes, reliabilities), 0.0
    )
    feature_bits = (
        np.array([row.features for row in patterns], np.int64)[:, None]
        >> np.arange(len(FEATURES))
    ) & 1
    coefficients = fit_logistic(
        feature_bits.astype(float), soft_labels, counts, ridge=0.01
    )
    return SpanModel(
        dict(
            zip(
                (labeler.__name__ for labeler in LABELERS),
                reliabilities.tolist(),
                strict=True,
            )
        ),
        dict(zip(FEATURES, coefficients.tolist(), strict=True)),
    )


def classify_spans(
    candidates: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Return each document's ``spans``: base spans plus candidates that score at least ``threshold``."""

    def score_span(span: Column) -> Column:
        return span.withField(
            "probability", model.probability(span["features"])
        ).dropFields("votes", "features")

    def is_pii(span: Column) -> Column:
        return span["is_base"] | (span["probability"] >= threshold)

    return candidates.select(
        "doc_id", F.filter(F.transform("candidates", score_span), is_pii).alias("spans")
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, from vote patterns weighted by ``counts``.

    Uses expectation-maximisation for the one-coin model of Dawid and Skene (1979), with a beta prior.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    vote_totals = counts @ np.abs(votes)
    for _ in range(_MAX_EM_STEPS):
        posteriors = _posterior(votes, reliabilities)
        expected_correct = (counts * posteriors) @ (votes == YES) + (
            counts * (1 - posteriors)
        ) @ (votes == NO)
        updated = (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            vote_totals + _PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *_RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _votes_and_counts(patterns: list) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array([row.votes for row in patterns], float).reshape(-1, len(LABELERS))
    return votes, np.array([row["count"] for row in patterns], float)
