"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

With the full vocabulary, neighbours match on topic rather than tone. As is standard for kNN text classifiers
(Yang and Pedersen, 1997), feature selection first reduces the vocabulary to terms associated with the label.
Document frequencies are computed over the whole corpus. Neighbours are retrieved from a block-max inverted index
and their votes are weighted by cosine similarity. Platt scaling, fitted on cross-validated votes, converts the
vote margin to a probability.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from shopmetrics.llm.block_max import BlockMaxIndex, SparseVector
from shopmetrics.llm.logistic import fit_logistic, sigmoid
from shopmetrics.llm.tables import select_id_and_text, materialise, temporary_store
from shopmetrics.operators.joins import repartition_for_compute
from shopmetrics.operators.ordering import top_k_per_group

_WORD_RE = re.compile(r"\w+")
# Bottom-k MinHash signature size. Texts with the same signature are treated as one family of near-duplicates.
_FAMILY_HASHES = 4
_NUM_FOLDS = 5
# Sentinel fold with no examples. Holding it out gives the vocabulary selected from the full training set.
_NO_FOLD = _NUM_FOLDS
# IDF of a pseudo-term that pools a text's out-of-vocabulary words and matches no other text. Without it, a long
# text with a single insult would have the same unit vector as a text containing only that insult.
ORDINARY_IDF = 2.0

_TERM_COUNTS_TYPE = pa.struct(
    {
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "others": pa.int64(),
    }
)
_NEIGHBOUR_TYPE = pa.struct(
    {"example_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_examples`` and ``max_terms`` limit the data collected and sent to every task."""

    neighbours: int = 15
    #: Maximum number of labelled rows to train on, sampled by a hash of their id.
    max_examples: int = 20_000
    max_terms: int = 2_000
    #: Minimum likelihood-ratio statistic between a term and the label. The default corresponds to p = 0.0001.
    min_evidence: float = 15.14
    #: Minimum ratio between a term's rates in the two classes. With many examples, a common but uninformative
    #: word can pass the significance test above, and would make every search visit every example.
    min_ratio: float = 3.0


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return each document's ``doc_id``, calibrated toxicity probability (``score``) and supporting evidence.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for some documents; other values and unknown ids are ignored.
    The evidence consists of the nearest ``neighbours`` (``example_id``, ``toxic``, ``cosine``), with ties broken by
    the smaller id, and the vocabulary ``terms`` found in the text, by descending weight. For a given model, the
    score depends only on the document's full text.

    Null or empty text scores the same as any text with no vocabulary terms. If there are no toxic examples, all
    scores are 0. Duplicate rows and rows with a null id are scored normally, extra columns are ignored, and empty
    input returns an empty DataFrame.
    """
    texts = select_id_and_text(documents)
    with temporary_store(documents.sparkSession, "toxicity") as persist:
        examples = persist(_examples(texts, labels, settings.max_examples))
        vocabulary, fold_masks = _select_vocabularies(examples, settings, persist)
        term_counts = persist(_count_terms(texts, vocabulary))
        fold_weights = fold_masks * _compute_idf(term_counts, len(vocabulary))
        training = persist(_count_terms(examples, vocabulary)).toArrow()
        training = training.sort_by([("doc_id", "ascending"), ("fold", "ascending")])
        platt_params = _fit_platt_scaling(training, fold_weights, settings.neighbours)
        classifier = KnnClassifier(
            training, fold_weights[_NO_FOLD], settings.neighbours
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = classifier.vectors(batch)
                margins, neighbours = zip(*map(classifier.vote, vectors), strict=True)
                terms = [
                    [vocabulary[id_] for id_ in ids[np.lexsort((ids, -weights))]]
                    for ids, weights in vectors
                ]
                scores = sigmoid(platt_params[0] + platt_params[1] * np.array(margins))
                yield pa.record_batch(
                    [batch["doc_id"], scores, list(neighbours), terms], _SCORES_SCHEMA
                )

        return materialise(
            repartition_for_compute(term_counts, "doc_id").mapInArrow(
                score_batches, from_arrow_schema(_SCORES_SCHEMA)
            )
        )


def extract_terms(text: str) -> list[str]:
    """Split text into lowercase words."""
    return _WORD_RE.findall(text.lower())


class KnnClassifier:
    """kNN classifier over labelled examples (``doc_id``, ``toxic`` and term counts) with fixed term weights."""

    def __init__(self, examples: pa.Table, term_weights: np.ndarray, k: int):
        self._term_weights, self._k = term_weights, k
        self._ids = examples["doc_id"].to_numpy()
        self._labels = examples["toxic"].to_numpy()
        self._index = BlockMaxIndex(self.vectors(examples), len(term_weights))

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> list[SparseVector]:
        """Build L2-normalised TF-IDF vectors with sublinear TF from rows of ``terms``, ``counts`` and ``others``."""
        vectors = []
        columns = (rows[name].to_numpy(False) for name in _TERM_COUNTS_TYPE.names)
        for term_ids, counts, oov_count in zip(*columns, strict=True):
            weights = (1 + np.log(counts)) * self._term_weights[term_ids]
            oov_weight = ORDINARY_IDF * (1 + math.log1p(oov_count))
            has_weight = weights > 0
            vectors.append(
                (
                    term_ids[has_weight],
                    weights[has_weight] / math.sqrt(weights @ weights + oov_weight**2),
                )
            )
        return vectors

    def vote(self, vector: SparseVector) -> tuple[float, list[tuple]]:
        """Return the vote margin (toxic minus clean similarity) and each neighbour's id, label and similarity."""
        if not len(vector[0]):
            return 0.0, []
        neighbour_indices, cosines = self._index.nearest(vector, self._k)
        ids = self._ids[neighbour_indices]
        labels = self._labels[neighbour_indices]
        return cosines @ (2 * labels - 1), list(
            zip(ids.tolist(), labels.tolist(), cosines.tolist(), strict=True)
        )


def _examples(texts: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample labelled texts, keep one per group of near-duplicates, and assign each a ``fold``.

    Without deduplication, copies of a toxic text would make all of its words look toxic and leak across folds.
    """
    valid_labels = labels.where(F.col("toxic").cast("int").isin(0, 1))
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    @F.arrow_udf("long")
    def compute_minhash(column: pa.Array) -> pa.Array:
        hashes = (
            map(xxhash.xxh32_intdigest, map(str.encode, set(extract_terms(text))))
            for text in column.to_pylist()
        )
        return pa.array(
            [
                hash(tuple(sorted(term_hashes)[:_FAMILY_HASHES]))
                for term_hashes in hashes
            ],
            pa.int64(),
        )

    labelled = texts.join(F.broadcast(sample), "doc_id").withColumn(
        "family", compute_minhash("text")
    )
    deduplicated = top_k_per_group(labelled, 1, ["family"], ["doc_id", "text"])
    return deduplicated.select(
        "doc_id", "toxic", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"), "text"
    )


def _select_vocabularies(
    examples: DataFrame,
    settings: ToxicitySettings,
    persist: Callable[[DataFrame], DataFrame],
) -> tuple[list[str], np.ndarray]:
    """Return all selected terms and, for each held-out fold, a mask of the terms selected from the other folds."""
    folds = range(_NUM_FOLDS + 1)
    count_exprs = [
        F.array(
            *[
                F.count_if((F.col("fold") != fold) & (F.col("toxic") == label))
                for fold in folds
            ]
        ).alias(name)
        for name, label in (("toxic", 1), ("clean", 0))
    ]
    totals = examples.agg(*count_exprs).first()

    @F.arrow_udf("array<string>")
    def extract_distinct_terms(column: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(extract_terms(text))) for text in column.to_pylist()],
            pa.list_(pa.string()),
        )

    occurrences = examples.select(
        "fold", "toxic", F.explode(extract_distinct_terms("text")).alias("term")
    )
    term_counts = persist(occurrences.groupBy("term").agg(*count_exprs))

    def compute_g_statistic(fold: int) -> Column:
        toxic = F.col("toxic")[fold]
        clean = F.col("clean")[fold]
        rates = toxic * totals.clean[fold], clean * totals.toxic[fold]
        meets_min_ratio = F.greatest(*rates) >= settings.min_ratio * F.least(*rates)
        return F.when(
            meets_min_ratio,
            _likelihood_ratio(toxic, clean, totals.toxic[fold], totals.clean[fold]),
        )

    scored = term_counts.select(
        "term",
        F.posexplode(F.array(*map(compute_g_statistic, folds))).alias(
            "fold", "evidence"
        ),
    )
    significant = scored.where(F.col("evidence") >= settings.min_evidence)
    top_terms = top_k_per_group(
        significant, settings.max_terms, ["fold"], [F.desc("evidence"), "term"]
    )
    selected = {(row.fold, row.term) for row in top_terms.collect()}
    vocabulary = sorted({term for _, term in selected})
    return vocabulary, np.array(
        [[(fold, term) in selected for term in vocabulary] for fold in folds], float
    )


def _likelihood_ratio(
    toxic_count: Column, clean_count: Column, total_toxic: int, total_clean: int
) -> Column:
    """Compute Dunning's G statistic from a term's per-class example counts. Unlike chi-square, it suits rare terms."""

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def entropy(count_a: Column, count_b: Column) -> Column:
        return x_log_x(count_a + count_b) - x_log_x(count_a) - x_log_x(count_b)

    split_entropy = entropy(toxic_count, clean_count) + entropy(
        total_toxic - toxic_count, total_clean - clean_count
    )
    return 2 * (entropy(F.lit(total_toxic), F.lit(total_clean)) - split_entropy)


def _count_terms(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace ``text`` with its vocabulary ``terms``, their ``counts`` and the out-of-vocabulary count ``others``."""
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def count_text_terms(text: str) -> tuple[list[int], list[int], int]:
        words = extract_terms(text)
        counts = Counter(sorted(filter(term_to_id.__contains__, words)))
        return (
            [term_to_id[term] for term in counts],
            list(counts.values()),
            len(words) - counts.total(),
        )

    @F.arrow_udf(from_arrow_type(_TERM_COUNTS_TYPE))
    def count_terms_udf(column: pa.Array) -> pa.Array:
        return pa.array(map(count_text_terms, column.to_pylist()), _TERM_COUNTS_TYPE)

    return (
        texts.withColumn("text", count_terms_udf("text"))
        .select("*", "text.*")
        .drop("text")
    )


def _compute_idf(term_counts: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Compute smoothed IDF over all documents."""
    doc_frequencies = np.zeros(vocabulary_size)
    for term_id, doc_count in (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term_id] = doc_count
    return 1 + np.log((1 + term_counts.count()) / (1 + doc_frequencies))


def _fit_platt_scaling(
    examples: pa.Table, fold_weights: np.ndarray, k: int
) -> np.ndarray:
    """Fit the Platt scaling intercept and slope on margins computed with out-of-fold neighbours and vocabulary."""
    folds = examples["fold"].to_numpy()
    is_toxic = examples["toxic"].to_numpy() == 1
    toxic_count = is_toxic.sum()
    clean_count = (~is_toxic).sum()
    if not toxic_count:
        return np.array([-np.inf, 0.0])
    margins = np.zeros(len(examples))
    for fold in range(_NUM_FOLDS):
        knn = KnnClassifier(examples.filter(folds != fold), fold_weights[fold], k)
        margins[folds == fold] = [
            knn.vote(vector)[0]
            for vector in knn.vectors(examples.filter(folds == fold))
        ]
    targets = np.where(
        is_toxic, (toxic_count + 1) / (toxic_count + 2), 1 / (clean_count + 2)
    )
    ones = np.ones(len(examples))
    return fit_logistic(np.column_stack([ones, margins]), targets, ones, ridge=0.01)
