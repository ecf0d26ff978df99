"""Exact Jaccard self-join on word shingles using prefix filtering (based on PPJoin+, Xiao et al., 2008).

Each set is sorted by ascending shingle frequency. Two sets can only meet the threshold if their short prefixes
share a shingle, so only prefixes are joined. Length, positional and suffix filters prune the candidates, and each
remaining pair is verified once against the original texts. Hash collisions can only add false candidates.

Three optimisations keep the work near linear. Exact duplicates are joined through one representative. Documents
whose prefix contains only unshared shingles, which is most of them, are pruned after a counting pass. And when
only components are needed, pairs that are already connected are never generated.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.shingles import (
    count_unshared_shingles,
    shingle_set_profiles,
    shingle_hashes,
    shingle_set,
    to_utf8_bytes,
    words_of,
)
from shopmetrics.llm.tables import select_id_and_text, materialise, temporary_store
from shopmetrics.operators.graphs import connected_components
from shopmetrics.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    tiled_join,
    with_group_count,
)

# The suffix filter hashes shingles into 64 buckets per word of the bit signature.
_SIGNATURE = [f"suffix_{word}" for word in range(4)]
_POSTING = ["doc_id", "size", "position", *_SIGNATURE]
# Hub iterations stop once at most this many candidate pairs remain per posting.
_PAIRS_PER_POSTING = 8


def jaccard_components(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents share an edge if the Jaccard similarity of their sets of ``n``-word shingles is at least
    ``threshold``, using integer arithmetic. Text is split on ASCII whitespace and ASCII-lowercased; fewer than
    ``n`` words form one shingle. A null or blank text has no shingles and matches nothing, not even another blank
    text. A row with a null id adds no edges: it gets the component of a text with the same words, or null.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    Rows with the same id must have the same text.
    """
    with temporary_store(documents.sparkSession, "jaccard") as checkpoint:
        join = _PrefixJoin(documents, n, threshold, checkpoint)
        labelled = null_safe_join(
            join.members,
            join.components().toDF("class_id", "component"),
            ["class_id"],
            "left",
        )
        component_id = F.coalesce("component", "class_id").alias("component_id")
        return materialise(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), component_id)
        )


def jaccard_edges(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct texts, and each document's exact-duplicate class.

    The first table has ``doc_id`` < ``other_id``, both class representatives, and the sizes of their
    ``intersection`` and ``union``. The second has ``doc_id``, ``class_id`` (the smallest id with the same words)
    and ``n_shingles``. Edges and special cases are defined as in :func:`jaccard_components`, which is far cheaper
    when thousands of distinct texts are near-duplicates of each other.
    """
    with temporary_store(documents.sparkSession, "jaccard") as checkpoint:
        join = _PrefixJoin(documents, n, threshold, checkpoint)
        members = join.members.select(
            "doc_id", "class_id", F.col("size").alias("n_shingles")
        )
        return materialise(join.links()), materialise(members)


class _PrefixJoin:
    """Materialised tables for one join: class ``members``, and the texts and prefix postings of candidates."""

    def __init__(
        self,
        documents: DataFrame,
        n: int,
        threshold: float,
        checkpoint: Callable[[DataFrame], DataFrame],
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError(
                f"Need n >= 1 and a threshold above 0 and at most 1, got {n} and {threshold}."
            )
        self._n = n
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._keep = checkpoint
        texts = select_id_and_text(documents)
        self.members = checkpoint(
            _assign_duplicate_classes(checkpoint(shingle_set_profiles(texts, n)))
        )
        (total_shingles,) = self.members.agg(F.zeroifnull(F.sum("size"))).first()
        unshared_counts = count_unshared_shingles(
            texts.filter(F.col("doc_id").isNotNull()), n, total_shingles
        )
        representatives = self.members.filter(
            (F.col("doc_id") == F.col("class_id")) & (F.col("size") > 0)
        )
        # Unshared shingles sort first. If they fill the prefix, too few others remain to meet the threshold.
        max_overlap = F.col("size") - F.coalesce("private", F.lit(0))
        candidates = representatives.join(unshared_counts, "doc_id", "left").filter(
            self._reaches(max_overlap, F.col("size"))
        )
        candidate_texts = texts.join(
            broadcast_if_small(checkpoint(candidates.select("doc_id"))),
            "doc_id",
            "left_semi",
        )
        self._texts = checkpoint(candidate_texts.dropDuplicates())
        postings = checkpoint(_prefix_postings(self._texts, n, self._threshold))
        self._postings = checkpoint(_filter_by_slack(postings, self._threshold))

    def links(self) -> DataFrame:
        """Return all edges between representatives."""
        postings = self._postings.withColumn("component", F.col("doc_id"))
        return self._verified(
            self._remaining_pairs(postings, _active_posting_lists(postings))
        )

    def components(self) -> DataFrame:
        """Map each connected representative to the smallest id in its component; that id itself has no row.

        A hub iteration compares the members of each posting list with just one of them. This takes linear time
        and connects most of a large near-duplicate cluster. Iterations continue while they remove enough pairs,
        then one exact join over the still unconnected pairs finds the edges that complete the components.
        """
        postings = hub_candidates = self._postings.withColumn(
            "component", F.col("doc_id")
        )
        pair_budget = _PAIRS_PER_POSTING * self._postings.count()
        previous_pair_count = math.inf
        checked_pairs = edges = None
        while True:
            pairs = self._keep(
                _exclude_checked_pairs(
                    self._hub_pairs(hub_candidates, postings), checked_pairs
                )
            )
            checked_pairs = _union_optional(checked_pairs, pairs)
            edges = _union_optional(
                edges, self._keep(self._verified(pairs).select(*pairs.columns))
            )
            components = connected_components(edges)
            postings = self._keep(_with_component_labels(self._postings, components))
            active_lists = self._keep(_active_posting_lists(postings))
            (remaining_pair_count,) = active_lists.agg(
                F.zeroifnull(F.sum("pairs"))
            ).first()
            if (
                remaining_pair_count <= pair_budget
                or remaining_pair_count > 0.75 * previous_pair_count
            ):
                break
            hub_candidates = _exclude_largest_component(
                null_safe_join(postings, active_lists, ["shingle"])
            )
            previous_pair_count = remaining_pair_count
        if not remaining_pair_count:
            return components
        remaining_edges = self._keep(
            self._verified(
                _exclude_checked_pairs(
                    self._remaining_pairs(postings, active_lists), checked_pairs
                )
            ).select(*pairs.columns)
        )
        return (
            components
            if remaining_edges.isEmpty()
            else connected_components(components.union(remaining_edges))
        )

    def _hub_pairs(self, candidates: DataFrame, postings: DataFrame) -> DataFrame:
        """Pair each posting with its list's hub: the most typical candidate, with the fewest rarer shingles."""
        hub = F.min_by(F.struct(*_POSTING, "component"), F.struct("position", "doc_id"))
        hubs = candidates.groupBy("shingle").agg(hub.alias("one"))
        other_postings = postings.select(
            "shingle", F.struct(*_POSTING, "component").alias("other")
        )
        return _distinct_pairs(
            null_safe_join(other_postings, hubs, ["shingle"]).filter(
                self._passes_filters()
            )
        )

    def _remaining_pairs(
        self, postings: DataFrame, active_lists: DataFrame
    ) -> DataFrame:
        """Pair postings outside their list's largest component with that whole list, tiling long lists.

        A posting with negative slack is only paired with postings that have non-negative slack.
        """
        active_postings = self._keep(
            null_safe_join(postings, active_lists, ["shingle"])
        )
        left = _exclude_largest_component(active_postings).withColumn(
            "is_short", F.col("slack") < 0
        )
        right = active_postings.withColumn(
            "is_short", F.explode(F.lit([False, True]))
        ).filter("slack >= 0 OR NOT is_short")
        matches = tiled_join(left, right, ["shingle", "is_short"], "doc_id")
        return _distinct_pairs(matches.filter(self._passes_filters()))

    def _passes_filters(self) -> Column:
        """Check whether postings ``one`` and ``other`` can form an edge, assuming this is their first shared shingle.

        The assumption holds for one match of every similar pair, so rejecting its later matches is harmless.
        """
        left, right = F.col("one"), F.col("other")
        total_size = left["size"] + right["size"]
        length_filter = self._reaches(
            F.least(left["size"], right["size"]),
            F.greatest(left["size"], right["size"]),
        )
        max_overlap = F.least(
            left["size"] - left["position"], right["size"] - right["position"]
        )
        positional_filter = self._reaches(max_overlap, total_size - max_overlap)
        # A bucket whose parity differs between the two suffixes contains a shingle that only one of them has.
        hamming_distance = reduce(
            add,
            [F.bit_count(left[word].bitwiseXOR(right[word])) for word in _SIGNATURE],
        )
        min_difference = left["position"] + right["position"] + hamming_distance
        suffix_filter = self._reaches(
            total_size - min_difference, total_size + min_difference
        )
        return (
            (left["component"] != right["component"])
            & length_filter
            & positional_filter
            & suffix_filter
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with their exact ``intersection`` and ``union`` sizes."""
        n = self._n

        def compute_overlap(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                intersections, unions = [], []
                for texts in zip(
                    to_utf8_bytes(batch["text"]),
                    to_utf8_bytes(batch["other_text"]),
                    strict=True,
                ):
                    left, right = (shingle_set(words_of(text), n) for text in texts)
                    intersections.append(len(left & right))
                    unions.append(len(left) + len(right) - intersections[-1])
                ids = {name: batch[name] for name in ("doc_id", "other_id")}
                yield pa.record_batch(
                    {**ids, "intersection": intersections, "union": unions}
                )

        text_pairs = null_safe_join(
            null_safe_join(pairs, self._texts, ["doc_id"]),
            self._texts.toDF("other_id", "other_text"),
            ["other_id"],
        )
        overlaps = text_pairs.mapInArrow(
            compute_overlap, "doc_id long, other_id long, intersection long, union long"
        )
        return overlaps.filter(self._reaches(F.col("intersection"), F.col("union")))

    def _reaches(self, part: Column, total: Column) -> Column:
        return part * self._threshold.denominator >= total * self._threshold.numerator


def _assign_duplicate_classes(profiles: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``size`` and a ``class_id`` per word sequence; each blank text gets its own class."""
    classes = profiles.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    class_id = F.when(F.col("size") > 0, F.col("class_id")).otherwise(F.col("doc_id"))
    return null_safe_join(profiles, classes, ["digest"]).select(
        "doc_id", "size", class_id.alias("class_id")
    )


def _prefix_postings(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Build a posting for each shared prefix ``shingle``, with its ``position`` and its suffix's parity signature."""

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_hashes(text, n) for text in to_utf8_bytes(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "hashes": hashes})

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(
                *(batch[name].to_numpy(False) for name in ("doc_id", "size", "shared")),
                strict=True,
            )
            columns = np.hstack(
                [
                    _build_set_postings(doc_id, int(size), shared, threshold)
                    for doc_id, size, shared in sets
                ]
            )
            yield pa.record_batch(list(columns), ["shingle", *_POSTING])

    sets = texts.mapInArrow(
        hash_shingles, "doc_id long, hashes array<long>"
    ).withColumn("size", F.size("hashes"))
    doc_shingles = sets.select("doc_id", "size", F.explode("hashes").alias("shingle"))
    shared = with_group_count(doc_shingles, ["shingle"], "frequency").filter(
        F.col("frequency") > 1
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle"))
    )["shingle"]
    sorted_sets = shared.groupBy("doc_id", "size").agg(
        shingles_by_frequency.alias("shared")
    )
    return sorted_sets.mapInArrow(
        build_postings, ", ".join(f"{name} long" for name in ("shingle", *_POSTING))
    )


def _build_set_postings(
    doc_id: int, size: int, shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build one set's postings in columnar form. Unshared shingles sort first and need no posting."""
    num_postings = max(len(shared) - math.ceil(threshold * size) + 1, 0)
    buckets = shared % (64 * len(_SIGNATURE))
    bits = np.zeros((len(_SIGNATURE), len(shared)), np.int64)
    bits[buckets // 64, np.arange(len(shared))] = 1 << (buckets % 64)
    prefix_xor = np.bitwise_xor.accumulate(bits, axis=1)
    positions = size - len(shared) + np.arange(num_postings)
    suffixes = prefix_xor[:, :num_postings] ^ prefix_xor[:, -1:]
    return np.vstack(
        [
            shared[:num_postings],
            np.full(num_postings, doc_id),
            np.full(num_postings, size),
            positions,
            suffixes,
        ]
    )


def _filter_by_slack(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``slack`` and drop postings whose deficit exceeds the maximum slack in their posting list.

    The symmetric difference of similar sets is bounded by a fraction of their combined size, and includes every
    shingle before their first shared one. Slack is a set's remaining budget at that position, and a pair's slack
    must sum to at least zero. This prunes pairs of texts that share a long passage but too little else.
    """
    size_weight = threshold.denominator - threshold.numerator
    position_weight = threshold.denominator + threshold.numerator
    postings = postings.withColumn(
        "slack", size_weight * F.col("size") - position_weight * F.col("position")
    )
    max_slack = postings.groupBy("shingle").agg(F.max("slack").alias("best"))
    return (
        null_safe_join(postings, max_slack, ["shingle"])
        .filter(F.col("slack") + F.col("best") >= 0)
        .drop("best")
    )


def _with_component_labels(postings: DataFrame, components: DataFrame) -> DataFrame:
    labelled = postings.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _active_posting_lists(postings: DataFrame) -> DataFrame:
    """Return shingles that may still merge components, with their ``largest`` component and remaining ``pairs``."""
    member_count = F.col("members").cast("double")
    nonnegative_slack_count = F.col("spare")
    component_counts = postings.groupBy("shingle", "component").agg(
        F.count("*").alias("members"), F.count_if(F.col("slack") >= 0).alias("spare")
    )

    def get_from_largest(column: Column) -> Column:
        return F.max_by(column, F.struct("members", "component"))

    def sum_excluding_largest(count: Column) -> Column:
        return F.sum(count) - get_from_largest(count)

    pair_count = sum_excluding_largest(nonnegative_slack_count) * F.sum(
        member_count
    ) + sum_excluding_largest(member_count - nonnegative_slack_count) * F.sum(
        nonnegative_slack_count
    )
    list_stats = component_counts.groupBy("shingle").agg(
        get_from_largest(F.col("component")).alias("largest"), pair_count.alias("pairs")
    )
    return list_stats.filter(F.col("pairs") > 0)


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("component") != F.col("largest"))


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    ids = "one.doc_id", "other.doc_id"
    return matches.select(
        F.least(*ids).alias("doc_id"), F.greatest(*ids).alias("other_id")
    ).distinct()


def _exclude_checked_pairs(
    pairs: DataFrame, checked_pairs: DataFrame | None
) -> DataFrame:
    return (
        pairs
        if checked_pairs is None
        else pairs.join(checked_pairs, pairs.columns, "left_anti")
    )


def _union_optional(acc: DataFrame | None, df: DataFrame) -> DataFrame:
    return df if acc is None else acc.union(df)
