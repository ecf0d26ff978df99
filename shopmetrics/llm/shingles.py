"""Word shingling, and corpus-wide counts of shingles that occur in only one document."""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shopmetrics.operators.joins import repartition_for_compute

# Target bucket size. A counting task holds one bucket in memory, at 13 bytes per shingle.
_SHINGLES_PER_BUCKET = 1_000_000
_KEY_OWNERS_SCHEMA = (
    "bucket int, keys array<int>, owners array<long>, shared array<boolean>"
)
_OWNER_COUNTS_SCHEMA = "bucket int, owners array<long>, counts array<int>"


def words_of(utf8: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return utf8.lower().split()


def shingle_set(words: list[bytes], n: int) -> set[bytes]:
    """Return the distinct word n-grams. Fewer than ``n`` words give one shingle, and empty input gives none."""
    n = min(n, len(words))
    return set(
        map(b" ".join, zip(*(words[start:] for start in range(n)), strict=False))
    )


def shingle_hashes(utf8: bytes, n: int) -> np.ndarray:
    """Return a 64-bit hash per distinct shingle. Colliding hashes are all kept, so overlap is never undercounted."""
    shingles = shingle_set(words_of(utf8), n)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)
    ).view(np.int64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of bytes without decoding."""
    return texts.cast(pa.binary()).to_pylist()


def shingle_set_profiles(texts: DataFrame, n: int) -> DataFrame:
    """Compute the shingle set ``size`` and the SHA-256 ``digest`` of the words for each ``doc_id``, ``text`` row."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for words in map(words_of, to_utf8_bytes(batch["text"])):
                sizes.append(len(shingle_set(words, n)))
                digests.append(hashlib.sha256(b" ".join(words)).digest())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "size": sizes, "digest": digests}
            )

    return texts.mapInArrow(profile_batches, "doc_id long, size long, digest binary")


def count_unshared_shingles(texts: DataFrame, n: int, total_shingles: int) -> DataFrame:
    """Count the shingles unique to each ``doc_id`` as ``private``, omitting documents that have none.

    Shingles are shuffled as 32-bit keys in one array per batch and bucket, at about five bytes each. The bucket
    count scales with the corpus, so collisions stay rare; a collision can only cause an undercount. Keys are
    deduplicated within each batch before the shuffle, so frequent shingles do not skew their bucket.
    """
    num_buckets = max(1, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))

    def emit_key_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_hashes(text, n) for text in to_utf8_bytes(batch["text"])]
            owners = np.repeat(
                batch["doc_id"].to_numpy(), [len(doc_hashes) for doc_hashes in hashes]
            )
            keys = np.concatenate(hashes) % (num_buckets << 32)
            unique_idx, is_shared = _deduplicate_keys(
                keys, owners, np.zeros(len(keys), bool)
            )
            keys = keys[unique_idx]
            yield _group_by_bucket(
                keys >> 32,
                keys=keys.astype(np.int32),
                owners=owners[unique_idx],
                shared=is_shared,
            )

    def count_unshared_keys(bucket_table: pa.Table) -> pa.Table:
        keys, owners, is_shared = _flatten_columns(
            bucket_table, "keys", "owners", "shared"
        )
        unique_idx, is_shared = _deduplicate_keys(keys, owners, is_shared)
        owners, counts = np.unique(owners[unique_idx[~is_shared]], return_counts=True)
        counts_batch = _group_by_bucket(
            _fibonacci_hash(owners) % num_buckets,
            owners=owners,
            counts=counts.astype(np.int32),
        )
        return pa.Table.from_batches([counts_batch])

    def sum_partial_counts(bucket_table: pa.Table) -> pa.Table:
        owners, counts = _flatten_columns(bucket_table, "owners", "counts")
        grouped = pa.table({"doc_id": owners, "count": counts}).group_by(
            "doc_id", use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "private"}
        )

    key_owners = repartition_for_compute(
        texts.mapInArrow(emit_key_owners, _KEY_OWNERS_SCHEMA),
        "bucket",
        groups=num_buckets,
    )
    partial_counts = repartition_for_compute(
        key_owners.groupBy("bucket").applyInArrow(
            count_unshared_keys, _OWNER_COUNTS_SCHEMA
        ),
        "bucket",
        groups=num_buckets,
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "doc_id long, private long"
    )


def _deduplicate_keys(
    keys: np.ndarray, owners: np.ndarray, is_shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in input order, and whether that key occurs in multiple documents."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    unique_idx = order[is_first]
    group_first_idx = unique_idx[np.cumsum(is_first, dtype=np.int32) - 1]
    has_multiple_owners = np.zeros(len(keys), bool)
    has_multiple_owners[
        group_first_idx[is_shared[order] | (owners[order] != owners[group_first_idx])]
    ] = True
    unique_idx.sort()
    return unique_idx, has_multiple_owners[unique_idx]


def _group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Collect each column into one array per bucket. The stable sort keeps runs of equal values for compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    unique_buckets, sizes = np.unique(buckets, return_counts=True)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": unique_buckets.astype(np.int32), **list_arrays})


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _fibonacci_hash(ids: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing so that ids with a common stride are still evenly distributed."""
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
