"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle.

The 64 bits form a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits,
some segment starts a chain in which the first ``k`` segments differ in at most ``k d / (d + 1)``
bits, for every ``k`` (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search", 2018). That first segment matches exactly, so it serves as the bucket key. Within a bucket,
the longer chains prune candidates before the full Hamming distance is computed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from kinfold.functions.sql import comma_join
from kinfold.llm.arrays import concat_ranges, run_start_mask
from kinfold.llm.batches import Batches, rebatch_by_group, rebatch_by_size
from kinfold.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    replicate_documents,
)
from kinfold.llm.scaling import repartition_and_sort, split_crowds, materialize_large
from kinfold.llm.words import LOWERCASE_TABLE, Words
from kinfold.operators.components import connected_components, find_component_roots
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

HASH_SEED = 42
# Buckets with more distinct fingerprints than this are split before pairwise comparison.
BUCKET_LIMIT = 256

_FINGERPRINT_BITS = 64
_MAX_DISTANCE = 7
_BATCH_BYTES = 2**20
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**13
_BUCKET_KEY = ("segment", "mask", "bits")


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.texts[:-1], counts)
    rows = np.repeat(np.arange(len(texts)), counts)
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BITS), dtype=np.int64)
    for offset in range(0, len(starts), _SHINGLE_BATCH_SIZE):
        batch_slice = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        digests = words.digests(
            starts[batch_slice],
            starts[batch_slice] + widths[rows[batch_slice]],
            lambda shingle: xxhash.xxh64_digest(shingle, HASH_SEED),
        )
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        row_starts = np.flatnonzero(run_start_mask(rows[batch_slice]))
        # Sum four 16-bit counters at a time by packing them into one 64-bit integer.
        sums = np.add.reduceat(bits.astype(np.uint16).view(np.uint64), row_starts)
        bit_counts[rows[batch_slice][row_starts]] += sums.view(np.uint16)
    majority = np.packbits(2 * bit_counts > counts[:, None], axis=1)
    return majority.view(">i8").ravel().astype(np.int64)


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        simhashes = _fingerprint_texts(batch["text"], shingle_words)
        yield batch.select(list(KEY_COLUMNS)).append_column(
            "fingerprint", pa.array(simhashes)
        )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, text ``checksum`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle, including duplicates,
    is hashed as the XXH64 of its space-joined words, and a fingerprint bit is set if it is set in
    more than half of the hashes. A text shorter than ``shingle_words`` forms one shingle, and a
    text that is null or has no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    compute = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_keyed_texts(documents).mapInArrow(
        compute, f"{KEY_SCHEMA}, fingerprint BIGINT"
    )


def _build_segment_masks(max_distance: int) -> np.ndarray:
    offsets = [
        _FINGERPRINT_BITS * segment // (max_distance + 1)
        for segment in range(max_distance + 2)
    ]
    return np.diff(np.array([2**offset - 1 for offset in offsets], dtype=np.uint64))


def filter_viable_chains(
    differences: np.ndarray, segments: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return indices of candidates that meet every chain's distance bound from their matching segment."""
    masks = _build_segment_masks(max_distance)
    viable = np.arange(len(differences))
    chain_masks = masks
    for length in range(2, len(masks)):
        chain_masks = chain_masks | np.roll(masks, 1 - length)
        distances = np.bitwise_count(
            differences[viable] & chain_masks[segments[viable]]
        )
        viable = viable[distances <= length * max_distance // len(masks)]
    return viable


def _link_buckets(batches: Batches, max_distance: int) -> Batches:
    """Emit edges that span each bucket's connected components, at most one per member."""
    for batch in rebatch_by_group(batches, "bucket", _COMPARISON_BATCH_SIZE):
        buckets = batch["bucket"].to_numpy()
        segments = batch["segment"].to_numpy()
        simhashes = batch["fingerprint"].to_numpy().view(np.uint64)
        members = np.arange(len(batch))
        left, offset, edges = members, 0, []
        while len(left):
            offset += 1
            left = left[left + offset < len(batch)]
            left = left[buckets[left] == buckets[left + offset]]
            differences = simhashes[left] ^ simhashes[left + offset]
            viable = filter_viable_chains(differences, segments[left], max_distance)
            matches = left[
                viable[np.bitwise_count(differences[viable]) <= max_distance]
            ]
            edges.append(np.stack([matches, matches + offset]))
        roots = find_component_roots(len(batch), *np.hstack(edges))
        endpoints = {
            "src": batch["fingerprint"],
            "dst": batch["fingerprint"].take(roots),
        }
        yield pa.record_batch(endpoints).filter(roots != members)


def _split_buckets(members: DataFrame, parts: int) -> DataFrame:
    """Split buckets by partitioning their varying bits, so near duplicates share a sub-bucket."""
    varying = aggregate_by(
        members, _BUCKET_KEY, varying="bit_or(fingerprint) ^ bit_and(fingerprint)"
    )
    positions = (
        f"filter(sequence(0, {_FINGERPRINT_BITS - 1}), bit -> getbit(varying, bit) = 1)"
    )
    masks = comma_join(
        f"aggregate(filter({positions}, (bit, i) -> i % {parts} = {part}), ~varying,"
        " (known, bit) -> known | shiftleft(1L, bit))"
        for part in range(parts)
    )
    sub_buckets = lookup_join(
        members,
        varying.selectExpr(*_BUCKET_KEY, f"array({masks}) AS masks"),
        _BUCKET_KEY,
    )
    sub_buckets = sub_buckets.selectExpr(
        "fingerprint", "segment", "explode(masks) AS mask"
    ).distinct()
    return with_columns(sub_buckets, bits="fingerprint & mask")


def link_fingerprints(df: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return ``(src, dst)`` edges connecting all ``fingerprint`` values within the Hamming distance."""
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {_MAX_DISTANCE}")
    masks = comma_join(
        f"{mask}L" for mask in _build_segment_masks(max_distance).view(np.int64)
    )
    distinct = materialize(df.select("fingerprint").distinct(), "distinct-fingerprints")
    members = distinct.selectExpr(
        "fingerprint", f"posexplode(array({masks})) AS (segment, mask)"
    )
    members = split_crowds(
        with_columns(members, bits="fingerprint & mask"),
        _BUCKET_KEY,
        BUCKET_LIMIT,
        lambda oversized, _: _split_buckets(oversized, max_distance + 1),
    )
    bucket_expr = f"xxhash64({comma_join(_BUCKET_KEY)}) AS bucket"
    buckets = repartition_and_sort(
        members.selectExpr(bucket_expr, "segment", "fingerprint"), "bucket"
    )
    build_edges = partial(_link_buckets, max_distance=max_distance)
    return buckets.mapInArrow(build_edges, "src BIGINT, dst BIGINT")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint the documents and label each row with its connected ``component``."""
    rows = materialize_large(fingerprints(documents, shingle_words), "fingerprints")
    # Materialize the edges so that a task does not need two Python workers at once.
    edges = materialize(link_fingerprints(rows, max_distance).distinct(), "links")
    labels = connected_components(edges)
    labelled = lookup_join(
        rows, labels.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    return materialize(
        with_columns(labelled, component="coalesce(component, fingerprint)"), "groups"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (see ``fingerprints``) and
    ``component_id``, the smallest non-null id in the cluster. Null and empty texts are clustered
    like any others, and duplicate rows share a cluster.
    """
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    component_ids = aggregate_by(clustered, ["component"], component_id="min(doc_id)")
    return lookup_join(clustered, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest non-null id in each near-duplicate cluster, unchanged."""
    clustered = _cluster_documents(documents, shingle_words, max_distance)
    min_key_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, checksum))"
    canonical = aggregate_by(clustered, ["component"], first=min_key_expr).selectExpr(
        "first.*", "1 AS copies"
    )
    return replicate_documents(documents, canonical)
