"""Similarity self-joins that find near-duplicate strings and sets without a cross join."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, expr, posexplode_outer

from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.matching import prefix_columns
from kinfold.operators.skew import lookup_join, skew_join
from kinfold.sources.scratch import materialize

# False negative rate for pairs exactly at the threshold. It is lower for more similar pairs.
MISS_RATE = 0.005
HASHES_PER_BAND = 6
# Buckets above this size are split by their members' rarest tokens before pairing.
BUCKET_LIMIT = 50

# Polynomial hash base; any large odd number works.
_HASH_BASE = 0x9E3779B97F4A7C15


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the few entries that share a ``bucket`` and add the bucket size as ``members``."""
    entries = materialize(entries, "buckets")
    shared_buckets = aggregate_by(entries, ["bucket"], members="count(*)").filter(
        "members > 1"
    )
    return materialize(
        lookup_join(entries, shared_buckets, ["bucket"], "inner"), "shared-buckets"
    )


def _candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return pairs of different ``item`` values that share a ``bucket``."""
    left, right = (
        prefix_columns(entries, side, shared="bucket") for side in ("left", "right")
    )
    pairs = skew_join(left, right, "bucket", "left_item", "right_item")
    return pairs.filter("left_item < right_item")


def _join_item_columns(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Replace each pair's item IDs with the items' columns, prefixed by side."""
    for side in ("left", "right"):
        pairs = lookup_join(
            pairs, prefix_columns(items, side), [f"{side}_item"], "inner"
        )
    return pairs.drop("left_item", "right_item")


def _deletion_hashes(texts: pa.Array) -> pa.Array:
    """Hash each string, followed by each of its single-character deletions, in linear time.

    The hash is polynomial, so a deletion's hash is the sum of the prefix terms and the shifted
    suffix terms. In a run of equal characters only the first is deleted; the rest get null.
    """
    # Prepend a NUL to each string to reserve index 0 for the hash of the full string.
    padded = ["\0" + text for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    lengths = np.array([len(text) for text in padded])
    offsets = np.append(0, np.cumsum(lengths))
    first_idx = np.repeat(offsets[:-1], lengths)
    last_idx = np.repeat(offsets[1:] - 1, lengths)
    pos = np.arange(len(code_points)) - first_idx

    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    prefix_sums = np.cumsum(code_points * powers[pos])
    shifted_sums = np.cumsum(code_points * powers[pos - 1])
    deletion_sums = np.roll(prefix_sums, 1) + shifted_sums[last_idx] - shifted_sums
    hashes = (
        np.where(pos == 0, prefix_sums[last_idx], deletion_sums)
        - prefix_sums[first_idx]
    )
    is_repeat = (pos > 1) & (code_points == np.roll(code_points, 1))
    return pa.ListArray.from_arrays(
        offsets, pa.array(hashes.view(np.int64), mask=is_repeat)
    )


def _delete_char_expr(text: str, position: str) -> str:
    return f"overlay({text} PLACING '' FROM {position} FOR 1)"


def one_edit_pairs(rows: DataFrame, group_col: str, text: str) -> DataFrame:
    """Return all row pairs within a group whose strings are one edit apart, prefixed by side.

    An edit is an insertion, deletion, substitution or adjacent transposition. Two such strings
    become equal after deleting at most one character from each, so the deletion hashes serve as
    join keys. Strings must be non-null and distinct within a group.
    """
    items = materialize(
        with_columns(rows, item="monotonically_increasing_id()"), "texts"
    )
    hashes = arrow_udf(_deletion_hashes, "ARRAY<BIGINT>")(text)
    deletions = items.select(
        "item", group_col, posexplode_outer(hashes).alias("at", "hash")
    )
    entries = deletions.filter("hash IS NOT NULL").selectExpr(
        "item", "at", f"xxhash64({group_col}, hash) AS bucket"
    )
    candidates = _candidate_pairs(_drop_singleton_buckets(entries)).selectExpr(
        "left_item", "right_item", "greatest(left_at, right_at) AS at"
    )
    a, b = f"left_{text}", f"right_{text}"
    is_one_edit = f"""
        left_{group_col} = right_{group_col} AND at > 0 AND (
            {_delete_char_expr(a, "at")} IN ({b}, {_delete_char_expr(b, "at")})
            OR {_delete_char_expr(b, "at")} = {a}
            OR at > 1 AND overlay({a} PLACING reverse(substring({a}, at - 1, 2)) FROM at - 1) = {b}
        )"""
    return (
        _join_item_columns(candidates, items).filter(is_one_edit).drop("at").distinct()
    )


def _minhash_bands(token_hashes: Column, num_bands: int, seed: int) -> Column:
    """Compute one LSH bucket ID per MinHash band for non-empty arrays of 64-bit hashes."""
    shape = (num_bands, HASHES_PER_BAND)
    multipliers = (
        np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64) | 1
    )

    @arrow_udf("ARRAY<BIGINT>")
    def compute_buckets(token_sets: pa.Array) -> pa.Array:
        tokens = token_sets.flatten().to_numpy().view(np.uint64)
        sizes = token_sets.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        result = np.zeros((num_bands, len(token_sets)), dtype=np.uint64)
        for band, band_multipliers in zip(result, multipliers, strict=True):
            for multiplier in band_multipliers:
                band += np.minimum.reduceat(tokens * multiplier, starts)
                band *= multiplier
        offsets = np.arange(len(token_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, result.T.ravel().view(np.int64))

    return compute_buckets(token_hashes)


def _split_by_rare_tokens(
    entries: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Split large buckets by prefix filtering, without losing any similar pairs.

    A bucket grows large when its members share a frequent word. Two sets that meet the threshold
    also share one of their rarest ``size - ceil(threshold * size) + 1`` tokens, which seldom
    come from that word.
    """
    tokens = entries.join(items.selectExpr("item", "tokens"), "item").selectExpr(
        "item", "size", "bucket", "explode(tokens) AS token"
    )
    token_counts = aggregate_by(tokens, ["bucket", "token"], holders="count(*)")
    ranked = with_columns(
        lookup_join(tokens, token_counts, ["bucket", "token"], "inner"),
        rarity="row_number() OVER (PARTITION BY bucket, item ORDER BY holders, token)",
    )
    rare_tokens = ranked.filter(
        f"holders > 1 AND rarity <= size - ceil({threshold}BD * size) + 1"
    )
    return rare_tokens.selectExpr("item", "size", "xxhash64(bucket, token) AS bucket")


def similar_sets(rows: DataFrame, threshold: float, seed: int = 0) -> DataFrame:
    """Return row pairs whose ``tokens`` meet a Jaccard ``similarity`` threshold, prefixed by side.

    Candidates come from MinHash LSH and are verified exactly, so there are no false positives
    and the false negative rate is at most ``MISS_RATE``. Deduplicate rows with identical token
    sets first.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, got {threshold}")
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )
    items = materialize(
        with_columns(rows, item="monotonically_increasing_id()"), "sets"
    )
    buckets = _minhash_bands(
        expr("transform(tokens, token -> xxhash64(token))"), num_bands, seed
    )
    # A plain explode would add a filter that evaluates the UDF a second time.
    entries = items.filter("size(tokens) > 0").select(
        "item", expr("size(tokens) AS size"), explode_outer(buckets).alias("bucket")
    )
    entries = _drop_singleton_buckets(entries)
    small_buckets = entries.filter(f"members <= {BUCKET_LIMIT}").drop("members")
    large_buckets = entries.filter(f"members > {BUCKET_LIMIT}")
    if not large_buckets.isEmpty():
        small_buckets = small_buckets.union(
            materialize(_split_by_rare_tokens(large_buckets, items, threshold), "split")
        )

    size_filter = f"least(left_size, right_size) >= {threshold}BD * greatest(left_size, right_size)"
    candidates = (
        _candidate_pairs(small_buckets)
        .filter(size_filter)
        .selectExpr("left_item", "right_item")
    )
    intersection_size = "size(array_intersect(left_tokens, right_tokens))"
    scored = with_columns(
        _join_item_columns(candidates.distinct(), items),
        similarity=f"{intersection_size} / (size(left_tokens) + size(right_tokens) - {intersection_size})",
    )
    return scored.filter(f"similarity >= {threshold}D").drop(
        "left_tokens", "right_tokens"
    )
