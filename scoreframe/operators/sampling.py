"""Exact-size, reproducible random samples, folds and holdout sets.

``DataFrame.sample`` and ``rand`` produce variable sizes and partition-dependent results. These
operators sort rows by a seeded hash of their key and assign each an index. Samples and splits are
computed from that index, so they are exact in size and unaffected by partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from scoreframe.functions.columns import array_literal
from scoreframe.operators.running import get_num_ranges

CLASS_INDEX_COL = "#place"

# Fine-grained hash buckets let a small sample filter out nearly all rows before the shuffle.
_SAMPLE_BUCKET_BITS = 12


@dataclass(frozen=True)
class ShuffledClasses:
    """Labelled rows in random order, with a contiguous 0-based index per class in ``CLASS_INDEX_COL``."""

    rows: DataFrame
    label: str
    sizes: tuple[int, int]
    """The row counts of class 0 and class 1."""

    def fold(self, num_folds: int) -> Column:
        """Assign rows round-robin to stratified folds 1 to ``num_folds``, whose sizes differ by at most one.

        Class 1 continues from where class 0 ended, so this holds both overall and within each class.
        """
        return (
            (col(CLASS_INDEX_COL) + self.by_class(0, self.sizes[0])) % num_folds + 1
        ).cast("int")

    def without_fold(self, fold: int, num_folds: int) -> ShuffledClasses:
        """Return the rows of all other folds, reindexed."""
        first_indices = [
            (fold - 1 - class_offset) % num_folds for class_offset in (0, self.sizes[0])
        ]
        shifts = [num_folds - 1 - first_index for first_index in first_indices]
        shifted_index = col(CLASS_INDEX_COL) + self.by_class(*shifts)
        num_held_out_before = (
            (shifted_index - shifted_index % num_folds) / num_folds
        ).cast("bigint")
        train_df = self.rows.filter(self.fold(num_folds) != fold).withColumn(
            CLASS_INDEX_COL, col(CLASS_INDEX_COL) - num_held_out_before
        )
        num_negatives, num_positives = (
            size - (size + shift) // num_folds
            for size, shift in zip(self.sizes, shifts)
        )
        return ShuffledClasses(train_df, self.label, (num_negatives, num_positives))

    def in_holdout(self, fraction: Fraction) -> Column:
        """Return a predicate selecting ``fraction`` of the rows, stratified by :func:`compute_holdout_sizes`."""
        return col(CLASS_INDEX_COL) < self.by_class(
            *compute_holdout_sizes(self.sizes, fraction)
        )

    def without_holdout(self, fraction: Fraction) -> ShuffledClasses:
        """Return the rows not selected by :meth:`in_holdout`, reindexed."""
        holdout_sizes = compute_holdout_sizes(self.sizes, fraction)
        train_df = self.rows.filter(~self.in_holdout(fraction)).withColumn(
            CLASS_INDEX_COL, col(CLASS_INDEX_COL) - self.by_class(*holdout_sizes)
        )
        return ShuffledClasses(
            train_df,
            self.label,
            (self.sizes[0] - holdout_sizes[0], self.sizes[1] - holdout_sizes[1]),
        )

    def by_class(self, class_0_value: int | None, class_1_value: int | None) -> Column:
        """Return a bigint column holding the given value for each row's class."""
        return (
            when(col(self.label) == 1, class_1_value)
            .otherwise(class_0_value)
            .cast("bigint")
        )


def shuffle_classes(
    df: DataFrame, key: str, label_col: str, seed: int
) -> ShuffledClasses:
    """Index the rows of each class in random order. ``key`` must be unique and ``label_col`` must hold 0 or 1."""
    num_bits = (get_num_ranges(df) - 1).bit_length()
    num_buckets = 1 << num_bits
    key_hash = xxhash64(lit(seed), key)
    bucket = when(
        col(label_col).isin(0, 1),
        col(label_col).cast("int") * num_buckets + _hash_to_bucket(key_hash, num_bits),
    )
    counts = dict(df.groupBy(bucket).count().collect())
    if None in counts:
        raise ValueError(
            f"{label_col} must be 0 or 1, but {counts[None]} rows hold something else."
        )
    class_0_offsets, class_1_offsets = (
        _compute_bucket_offsets(counts, range(start, start + num_buckets))
        for start in (0, num_buckets)
    )
    indexed_df = _add_row_index(
        df, bucket, class_0_offsets[:-1] + class_1_offsets[:-1], key_hash, [key]
    )
    return ShuffledClasses(
        indexed_df, label_col, (class_0_offsets[-1], class_1_offsets[-1])
    )


def build_holdout_filter(
    shuffled: ShuffledClasses, key: str, seed: int, fraction: Fraction
) -> Column:
    """Express :meth:`ShuffledClasses.in_holdout` as a predicate on key and label only, for rows shuffled with ``seed``.

    This allows a wide table to be filtered at scan time after sorting only its keys.
    """
    # Rows are ordered by unsigned hash; flipping the sign bit makes signed comparison match that order.
    key_hash = xxhash64(lit(seed), key).bitwiseXOR(shiftleft(lit(1).cast("bigint"), 63))
    holdout_df = shuffled.rows.filter(shuffled.in_holdout(fraction))
    max_hashes = dict(holdout_df.groupBy(shuffled.label).agg(F.max(key_hash)).collect())
    return key_hash <= shuffled.by_class(max_hashes.get(0), max_hashes.get(1))


def compute_holdout_sizes(
    class_sizes: tuple[int, int], fraction: Fraction
) -> tuple[int, int]:
    """Allocate ``fraction`` of all rows, rounded up, to the classes in proportion to their sizes.

    Any leftover row goes to the class with the larger remainder, or to class 0 on a tie.
    """
    total = sum(class_sizes)
    if total == 0:
        return 0, 0
    holdout_size = math.ceil(total * fraction)
    num_negatives, remainder = divmod(holdout_size * class_sizes[0], total)
    num_negatives += 2 * remainder >= total
    return num_negatives, holdout_size - num_negatives


def sample_exact(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, strict: bool = False
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement; ``keys`` must uniquely identify a row.

    A table with fewer rows is returned unchanged, or raises ``ValueError`` if ``strict`` is set.
    """
    key_hash = xxhash64(lit(seed), *keys)
    bucket = _hash_to_bucket(key_hash, _SAMPLE_BUCKET_BITS)
    *offsets, total = _compute_bucket_offsets(
        dict(df.groupBy(bucket).count().collect()), range(1 << _SAMPLE_BUCKET_BITS)
    )
    if strict and total < size:
        raise ValueError(f"Can't draw {size} rows from {total}.")
    if total <= size:
        return df
    sample_offsets = [offset for offset in offsets if offset < size]
    indexed_df = _add_row_index(
        df.filter(bucket < len(sample_offsets)), bucket, sample_offsets, key_hash, keys
    )
    return indexed_df.filter(col(CLASS_INDEX_COL) < size).drop(CLASS_INDEX_COL)


def _hash_to_bucket(key_hash: Column, num_bits: int) -> Column:
    return shiftrightunsigned(key_hash, 64 - num_bits).cast("int")


def _compute_bucket_offsets(counts: dict[int, int], buckets: range) -> list[int]:
    """Return the starting row index of each bucket, followed by the total row count."""
    return list(accumulate((counts.get(bucket, 0) for bucket in buckets), initial=0))


def _add_row_index(
    df: DataFrame,
    bucket: Column,
    offsets: list[int],
    key_hash: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Index the rows in hash order. Hashes are uniform, so buckets are sorted in parallel without skew."""
    bucket_window = Window.partitionBy("#cell").orderBy(key_hash, *keys)
    row_index = (
        array_literal(offsets, "bigint")[col("#cell")]
        + row_number().over(bucket_window)
        - 1
    )
    return (
        df.withColumn("#cell", bucket)
        .withColumn(CLASS_INDEX_COL, row_index)
        .drop("#cell")
    )
