"""Binary class rebalancing: oversample the minority class, then undersample the majority class."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from scoreframe.operators.sampling import CLASS_INDEX_COL, ShuffledClasses

COPY_COUNT_COL = "#copies"

# Cap the stride so that stride * row index fits in 64 bits for any class under 10^12 rows.
_MAX_STRIDE = 1 << 22


@dataclass(frozen=True)
class ResamplingRatios:
    """Target minority-to-majority ratio for each resampling step; None skips the step.

    A step is a no-op if a class is empty or its target ratio is already exceeded. With ``strict``,
    the latter raises an error.
    """

    oversample_to: Fraction | None = Fraction(1, 5)
    undersample_to: Fraction | None = Fraction(7, 10)
    strict: bool = False

    def sizes_after(self, minority: int, majority: int) -> tuple[int, int]:
        """Return the minority and majority class sizes after both steps."""
        if minority == 0:
            return minority, majority
        minority_target = (
            math.floor(majority * self.oversample_to)
            if self.oversample_to
            else minority
        )
        oversampled_size = max(minority, minority_target)
        majority_target = (
            math.floor(oversampled_size / self.undersample_to)
            if self.undersample_to
            else majority
        )
        if self.strict and (minority_target < minority or majority_target > majority):
            raise ValueError(
                f"Classes of {majority} and {minority} rows are more even than {self} asks for."
            )
        return oversampled_size, min(majority, majority_target)


class RebalancedSample:
    """A seeded, rebalanced sample of shuffled rows. The minority is the smaller class, or class 1 on a tie.

    All minority rows are kept, and additional ones are sampled with replacement. The majority
    class is sampled without replacement.
    """

    def __init__(
        self, source: ShuffledClasses, ratios: ResamplingRatios, seed: int
    ) -> None:
        self._source = source
        self._seed = seed
        self._minority = int(source.sizes[1] <= source.sizes[0])
        self._rare, self._common = (
            source.sizes[self._minority],
            source.sizes[1 - self._minority],
        )
        self._rare_after, self._common_after = ratios.sizes_after(
            self._rare, self._common
        )

    @property
    def stage_sizes(self) -> dict[str, tuple[int, int]]:
        """Row counts of class 0 and class 1 initially and after each step, including duplicates."""
        stages = {
            "original": (self._common, self._rare),
            "oversampled": (self._common, self._rare_after),
            "rebalanced": (self._common_after, self._rare_after),
        }
        return {
            stage: sizes if self._minority == 1 else sizes[::-1]
            for stage, sizes in stages.items()
        }

    @property
    def distinct_rows(self) -> int:
        """The number of distinct rows in the sample."""
        return self._rare + self._common_after

    def kept(self) -> Column:
        """Return a predicate that selects the source rows included in the sample."""
        if self._common_after == self._common:
            return lit(True)
        # Row indices are already random, so any fixed subset is an unbiased sample. Permuting
        # them with a seeded stride gives each seed its own subset without another shuffle.
        rng = random.Random(self._seed)
        stride = next(
            step
            for step in count(rng.randrange(1, _MAX_STRIDE))
            if math.gcd(step, self._common) == 1
        )
        permuted_index = (
            col(CLASS_INDEX_COL) * stride + rng.randrange(self._common)
        ) % self._common
        return self._in_minority() | (permuted_index < self._common_after)

    def weighted(self) -> DataFrame:
        """Return each sampled row once, with the number of times it was sampled in ``COPY_COUNT_COL``."""
        sampled_df = self._source.rows.filter(self.kept())
        if self._rare_after == self._rare:
            return sampled_df.withColumn(COPY_COUNT_COL, lit(1).cast("bigint")).drop(
                CLASS_INDEX_COL
            )
        extra_counts_df = (
            self._redraws()
            .groupBy(CLASS_INDEX_COL)
            .agg(F.count("*").alias(COPY_COUNT_COL))
        )
        minority_df = sampled_df.filter(self._in_minority()).join(
            extra_counts_df, CLASS_INDEX_COL, "left"
        )
        combined_df = minority_df.unionByName(
            sampled_df.filter(~self._in_minority()), allowMissingColumns=True
        )
        copy_count = coalesce(COPY_COUNT_COL, lit(0)) + 1
        return combined_df.select(
            *sampled_df.drop(CLASS_INDEX_COL).columns, copy_count.alias(COPY_COUNT_COL)
        )

    def rows(self) -> DataFrame:
        """Return the sample with each row repeated as many times as it was sampled."""
        sampled_df = self._source.rows.filter(self.kept())
        if self._rare_after > self._rare:
            sampled_df = sampled_df.unionByName(
                self._redraws().join(
                    self._source.rows.filter(self._in_minority()), CLASS_INDEX_COL
                )
            )
        return sampled_df.drop(CLASS_INDEX_COL)

    def _in_minority(self) -> Column:
        return col(self._source.label) == self._minority

    def _redraws(self) -> DataFrame:
        draws_df = self._source.rows.sparkSession.range(self._rare_after - self._rare)
        return draws_df.select(
            pmod(xxhash64(lit(self._seed), "id"), lit(self._rare)).alias(
                CLASS_INDEX_COL
            )
        )
