"""Mix corpus sources to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated in a seeded order and split into blocks. Every output shard samples
its slot count per source from a multinomial distribution. A source's draws are numbered across all shards,
and a keyed permutation maps each draw index to a block. This samples without replacement within an epoch and
never materializes the list of blocks. Slots are then joined to blocks on source and block index.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from scoreframe.llm.arrays import concat_ranges, splitmix64
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import WORD_PATTERN, column, sanitize_text, split_words
from scoreframe.operators.running import get_num_ranges, compute_running_totals
from scoreframe.operators.shaping import create_local_df
from scoreframe.runtime import get_shuffle_parallelism

MAX_SOURCES = 100_000
"""Maximum number of sources, which are collected and broadcast for weighting. Exceeding it raises an error."""

_SHARDS_PER_TASK = 64
_FEISTEL_ROUNDS = 6

SourceWeights = (
    Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
)
"""A mapping of source to weight (default 0), or a function of all sources in code-point order with null last."""


@dataclass(frozen=True)
class MixSettings:
    """Sampling volume and output layout of a mix.

    Attributes:
        volume: Ratio of the mix size to the corpus size.
        max_epochs: Maximum number of times a word may be used. A source's shortfall is redistributed by weight.
        block_words: Number of words per block. A source's last block and its last draw may be shorter.
        shard_blocks: Number of slots per shard.
    """

    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or self.seed < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "volume and seed must be at least 0, and the other settings at least 1."
            )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` words by weight, redistributing any excess over ``max_epochs`` per source."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs one weight of at least 0.")
    active_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_words, remaining_weight, targets[source] = (
            remaining_words - target,
            remaining_weight - active_weights[source],
            float(target),
        )
    return targets


def permuted(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``[0, size)`` determined by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range
    (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    results = indexes.astype(np.uint64)
    bounds = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = results[pending] >> bits
        right = results[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ splitmix64(splitmix64(keys[pending] + round_index) ^ right) & mask,
            )
        results[pending] = left << bits | right
        pending = pending[results[pending] >= bounds[pending]]
    return results.astype(np.int64)


@dataclass(frozen=True)
class MixPlan:
    """A deterministic sampling plan in which each source contributes its target, rounded to a whole word.

    Null text is treated as empty, and a null source as a separate source. Rows are deduplicated by id, source
    and text; ids may otherwise be null or non-unique. An empty corpus produces an empty mix.

    Attributes:
        sources: ``source_number``, ``source``, ``source_size`` and ``target``.
        packed: Per ``document``: ``source_number``, ``size`` and word ``offset`` within the source.
        slots: Per ``shard`` and ``slot``: ``source_number``, ``epoch``, ``block`` and sampled ``length``.
    """

    corpus: DataFrame
    key: str
    text: str
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame
    settings: MixSettings

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weights: SourceWeights,
        settings: MixSettings = MixSettings(),
        *,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> MixPlan:
        """Count words, pack the documents and assign blocks to slots, without shuffling any text."""
        spark = documents.sparkSession
        sort_hash = xxhash64(
            lit(settings.seed), column(key), column(source), sanitize_text(text)
        )
        passthrough_cols = (
            (lit("") if name == text else column(name)).alias(name)
            for name in documents.columns
        )
        corpus = documents.select(
            struct(sort_hash.alias("place"), column(key).alias("id")).alias("document"),
            column(source).cast("string").alias("source"),
            sanitize_text(text).alias("text"),
            struct(*passthrough_cols).alias("others"),
        )
        word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
        doc_sizes = stored(
            corpus.select("document", "source", word_count.alias("size")).distinct()
        )

        totals = doc_sizes.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"Can't weigh more than {MAX_SOURCES} sources; group them first."
            )
        totals.sort(key=lambda row: (row[0] is None, row[0]))
        names = [name for name, _ in totals]
        sizes = [size for _, size in totals]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = compute_capped_targets(
            sizes, source_weights, settings.volume, settings.max_epochs
        )
        ddl = "source_number long, source string, source_size long, target double"
        sources = broadcast(
            create_local_df(spark, zip(range(len(names)), names, sizes, targets), ddl)
        )

        with_sources = doc_sizes.join(
            sources, doc_sizes["source"].eqNullSafe(sources["source"])
        )
        hash_range = shiftright(
            "document.place", 64 - get_num_ranges(doc_sizes).bit_length()
        )
        packing_input = with_sources.select("document", "source_number", "size")
        packed = compute_running_totals(
            packing_input, ["source_number"], col("document"), hash_range, ["size"]
        )
        packed = stored(
            packed.selectExpr(
                "document", "source_number", "size", "size_so_far - size AS offset"
            )
        )

        scheduler = _SlotScheduler(
            np.array(sizes, np.int64), np.rint(targets).astype(np.int64), settings
        )
        shard_groups = spark.range(
            0,
            scheduler.stretches,
            1,
            max(1, min(scheduler.stretches, get_shuffle_parallelism(spark))),
        )
        ddl = "shard long, slot long, source_number long, epoch long, block long, length long"
        return cls(
            corpus,
            key,
            text,
            sources,
            packed,
            shard_groups.mapInArrow(scheduler.draw, ddl),
            settings,
        )

    def pieces(self) -> DataFrame:
        """Return the word span (``first_word``, ``n_words``) that each ``document`` contributes to each slot."""
        length = self.settings.block_words
        explode_blocks = f"explode(sequence(offset DIV {length}, (offset + size - 1) DIV {length})) AS block"
        blocks = self.packed.filter("size > 0").selectExpr("*", explode_blocks)
        slot_blocks = blocks.join(self.slots.hint("merge"), ["source_number", "block"])
        start = f"greatest(offset, block * {length})"
        stop = f"least(offset + size, block * {length} + length)"
        key_cols = ["shard", "slot", "source_number", "epoch", "document"]
        spans = slot_blocks.selectExpr(
            *key_cols, f"{start} - offset AS first_word", f"{stop} - {start} AS n_words"
        )
        return spans.filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return each document's key, ``source, size, source_size, target`` and words ``taken``, counting repeats."""
        sampled_counts = (
            self.pieces().groupBy("document").agg(F.sum("n_words").alias("taken"))
        )
        doc_usage = (
            self.packed.join(sampled_counts, "document", "left")
            .join(self.sources, "source_number")
            .fillna({"taken": 0})
        )
        return doc_usage.select(
            col("document.id").alias(self.key),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard, slot, source``, the block's ``words`` and their document ``ids``."""
        doc_spans = (
            self.pieces()
            .groupBy("document")
            .agg(collect_list(struct("*")).alias("uses"))
        )
        segments = doc_spans.join(self._distinct_corpus(), "document").select(
            split_words(col("text")).alias("words"), "uses"
        )
        segments = segments.select("words", inline("uses")).withColumn(
            "words", expr("slice(words, first_word + 1, n_words)")
        )
        sorted_segments = array_sort(collect_list(struct("document", "words"))).alias(
            "parts"
        )
        blocks = (
            segments.groupBy("shard", "slot", "source_number")
            .agg(sorted_segments)
            .join(self.sources, "source_number")
        )
        return blocks.selectExpr(
            "shard",
            "slot",
            "source",
            "flatten(parts.words) AS words",
            "parts.document.id AS ids",
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns, one row per sampled document and epoch.

        Fully sampled documents keep their original text. Otherwise the sampled words are joined by spaces.
        """
        spans = array_sort(collect_list(struct("first_word", "n_words"))).alias("spans")
        epoch_spans = (
            self.pieces()
            .repartition("document")
            .groupBy("document", "epoch")
            .agg(spans)
        )
        sampled = epoch_spans.join(self._distinct_corpus(), "document").withColumn(
            "words", split_words(col("text"))
        )
        word_slices = (
            "transform(spans, span -> slice(words, span.first_word + 1, span.n_words))"
        )
        sampled = sampled.withColumn("taken", flatten(expr(word_slices)))
        text = expr("IF(size(taken) = size(words), text, array_join(taken, ' '))")
        names = self.corpus.schema["others"].dataType.names
        return sampled.select(
            *(
                (text if name == self.text else col("others")[name]).alias(name)
                for name in names
            )
        )

    def _distinct_corpus(self) -> DataFrame:
        return self.corpus.dropDuplicates(["document"])


class _SlotScheduler:
    """Assigns blocks to slots. Tasks process groups of shards, with each source's draws split evenly across groups."""

    def __init__(
        self, sizes: np.ndarray, words: np.ndarray, settings: MixSettings
    ) -> None:
        self._sizes = sizes
        self._words = words
        self._settings = settings
        self._blocks = -(-sizes // settings.block_words)
        full_epochs, remainder = np.divmod(words, np.maximum(sizes, 1))
        self._draws = full_epochs * self._blocks - (-remainder // settings.block_words)
        self.stretches = math.ceil(
            self._draws.sum() / (_SHARDS_PER_TASK * settings.shard_blocks)
        )

    def draw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_group in (
            group_id for batch in batches for group_id in batch["id"].to_pylist()
        ):
            draw_starts, draw_stops = (
                self._draws * boundary // self.stretches
                for boundary in (shard_group, shard_group + 1)
            )
            shards = range(
                shard_group * _SHARDS_PER_TASK, (shard_group + 1) * _SHARDS_PER_TASK
            )
            for shard in shards:
                remaining = draw_stops - draw_starts
                num_slots = (
                    remaining.sum()
                    if shard == shards[-1]
                    else min(self._settings.shard_blocks, remaining.sum())
                )
                rng = np.random.default_rng([self._settings.seed, shard])
                counts = _sample_capped_multinomial(remaining, num_slots, rng)
                assignments = self._blocks_of(
                    np.repeat(np.arange(len(counts)), counts),
                    concat_ranges(draw_starts, counts),
                )
                yield pa.record_batch(
                    {
                        "shard": np.full(num_slots, shard),
                        "slot": rng.permutation(num_slots),
                    }
                    | assignments
                )
                draw_starts = draw_starts + counts

    def _blocks_of(
        self, source: np.ndarray, draw_index: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map draws to blocks. A partial block stays last in each epoch, so the draw index gives the words consumed."""
        length = self._settings.block_words
        size = self._sizes[source]
        epoch, position = np.divmod(draw_index, self._blocks[source])
        keys = splitmix64(splitmix64(source << 32 | epoch) + self._settings.seed)
        block = position.copy()
        is_full = position < size // length
        block[is_full] = permuted(
            position[is_full], size[is_full] // length, keys[is_full]
        )
        remaining = (
            np.minimum(size, self._words[source] - epoch * size) - position * length
        )
        return {
            "source_number": source,
            "epoch": epoch,
            "block": block,
            "length": np.minimum(length, remaining),
        }


def _sample_capped_multinomial(
    limits: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts in proportion to ``limits``, resampling any overflow among categories with spare capacity."""
    counts = np.zeros_like(limits)
    while remaining := num_samples - counts.sum():
        capacity = limits - counts
        counts += np.minimum(
            rng.multinomial(remaining, capacity / capacity.sum()), capacity
        )
    return counts
