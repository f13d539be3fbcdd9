"""Find near-duplicate documents using SimHash (Charikar, 2002) and Gray-order indexes.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. They are globally sorted by
Gray rank and split into pages, and :mod:`hamming_index` finds the close pairs within a page or between two pages.

Several bit permutations limit the number of page comparisons. If the 64 bits are split into
``max_distance + 2`` blocks, two close fingerprints match on at least two whole blocks. Each permutation moves
one pair of blocks to the front as its key, and two pages are compared only if all their fingerprints share
the same key. No links are missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from scoreframe.llm.arrays import run_start_mask, to_list_array
from scoreframe.llm.components import EDGE_SCHEMA, connected_components, contract
from scoreframe.llm.hamming_index import build_index, find_pairs_within_distance
from scoreframe.llm.scratch import stored
from scoreframe.llm.text import column, sanitize_text
from scoreframe.operators.joins import salted_left_join
from scoreframe.runtime import get_shuffle_parallelism

PAGE_SIZE = 8192

_SEED = 42
_KEY_BLOCKS = 2
_SHINGLES_PER_BATCH = 65_535
_PAGE_SCHEMA = "ordering int, key long, page long, mask long, pattern long, codes array<long>, ids array<long>"


class _BlockPermutation(NamedTuple):
    """Bit blocks as (lowest bit, width) pairs, ordered from most to least significant in the permuted code."""

    blocks: list[tuple[int, int]]

    @property
    def key_mask(self) -> int:
        width = sum(width for _, width in self.blocks[:_KEY_BLOCKS])
        return (1 << width) - 1 << 64 - width

    def rearranged(self, fingerprint: str) -> str:
        block_exprs, shift = [], 64
        for offset, width in self.blocks:
            shift -= width
            block_exprs.append(
                f"shiftleft(shiftrightunsigned({fingerprint}, {offset}) & {(1 << width) - 1}L, {shift})"
            )
        return " | ".join(block_exprs)


def simhash_fingerprint(text: Column, shingle: int = 4) -> Column:
    """Return the 64-bit SimHash of a non-null text column, as a long.

    ASCII letters are lowercased, and each run of ``shingle`` words is joined with spaces and hashed with XXH64.
    A bit is set if it is set in more than half of the hashes. A text with fewer words forms a single shingle,
    and a text with no words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError(f"A shingle has at least one word, not {shingle}.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(value.as_py(), shingle)
                for value in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` for every row. Other columns are ignored.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is labeled with its smallest id. Null and empty texts have fingerprint 0 and are linked normally.
    A row with a null id creates no links, but inherits the component of any row with a non-null id and the same
    fingerprint. Duplicate rows get the same result; different texts with the same id may merge their components.
    """
    fingerprints_df = stored(
        documents.select(
            column(key).cast("long").alias("id"),
            simhash_fingerprint(sanitize_text(text), shingle).alias("code"),
        )
    )
    distinct_df = stored(
        fingerprints_df.filter("id IS NOT NULL")
        .groupBy("code")
        .agg(F.min("id").alias("node"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df, max_distance, page_size)
    )
    groups_df = distinct_df.join(components_df, "node", "left").select(
        "code", coalesce("component", "node").alias("group")
    )
    return (
        salted_left_join(fingerprints_df, groups_df, "code")
        .select("id", "code", "group")
        .toDF(key, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group. Rows with a null id are always kept."""
    texts_df = documents.select(column(key).alias("doc_id"), column(text).alias("text"))
    groups_df = find_near_duplicate_groups(texts_df, shingle, max_distance)
    canonical_ids_df = (
        groups_df.filter("doc_id = component_id")
        .select(col("doc_id").alias(key))
        .distinct()
    )
    deduped_df = documents.dropDuplicates([key]).join(
        canonical_ids_df, key, "left_semi"
    )
    return documents.filter(column(key).isNull()).unionByName(deduped_df)


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return ``node`` edges with the same connectivity as linking all ``code`` pairs within ``max_distance``.

    Each page comparison returns a spanning forest, which avoids emitting every pair in a dense cluster.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError(f"max_distance must be between 0 and 16, not {max_distance}.")
    permutations = _build_permutations(max_distance)
    sorted_df = (
        _with_gray_ranks(distinct_df, permutations)
        .orderBy("ordering", "rank")
        .drop("rank")
    )
    pages_df = stored(
        sorted_df.mapInArrow(partial(_build_pages, page_size), _PAGE_SCHEMA)
    )

    def select_boundary_pages(prefix: str, *columns: str) -> DataFrame:
        boundary_df = pages_df.filter("key IS NOT NULL")
        return boundary_df.select(
            "ordering",
            "key",
            *(col(name).alias(prefix + name) for name in ("page", *columns)),
        )

    candidates_df = select_boundary_pages("", "mask", "pattern").join(
        select_boundary_pages("other_", "mask", "pattern"), ["ordering", "key"]
    )
    within_distance = (
        f"bit_count((pattern ^ other_pattern) & mask & other_mask) <= {max_distance}"
    )
    page_pairs_df = (
        candidates_df.filter(f"page < other_page AND {within_distance}")
        .join(select_boundary_pages("", "codes", "ids"), ["ordering", "key", "page"])
        .join(
            select_boundary_pages("other_", "codes", "ids"),
            ["ordering", "key", "other_page"],
        )
    )
    comparisons_df = pages_df.unionByName(page_pairs_df, allowMissingColumns=True)
    comparisons_df = comparisons_df.repartition(
        get_shuffle_parallelism(distinct_df.sparkSession),
        "ordering",
        "page",
        "other_page",
    )
    compare = partial(
        _compare_pages, max_distance, [perm.key_mask for perm in permutations]
    )
    return comparisons_df.select(
        "ordering", "codes", "ids", "other_codes", "other_ids"
    ).mapInArrow(compare, EDGE_SCHEMA)


def _simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(shingle, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


def _build_permutations(max_distance: int) -> list[_BlockPermutation]:
    num_blocks = max_distance + _KEY_BLOCKS
    boundaries = [64 * i // num_blocks for i in range(num_blocks + 1)]
    blocks = [(start, end - start) for start, end in zip(boundaries, boundaries[1:])]
    return [
        _BlockPermutation([*key, *(block for block in blocks if block not in key)])
        for key in combinations(blocks, _KEY_BLOCKS)
    ]


def _with_gray_ranks(
    distinct_df: DataFrame, permutations: list[_BlockPermutation]
) -> DataFrame:
    """Explode each code into one row per permutation, with its permuted ``code``, ``key`` and Gray ``rank``."""
    structs_sql = ", ".join(
        f"struct({i} AS ordering, {perm.rearranged('code')} AS code, {perm.key_mask - (1 << 64)}L AS key_mask)"
        for i, perm in enumerate(permutations)
    )
    permuted_df = distinct_df.selectExpr("node", f"inline(array({structs_sql}))")
    permuted_df = permuted_df.selectExpr(
        "ordering", "node", "code", "code & key_mask AS key", "code AS rank"
    )
    # Each rank bit is the parity of the code bits at or above it. The final sign-bit flip gives unsigned sort order.
    rank_exprs = [
        *(f"rank ^ shiftrightunsigned(rank, {1 << power})" for power in range(6)),
        "rank ^ shiftleft(1L, 63)",
    ]
    return reduce(
        lambda df, expr: df.withColumn("rank", F.expr(expr)), rank_exprs, permuted_df
    )


def _build_pages(
    page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted codes into pages. A chunk's first and last keys may span chunks, so each gets its own page."""
    for batch in batches:
        for start in range(0, len(batch), page_size):
            chunk = batch.slice(start, page_size)
            ordering, keys, codes = (
                chunk[name].to_numpy() for name in ("ordering", "key", "code")
            )
            key_starts = np.flatnonzero(run_start_mask(ordering) | run_start_mask(keys))
            page_starts = np.union1d(
                [*key_starts[:2], key_starts[-1]],
                np.flatnonzero(run_start_mask(ordering)),
            )
            offsets = np.append(page_starts, len(chunk))
            roots = [
                build_index(page.view(np.uint64))[-1]
                for page in np.split(codes, page_starts[1:])
            ]
            masks, patterns = (
                np.concatenate(values).view(np.int64) for values in zip(*roots)
            )
            yield pa.record_batch(
                {
                    "ordering": ordering[page_starts],
                    "key": pa.array(
                        keys[page_starts],
                        mask=(page_starts > 0) & (page_starts < page_starts[-1]),
                    ),
                    "page": codes[page_starts],
                    "mask": masks,
                    "pattern": patterns,
                    "codes": to_list_array(codes, offsets),
                    "ids": to_list_array(chunk["node"].to_numpy(), offsets),
                }
            )


def _compare_pages(
    distance: int, key_masks: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ordering, codes, ids, other_codes, other_ids in zip(*batch.columns):
            left_codes = codes.values.to_numpy().view(np.uint64)
            right_codes = (
                other_codes.values.to_numpy().view(np.uint64)
                if other_codes.is_valid
                else None
            )
            left_ids = ids.values.to_numpy()
            right_ids = (other_ids if other_ids.is_valid else ids).values.to_numpy()
            nodes = roots = left_ids[:0]
            for left, right in find_pairs_within_distance(
                left_codes, right_codes, distance, key_masks[ordering.as_py()]
            ):
                if len(left):
                    nodes, roots = contract(
                        np.append(nodes, left_ids[left]),
                        np.append(roots, right_ids[right]),
                    )
            if len(nodes):
                yield pa.record_batch({"node": nodes, "other": roots})
