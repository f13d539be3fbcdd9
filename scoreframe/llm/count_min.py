"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose size scales with the corpus.

The sketch is sharded by the leading bits of each key, and no task, broadcast or driver ever holds more
than one shard. Each partition builds a sparse local sketch, storing a 32-bit counter address and a count
per key. Merging sums these into dense counters. Hash collisions can only increase an estimate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from scoreframe.llm.arrays import splitmix64
from scoreframe.llm.parts import CorpusPartition, PartitionedCorpus


@dataclass(frozen=True)
class CountMinSketch:
    """Parameters and operations of a count-min sketch.

    Attributes:
        ceiling: The value at which counts saturate.
        depth: The number of counters per key; the estimate is their minimum.
        counters_per_key: The ratio of row width to number of keys. With the defaults, about one in 300
            keys that occur once is overestimated.
    """

    ceiling: int = 2
    depth: int = 4
    counters_per_key: float = 4

    def __post_init__(self) -> None:
        if self.ceiling < 2 or self.depth < 1:
            raise ValueError(
                "A sketch needs a ceiling of at least 2 and a depth of at least 1."
            )

    @property
    def entry(self) -> np.dtype:
        """The structured dtype of a sparse sketch entry."""
        return np.dtype(
            [("address", "<u4"), ("count", np.min_scalar_type(self.ceiling))]
        )

    def count(
        self, corpus: PartitionedCorpus, key_fn: Callable[[CorpusPartition], np.ndarray]
    ) -> PartitionedCorpus:
        """Sketch each partition's 64-bit keys and merge the sketches. Decode the response with :meth:`estimates`."""
        return corpus.ask(
            lambda partition: self.sketch(key_fn(partition)), self.merge, self.entry
        )

    def sketch(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their sparse sketch entries."""
        distinct_keys, counts = np.unique(keys, return_counts=True)
        entries = np.empty(len(distinct_keys), self.entry)
        entries["address"], entries["count"] = distinct_keys, np.minimum(
            counts, self.ceiling
        )
        return distinct_keys, entries

    def merge(self, entries: np.ndarray) -> np.ndarray:
        """Sum one shard's entries from all partitions and return the merged estimate for each entry."""
        addresses = entries["address"].astype(np.uint64)
        counts = entries["count"]
        counts = counts.astype(np.min_scalar_type(max(int(counts.sum()), self.ceiling)))
        width = max(1, int(self.counters_per_key * len(entries)))
        min_counts = np.full(len(entries), self.ceiling, counts.dtype)
        for multiplier in splitmix64(np.arange(1, self.depth + 1)) | 1:
            buckets = ((addresses * multiplier >> 32) * width >> 32).view(np.int64)
            counters = np.zeros(width, counts.dtype)
            np.add.at(counters, buckets, counts)
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return min_counts.astype(self.entry["count"])

    def estimates(self, keys: np.ndarray, response: np.ndarray) -> np.ndarray:
        """Return an upper bound on the corpus-wide count of each key in a partition, capped at ``ceiling``."""
        return response.view(self.entry["count"])[
            np.unique(keys, return_inverse=True)[1]
        ]
