"""Executor-side co-occurrence counting on Arrow batches of baskets.

Each block of baskets gets an inverted index, and each item's co-occurrences are counted in one step, as in a sparse
matrix product. Each block emits one partial count per itemset, regardless of how many baskets contain it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEMS_PER_OUTPUT_BATCH = 128


def count_pairs(
    batches: Iterable[pa.RecordBatch], block_items: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts ``(item, other, baskets)`` with ``item < other`` per block of about ``block_items`` items."""
    for block in _iter_blocks(batches, block_items):
        for start in range(0, len(block.items), _ITEMS_PER_OUTPUT_BATCH):
            items = block.items.slice(start, _ITEMS_PER_OUTPUT_BATCH)
            yield block.subtotals(
                "item", items, [[start + i] for i in range(len(items))]
            )


def count_extensions(baskets: pa.Table, sets: pa.Table) -> pa.Table:
    """Return partial counts ``(prefix, other, baskets)`` for each sorted itemset extended by one greater item."""
    block = _BasketBlock(baskets["items"].combine_chunks())
    item_to_code = {item: code for code, item in enumerate(block.items.to_pylist())}
    prefixes = [
        prefix
        for prefix in sets["items"].to_pylist()
        if all(item in item_to_code for item in prefix)
    ]
    if not prefixes:
        return pa.table({})
    encoded_prefixes = [[item_to_code[item] for item in prefix] for prefix in prefixes]
    return pa.table(
        block.subtotals(
            "prefix", pa.array(prefixes, sets["items"].type), encoded_prefixes
        )
    )


class _BasketBlock:
    """Baskets with items dictionary-encoded in sorted order, plus an inverted index from item to baskets."""

    def __init__(self, baskets: pa.ListArray) -> None:
        self.items = pc.unique(baskets.flatten()).sort()
        codes = pc.index_in(baskets.flatten(), self.items)
        self._baskets = pa.ListArray.from_arrays(baskets.offsets, codes)
        baskets_by_item = pc.list_parent_indices(baskets).to_numpy()[
            np.argsort(codes.to_numpy(), kind="stable")
        ]
        self._holders = np.split(
            baskets_by_item, np.cumsum(np.bincount(codes.to_numpy()))[:-1]
        )

    def subtotals(
        self, label_column: str, labels: pa.Array, sets: list[list[int]]
    ) -> pa.RecordBatch:
        """Count each encoded itemset's co-occurrences with items that sort after it, keyed by the itemset's label."""
        other_codes, counts = zip(*map(self._later_companions, sets))
        repeated_labels = labels.take(
            np.repeat(np.arange(len(labels)), [len(codes) for codes in other_codes])
        )
        columns = {
            label_column: repeated_labels,
            "other": self.items.take(np.concatenate(other_codes)),
            "baskets": np.concatenate(counts),
        }
        return pa.record_batch(columns)

    def _later_companions(self, codes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        basket_indices = reduce(
            partial(np.intersect1d, assume_unique=True),
            (self._holders[code] for code in codes),
        )
        cooccurring_codes = self._baskets.take(basket_indices).flatten().to_numpy()
        return np.unique(
            cooccurring_codes[cooccurring_codes > codes[-1]], return_counts=True
        )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_items: int
) -> Iterator[_BasketBlock]:
    buffer, n_items = [], 0
    for batch in batches:
        buffer.append(batch["items"])
        n_items += len(batch["items"].flatten())
        if n_items >= block_items:
            yield _BasketBlock(pa.concat_arrays(buffer))
            buffer, n_items = [], 0
    if n_items:
        yield _BasketBlock(pa.concat_arrays(buffer))
