"""Range partitioning on a string key, so that looking up a few keys does not require a full table scan."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.sizing import estimate_size_bytes

RANGE_BYTES_SETTING = "spark.mostrador.rangeBytes"
DEFAULT_RANGE_BYTES = 1 << 30

_SAMPLES_PER_RANGE = 20


def range_starts(df: DataFrame, key: str) -> list[str]:
    """Return the boundaries that split ``df`` into ranges of about ``spark.mostrador.rangeBytes`` each.

    The list is empty if one range is enough. The last range starts above the maximum key, to receive new
    auto-incrementing IDs. The other boundaries come from a sample, which only affects where rows are stored.
    """
    range_bytes = int(
        df.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
    )
    num_ranges = math.ceil(estimate_size_bytes(df) / range_bytes)
    keys_df = df.select(key).dropna()
    key_count, max_key = (
        keys_df.agg(F.count("*"), F.max(key)).first() if num_ranges > 1 else (0, None)
    )
    if not key_count:
        return []
    sampled_keys = sorted(
        value
        for (value,) in keys_df.sample(
            min(num_ranges * _SAMPLES_PER_RANGE / key_count, 1.0), 0
        ).collect()
    )
    step = max(len(sampled_keys) // num_ranges, 1)
    return sorted({*sampled_keys[step::step], max_key + "\0"})


def range_index(key: str, boundaries: list[str]) -> Column:
    """Return the index of a row's range using binary search. Null keys map to the first range."""
    boundary_array = F.from_json(F.lit(json.dumps(boundaries)), "array<string>")
    steps = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance_index(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) <= F.col(key), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance_index) if boundaries else F.lit(0)
