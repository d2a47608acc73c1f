"""NumPy helpers used inside executor tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and 2**64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group ID of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return changed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of signed integers. Packing each key with its index allows a much faster plain sort."""
    min_key, max_key = (int(keys.min()), int(keys.max())) if len(keys) else (0, 0)
    # NumPy uses radix sort for 16-bit keys, which is faster than packing.
    if max_key - min_key < 1 << 16:
        return np.argsort((keys - min_key).astype(np.uint16), kind="stable")
    index_bits = len(keys).bit_length()
    if max(max_key, -min_key) >> (62 - index_bits):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct value and the integer code of every element, without sorting."""
    codes, uniques = pd.factorize(values, size_hint=len(values) // 16)
    indices = np.empty(len(uniques), np.int64)
    indices[codes] = np.arange(len(values))
    return indices, codes


def find(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def make_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def column_to_numpy(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. The column must not contain nulls."""
    return table[name].to_numpy(zero_copy_only=False)
