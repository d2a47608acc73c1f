"""Represent batches of text as flat arrays for vectorised word splitting and hashing."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix64, sizes_to_offsets

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks in which `column` holds at most `size` bytes plus one value.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each batch.
    """
    for batch in batches:
        byte_offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(byte_offsets // size)), len(batch)]
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def column_to_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert a column to Python strings, mapping nulls to "" and invalid UTF-8 to replacement characters."""
    return [
        value.decode(errors="replace") if value else ""
        for value in column.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def in_word(character: str) -> bool:
    """Return whether a character is a Unicode letter, number or combining mark."""
    return unicodedata.category(character)[0] in "LNM"


def unspaced(character: str) -> bool:
    """Return whether a letter belongs to a script written without spaces, where each letter counts as a word."""
    return character.isalpha() and unicodedata.east_asian_width(character) == "W"


class CodePointBuffer:
    """The code points of several texts in one array, each text followed by a line feed."""

    def __init__(self, texts: Sequence[str]):
        self.points = to_code_points("\n".join([*texts, ""])).astype(np.int64)
        self.offsets = sizes_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype: type = bool) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = [func(chr(code_point)) for code_point in self._present]
        return lookup[self.points]


class WordSpans:
    """Words as contiguous runs of characters in the `inside` mask, also split before each character in `cuts`.

    `starts` and `sizes` are measured in characters; `offsets` holds the index of each text's first word.
    Hashes are computed over `spelling`, which defaults to the original code points.
    """

    def __init__(
        self,
        characters: CodePointBuffer,
        inside: np.ndarray,
        cuts: np.ndarray | None = None,
        spelling: np.ndarray | None = None,
    ):
        is_word_start = inside.copy()
        is_word_start[1:] &= ~inside[:-1] if cuts is None else ~inside[:-1] | cuts[1:]
        self.starts = np.flatnonzero(is_word_start)
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        points = (characters.points if spelling is None else spelling)[inside]
        self._firsts = np.flatnonzero(is_word_start[inside])
        self.sizes = np.diff(self._firsts, append=len(points))
        positions = np.arange(1, len(points) + 1) - np.repeat(self._firsts, self.sizes)
        self._sums = sizes_to_offsets(
            mix64((points | positions << 21).view(np.uint64)).view(np.int64)
        ).view(np.uint64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._sums[self._firsts + self.sizes] - self._sums[self._firsts]

    def prefix_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first `length` characters of the given words, which must be at least that long."""
        return (
            self._sums[self._firsts[word_indices] + length]
            - self._sums[self._firsts[word_indices]]
        )


def boundaries_around(mask: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries before and after each character in `mask`."""
    return mask | np.roll(mask, 1)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `length` uint64 values, indexed by start position."""
    num_windows = max(len(values) - length + 1, 0)
    hashes = np.full(num_windows, GOLDEN_RATIO_64)
    for offset in range(length):
        hashes += values[offset : offset + num_windows]
        hashes *= GOLDEN_RATIO_64
    return hashes


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` unsigned values using prefix doubling."""
    hashes = (data + np.uint64(1)) * GOLDEN_RATIO_64
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= GOLDEN_RATIO_64
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return hashes
