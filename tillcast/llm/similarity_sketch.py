"""Word shingles and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tillcast.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from tillcast.llm.texts import CodePointBuffer, WordSpans, rolling_hashes

_WHITESPACE = " \t\n\x0b\x0c\r"
_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = np.uint64(12)
_HALF_HASH_BITS = np.uint64(32)


def build_shingle_sets(
    texts: Sequence[str], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the size of each set.

    Words are split on ASCII whitespace and ASCII letters are lowercased. A text with at least one word but fewer
    than `length` produces a single shingle.
    """
    characters = CodePointBuffer(texts)
    words = WordSpans(
        characters,
        inside=characters.mapped(lambda character: character not in _WHITESPACE),
        spelling=characters.mapped(
            lambda character: ord(
                character.lower() if character.isascii() else character
            ),
            int,
        ),
    )
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], length - 1), 0)
    sizes = np.where(word_counts > 0, np.maximum(word_counts - length + 1, 1), 0)
    shingles = rolling_hashes(padded, length)[
        concat_ranges(sizes_to_offsets(word_counts + length - 1)[:-1], sizes)
    ]
    for start, end in pairwise(sizes_to_offsets(sizes)):
        shingles[start:end].sort()
    text_ids = sizes_to_group_ids(sizes)
    distinct_mask = run_start_mask(text_ids, shingles)
    return shingles[distinct_mask], np.bincount(
        text_ids[distinct_mask], minlength=len(texts)
    )


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of `num_bins` values per set. The per-bin collision probability is the sets' Jaccard index.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the first round
    that hits it. After `num_bins` rounds, each further round assigns all elements to one bin, so a non-empty set
    has no empty bins. A set is finished once all its bins are filled, after O(elements + bins log bins) steps. The
    fraction of matching bins satisfies the same Chernoff bounds as with independent hash functions.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN)
    set_ids, next_round = sizes_to_group_ids(sizes), 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be processed in batches of increasing size.
        rounds = np.arange(
            next_round, min(max(2 * next_round, 1), 2 * num_bins), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_RATIO_64)
        bin_ids = hashes.astype(np.uint32) * np.uint64(num_bins) >> _HALF_HASH_BITS
        if next_round + len(rounds) > num_bins:
            bin_ids = np.where(rounds < num_bins, bin_ids, rounds - np.uint64(num_bins))
        values = rounds << (np.uint64(64) - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(
            sketches.ravel(),
            (bin_ids.view(np.int64) + set_ids * num_bins).ravel(),
            values.ravel(),
        )
        unfilled = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[unfilled]
        set_ids = set_ids[unfilled]
        next_round = next_round + len(rounds)
    return sketches
