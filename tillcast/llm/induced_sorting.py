"""Build the suffix array and LCP (longest common prefix) array of a shard by induced sorting in external memory.

Implements SA-IS (Nong, Zhang and Chan) with priority queues, following eSAIS (Bingmann, Fischer and Osipov,
ALENEX 2013). A suffix is *L-type* if it is greater than the suffix starting one symbol later, and *S-type*
otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix directly after an L-type one, or a text terminator.

1. Sort and rank the LMS substrings. The ranks form a reduced text at most half as long as the input.
2. Sort the reduced text recursively to get the order and LCP values of the LMS suffixes.
3. Induce the L-type suffixes from the LMS suffixes in an ascending pass, then the S-type suffixes from the L-type
   ones in a descending pass. Each suffix is popped in its final order and pushes the suffix one symbol earlier.

No random access is needed: each queue entry carries the symbols back to the previous LMS position and the state
for its LCP, and the text is only scanned sequentially. Queues operate on whole blocks, so every step is vectorized.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import (
    run_start_mask,
    column_to_numpy,
    sizes_to_offsets,
    concat_ranges,
    stable_argsort,
)
from tillcast.llm.external_queue import ExternalPriorityQueue, Run, Workspace

_UNBOUNDED = 1 << 30
_NO_BLOCK, _NO_KEY = -1, 1 << 62


class BlockedText(NamedTuple):
    """Texts stored as blocks of positive symbols. Each text is 0-terminated, and every block ends with a terminator.

    `pivots` are symbols that an induction pass processes separately. They include every `block_rows`-th symbol in
    sorted order, so the suffixes starting with the symbols between two pivots fit in one block.
    """

    blocks: list[Run]
    symbol_type: np.dtype
    pivots: np.ndarray


def stored_text(blocks: Iterable[Sequence[bytes]], workspace: Workspace) -> BlockedText:
    """Store groups of byte strings as a `BlockedText`. Positions are global, and each terminator occupies one."""
    runs, counts = [], np.zeros(257, np.int64)
    for texts in blocks:
        symbols = np.frombuffer(b"".join(texts), np.uint8) + np.uint16(1)
        counts += np.bincount(symbols, minlength=len(counts))
        ends = np.cumsum([len(text) for text in texts])
        runs.append(
            workspace.keep(pa.record_batch({"symbol": np.insert(symbols, ends, 0)}))
        )
    return BlockedText(
        runs,
        np.dtype(">u2"),
        np.flatnonzero(np.diff(sizes_to_offsets(counts) // workspace.block_rows)),
    )


def sort_suffixes(text: BlockedText, workspace: Workspace) -> Iterator[pa.RecordBatch]:
    """Yield suffixes in descending order as `position`, `lcp` (with the previous row) and `lcp_next` (with the next).

    Common prefixes stop at a terminator. If two suffixes are equal up to their terminators, the earlier is smaller.
    """
    reduced = _build_reduced_text(text, workspace)
    ascending = ExternalPriorityQueue(workspace)
    descending = ExternalPriorityQueue(workspace)
    for lms_seeds in _sort_lms_suffixes(
        text, sort_suffixes(reduced, workspace) if reduced else (), workspace
    ):
        ascending.push(lms_seeds)
    induced = _induce_suffixes(ascending, 1, text)
    for batch in _with_next_lcp(
        _make_l_type_batch(suffixes, lcp, symbols) for suffixes, lcp, symbols in induced
    ):
        seeds = _make_seed_batch(
            -column_to_numpy(batch, "symbol"),
            batch["position"],
            batch["run"],
            batch["before"],
            batch["lcp_next"],
        )
        descending.push(seeds.take(np.arange(len(seeds))[::-1]), ahead=True)
    induced = _induce_suffixes(descending, -1, text)
    yield from _with_next_lcp(
        pa.record_batch({"position": suffixes.position, "lcp": lcp})
        for suffixes, lcp, _ in induced
    )


class _LmsSubstrings:
    """The LMS substrings of one block, each with a `start`, an `end` and the length of its leading `run` of equal symbols.

    A substring extends through the first symbol after the next LMS position's run. As a result, no substring is a
    prefix of another, and substrings compare in the same order as their suffixes. A terminator's substring is empty.
    """

    def __init__(self, block: Run, symbol_type: np.dtype):
        symbols = column_to_numpy(block.read(), "symbol")
        run_starts = np.flatnonzero(run_start_mask(symbols) | (symbols == 0))
        run_symbols = symbols[run_starts]
        run_lengths = np.diff(run_starts, append=len(symbols))
        lms_runs = np.flatnonzero(
            (run_symbols == 0)
            | (np.roll(run_symbols, 1) > run_symbols)
            & (run_symbols < np.roll(run_symbols, -1))
        )
        self.symbols = symbols.astype(symbol_type)
        self.start = run_starts[lms_runs]
        self.run = run_lengths[lms_runs].astype(np.int32)
        self.inner = run_symbols[lms_runs] > 0
        self.end = np.where(
            self.inner, np.roll(self.start + self.run + self.inner, -1), self.start
        )
        self._previous = np.append(0, (self.start + ~self.inner)[:-1])

    def stretches(self, selection: np.ndarray) -> pa.Array:
        return _pack_symbols(self.symbols, self.start[selection], self.end[selection])

    def symbols_before(self, selection: np.ndarray) -> pa.Array:
        return _pack_symbols(
            self.symbols, self._previous[selection], self.start[selection]
        )


class _Suffixes(NamedTuple):
    """The suffixes of a block. `low` and `high` delimit each one's preceding symbols; `inducer` is the row that induced it."""

    key: np.ndarray
    position: np.ndarray
    run: np.ndarray
    low: np.ndarray
    high: np.ndarray
    inducer: np.ndarray

    def take(self, indices: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(column[indices] for column in self))


def _concat_suffixes(parts: Sequence[_Suffixes]) -> _Suffixes:
    return parts[0] if len(parts) == 1 else _Suffixes(*map(np.concatenate, zip(*parts)))


def _pack_symbols(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Pack slices of symbols into byte strings. The symbols are big-endian, so sort order is preserved."""
    offsets = sizes_to_offsets(ends - starts) * symbols.itemsize
    data = symbols[concat_ranges(starts, ends - starts)].view(np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _unpack_symbols(
    strings: pa.Array, symbol_type: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, offsets, data = strings.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        // symbol_type.itemsize
    )
    return (
        np.frombuffer(data or b"", symbol_type, offsets[-1]),
        offsets[:-1],
        offsets[1:],
    )


def _build_reduced_text(text: BlockedText, workspace: Workspace) -> BlockedText | None:
    """Build the reduced text by replacing each LMS substring with its rank. Return None if there are none."""
    by_substring = ExternalPriorityQueue(workspace)
    encoded_blocks = []
    num_slots = 0
    for block in text.blocks:
        lms = _LmsSubstrings(block, text.symbol_type)
        encoded = lms.stretches(lms.inner).dictionary_encode()
        codes = np.zeros(len(lms.start), np.int32)
        num_distinct = len(encoded.dictionary)
        codes[lms.inner] = encoded.indices.to_numpy() + 1
        counts = np.bincount(codes)[1:]
        by_substring.push(
            pa.record_batch(
                {
                    "key": encoded.dictionary,
                    "slot": num_slots + np.arange(num_distinct),
                    "uses": counts,
                }
            )
        )
        num_slots += num_distinct
        encoded_blocks.append(
            (workspace.keep(pa.record_batch({"code": codes})), num_slots)
        )
    if not num_slots:
        return None

    by_slot = ExternalPriorityQueue(workspace)
    pivots = []
    last_key = None
    last_rank = 0
    total_count = 0
    for batch in by_substring.drain():
        ranks = batch["key"].dictionary_encode().indices.to_numpy() + np.int64(
            last_rank + (batch["key"][0].as_py() != last_key)
        )
        by_slot.push(pa.record_batch({"key": batch["slot"], "name": ranks}))
        cumulative_counts = total_count + sizes_to_offsets(
            column_to_numpy(batch, "uses")
        )
        pivots.append(ranks[np.diff(cumulative_counts // workspace.block_rows) > 0])
        last_key = batch["key"][-1].as_py()
        last_rank = ranks[-1]
        total_count = cumulative_counts[-1]

    symbol_type = np.min_scalar_type(last_rank)
    blocks = []
    for codes, end_slot in encoded_blocks:
        ranks = np.concatenate(
            [
                [0],
                *(column_to_numpy(batch, "name") for batch in by_slot.drain(end_slot)),
            ]
        ).astype(symbol_type)
        blocks.append(
            workspace.keep(
                pa.record_batch(
                    {"symbol": ranks[column_to_numpy(codes.read(), "code")]}
                )
            )
        )
    return BlockedText(blocks, symbol_type.newbyteorder(">"), np.concatenate(pivots))


def _sort_lms_suffixes(
    text: BlockedText, reduced_suffixes: Iterable[pa.RecordBatch], workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the LMS suffixes as seed batches in ascending order, given the sorted suffixes of the reduced text.

    Adjacent reduced suffixes share a prefix of whole LMS substrings. Their LCP in the original text is the length of
    that prefix plus the LCP of the first mismatching substrings, so each LMS suffix carries its first mismatching
    substring for both of its neighbours.
    """
    by_position = ExternalPriorityQueue(workspace)
    by_rank = ExternalPriorityQueue(workspace)
    num_ranked = 0
    for batch in reduced_suffixes:
        ranks = pa.array(-num_ranked - np.arange(len(batch)))
        by_position.push(
            batch.rename_columns(["key", "with_greater", "with_lesser"]).append_column(
                "rank", ranks
            )
        )
        num_ranked += len(batch)

    block_offset, num_lms = 0, 0
    for block in text.blocks:
        lms = _LmsSubstrings(block, text.symbol_type)
        inner = np.flatnonzero(lms.inner)
        terminators = np.flatnonzero(~lms.inner)
        zeros = np.zeros(len(terminators), np.int32)
        yield _make_seed_batch(
            zeros,
            block_offset + lms.start[terminators],
            zeros,
            lms.symbols_before(terminators),
            zeros,
        )
        num_lms += len(lms.start)
        if len(inner):
            batch = pa.concat_batches(list(by_position.drain(num_lms)))
            first_mismatch = inner + column_to_numpy(batch, "with_lesser")
            columns = {
                "key": batch["rank"],
                "symbol": lms.symbols[lms.start[inner]].astype(np.int64),
                "position": block_offset + lms.start[inner],
                "run": lms.run[inner],
                "before": lms.symbols_before(inner),
                "shared": (lms.start[first_mismatch] - lms.start[inner]).astype(
                    np.int32
                ),
                "to_lesser": lms.stretches(first_mismatch),
                "to_greater": lms.stretches(
                    inner + column_to_numpy(batch, "with_greater")
                ),
            }
            by_rank.push(pa.record_batch(columns))
        block_offset += block.size

    last_substring = pa.array([b""], pa.large_binary())
    for batch in by_rank.drain():
        prev_substrings = pa.concat_arrays([last_substring, batch["to_greater"][:-1]])
        lcp = column_to_numpy(batch, "shared") + _compute_lcp(
            batch["to_lesser"], prev_substrings, text.symbol_type
        )
        yield _make_seed_batch(
            column_to_numpy(batch, "symbol"),
            batch["position"],
            batch["run"],
            batch["before"],
            lcp,
        )
        last_substring = batch["to_greater"][-1:]


def _compute_lcp(left: pa.Array, right: pa.Array, symbol_type: np.dtype) -> np.ndarray:
    left_symbols, left_starts, left_ends = _unpack_symbols(left, symbol_type)
    right_symbols, right_starts, right_ends = _unpack_symbols(right, symbol_type)
    sizes = np.minimum(left_ends - left_starts, right_ends - right_starts)
    offsets = sizes_to_offsets(sizes)
    is_mismatch = (
        left_symbols[concat_ranges(left_starts, sizes)]
        != right_symbols[concat_ranges(right_starts, sizes)]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), offsets[-1])
    return np.minimum(
        mismatches[mismatches.searchsorted(offsets[:-1])] - offsets[:-1], sizes
    ).astype(np.int32)


def _make_seed_batch(
    signed_symbol: np.ndarray, position, run, before: pa.Array, lcp
) -> pa.RecordBatch:
    """Build queue entries for already sorted suffixes, keyed to pop after all induced suffixes with the same symbol."""
    block = np.full(len(before), _NO_BLOCK, np.int32)
    return _make_queue_batch(
        2 * signed_symbol.astype(np.int64) + 1, position, run, before, block, lcp, block
    )


def _make_queue_batch(
    key, position, run, before, block, lcp, lcp_onward
) -> pa.RecordBatch:
    """Build a batch of induction queue entries. `run` is the length of the suffix's leading run of equal symbols.

    The LCP of two adjacent induced suffixes is one plus the minimum LCP between their inducers. `lcp` holds that value
    within the inducer's `block`: back to the previous inducer of the same key, or else to the start of the block.
    `lcp_onward` holds the same up to the end of the block, for a neighbour induced by a later block.
    """
    names = ["key", "position", "run", "before", "block", "lcp", "lcp_onward"]
    return pa.record_batch([key, position, run, before, block, lcp, lcp_onward], names)


def _induce_suffixes(
    queue: ExternalPriorityQueue, sign: int, text: BlockedText
) -> Iterator[tuple[_Suffixes, np.ndarray, np.ndarray]]:
    """Drain a queue of seeds, inducing all suffixes that sort after them in the direction of `sign`.

    Yields, for each block, the sorted suffixes, each suffix's LCP with its predecessor, and the symbols they index.
    """
    pivot_keys = set((2 * sign * text.pivots).tolist())
    boundaries = sorted(
        {_NO_KEY, *(key + step for key in pivot_keys for step in range(3))},
        reverse=True,
    )
    block_minima, last_row = [], {
        "key": -_NO_KEY,
        "run": 0,
        "block": _NO_BLOCK,
        "lcp_onward": 0,
    }
    while queue:
        while boundaries[-1] <= queue.smallest:
            boundaries.pop()
        first_key, batch = queue.smallest, queue.pop(boundaries[-1])
        key_limit = (
            first_key
            if first_key in pivot_keys
            else min(boundaries[-1], queue.smallest if queue else _NO_KEY)
        )
        symbols, low, high = _unpack_symbols(batch["before"], text.symbol_type)
        key, position, run = (
            column_to_numpy(batch, name) for name in ("key", "position", "run")
        )
        popped = _Suffixes(key, position, run, low, high, np.full(len(batch), -1))
        suffixes, deferred = _induce_within_block(popped, symbols, sign, key_limit)

        induced_rows = np.flatnonzero(suffixes.inducer >= 0)
        current, insert_at = {
            "key": suffixes.key,
            "run": suffixes.run,
        }, induced_rows - np.arange(len(induced_rows))
        for name, fill_value in (
            ("block", len(block_minima)),
            ("lcp", _UNBOUNDED),
            ("lcp_onward", _UNBOUNDED),
        ):
            current[name] = (
                np.insert(column_to_numpy(batch, name), insert_at, fill_value)
                if len(induced_rows)
                else column_to_numpy(batch, name)
            )
        lcp = _lcp_from_previous_blocks(
            current,
            {name: np.append(last_row[name], current[name][:-1]) for name in last_row},
            block_minima,
        )
        if len(induced_rows):
            _propagate_induced_lcp(lcp, suffixes, induced_rows)

        tail_minima = np.append(
            np.minimum.accumulate(lcp[::-1])[::-1] + 1, np.int32(_UNBOUNDED)
        )
        if len(deferred.key):
            block = np.full(len(deferred.key), len(block_minima), np.int32)
            before = _pack_symbols(symbols, deferred.low, deferred.high)
            deferred_lcp = (
                _range_minima(
                    lcp, *_ranges_since_previous_key(deferred.key, deferred.inducer)
                )
                + 1
            )
            lcp_onward = tail_minima[deferred.inducer + 1]
            queue.push(
                _make_queue_batch(
                    deferred.key,
                    deferred.position,
                    deferred.run,
                    before,
                    block,
                    deferred_lcp,
                    lcp_onward,
                )
            )
        block_minima.append(tail_minima[0])
        last_row = {name: current[name][-1] for name in last_row}
        yield suffixes, lcp, symbols


def _induce_within_block(
    popped: _Suffixes, symbols: np.ndarray, sign: int, key_limit: int
) -> tuple[_Suffixes, _Suffixes]:
    """Return the block merged with the suffixes it induces below `key_limit`, and the other induced suffixes, both sorted."""
    in_block, deferred, num_rows = [popped], [], 0
    while len(in_block[-1].key):
        frontier = in_block[-1]
        rows = np.flatnonzero(frontier.high > frontier.low)
        key = symbols[frontier.high[rows] - 1].astype(np.int64) * (2 * sign)
        for target, selected in (
            (deferred, key >= key_limit),
            (in_block, (frontier.key[rows] <= key) & (key < key_limit)),
        ):
            selected = np.flatnonzero(selected)
            inducers, keys = rows[selected], key[selected]
            run = frontier.run[inducers] * (keys == frontier.key[inducers]) + np.int32(
                1
            )
            position = frontier.position[inducers] - 1
            low = frontier.low[inducers]
            high = frontier.high[inducers] - 1
            target.append(
                _Suffixes(keys, position, run, low, high, num_rows + inducers)
            )
        num_rows += len(frontier.key)
    suffixes = _concat_suffixes(in_block[:-1])
    deferred = _concat_suffixes(deferred)
    if num_rows == len(popped.key):
        return suffixes, deferred.take(stable_argsort(deferred.key))
    ranks = _compute_block_ranks(suffixes, len(popped.key))
    suffixes = suffixes._replace(inducer=np.append(ranks, -1)[suffixes.inducer]).take(
        _invert_permutation(ranks)
    )
    deferred = deferred._replace(inducer=ranks[deferred.inducer])
    return suffixes, deferred.take(_argsort_by_keys(deferred.key, deferred.inducer))


def _find_run_roots(suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's root (its earliest ancestor with the same key in the block) and its depth below that root.

    Rows at the same depth sort in the order of their roots, so a long run is resolved in one step.
    """
    extends_run = (suffixes.inducer >= 0) & (
        suffixes.key[suffixes.inducer] == suffixes.key
    )
    root = np.where(extends_run, suffixes.inducer, np.arange(len(extends_run)))
    while not np.array_equal(root, next_root := root[root]):
        root = next_root
    return root, suffixes.run - suffixes.run[root]


def _compute_block_ranks(suffixes: _Suffixes, num_popped: int) -> np.ndarray:
    """Rank the rows of a block. Within a key, induced rows follow popped rows and are ordered by their inducers."""
    ranks, (root, depth) = _invert_permutation(
        stable_argsort(suffixes.key)
    ), _find_run_roots(suffixes)
    rows = num_popped + _argsort_by_keys(suffixes.key[num_popped:], depth[num_popped:])
    group_ids = np.cumsum(run_start_mask(suffixes.key[rows], depth[rows]))
    free_ranks = np.sort(ranks[num_popped:])
    ancestors = np.where(depth > 0, root, suffixes.inducer)[rows]
    while not np.array_equal(
        ranks[sorted_rows := rows[_argsort_by_keys(group_ids, ranks[ancestors])]],
        free_ranks,
    ):
        ranks[sorted_rows] = free_ranks
    return ranks


def _propagate_induced_lcp(
    lcp: np.ndarray, suffixes: _Suffixes, induced_rows: np.ndarray
) -> None:
    """Lower the LCP values of the rows induced within this block, in place, until they reach a fixed point."""
    key, (root, depth) = suffixes.key[induced_rows], (
        values[induced_rows] for values in _find_run_roots(suffixes)
    )
    same_depth = ~run_start_mask(key, depth) & (depth > 0)
    starts, ends = np.where(
        same_depth,
        _ranges_since_previous_key(key, root),
        _ranges_since_previous_key(key, suffixes.inducer[induced_rows]),
    )
    while (
        lcp[induced_rows]
        > (
            induced_lcp := _range_minima(lcp, starts, ends)
            + np.where(same_depth, depth, 1)
        )
    ).any():
        lcp[induced_rows] = np.minimum(lcp[induced_rows], induced_lcp)


def _ranges_since_previous_key(
    key: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return half-open ranges through each `row`, starting after the previous row with the same key, or else at 0."""
    return np.where(run_start_mask(key), 0, np.append(0, row[:-1]) + 1), row + 1


def _argsort_by_keys(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    by_secondary = stable_argsort(secondary)
    return by_secondary[stable_argsort(primary[by_secondary])]


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _lcp_from_previous_blocks(
    current: dict, previous: dict, block_minima: list[int]
) -> np.ndarray:
    """Compute each row's LCP with the `previous` row, to the extent that earlier blocks determine it."""
    lcp = current["lcp"] * (current["key"] == previous["key"])
    # For suffixes with the same first symbol but different run lengths or L/S types, the LCP is the shorter run.
    differs = (current["run"] != previous["run"]) | (current["key"] != previous["key"])
    boundaries = np.flatnonzero(differs & (current["key"] >> 1 == previous["key"] >> 1))
    lcp[boundaries] = np.minimum(
        current["run"][boundaries], previous["run"][boundaries]
    )
    cross_block = np.flatnonzero(
        (current["key"] == previous["key"]) & (current["block"] != previous["block"])
    )
    if len(cross_block):
        first_block = previous["block"][cross_block].min()
        minima = np.array(block_minima[first_block:], np.int32)
        gap_minima = _range_minima(
            minima,
            previous["block"][cross_block] + 1 - first_block,
            current["block"][cross_block] - first_block,
        )
        lcp[cross_block] = np.minimum(
            lcp[cross_block],
            np.minimum(previous["lcp_onward"][cross_block], gap_minima),
        )
    return lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over `values` using a sparse table."""
    lengths = ends - starts
    levels = np.frexp(np.maximum(lengths, 1))[1].astype(np.int64) - 1
    table = np.empty((levels.max(initial=0) + 1, len(values) + 1), np.int32)
    table[0, :-1] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * table.shape[1]
    minima = np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )
    return np.where(lengths > 0, minima, np.int32(_UNBOUNDED))


def _make_l_type_batch(
    suffixes: _Suffixes, lcp: np.ndarray, symbols: np.ndarray
) -> pa.RecordBatch:
    rows = np.flatnonzero((suffixes.key & 1) == 0)
    key, position, run, low, high, _ = suffixes.take(rows)
    before = _pack_symbols(symbols, low, high)
    return pa.record_batch(
        {
            "symbol": key >> 1,
            "position": position,
            "run": run,
            "before": before,
            "lcp": lcp[rows],
        }
    )


def _with_next_lcp(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add an `lcp_next` column holding the next row's `lcp`, or 0 for the last row."""

    def append_lcp_next(batch: pa.RecordBatch, next_lcp: int) -> pa.RecordBatch:
        return batch.append_column(
            "lcp_next",
            pa.array(np.append(column_to_numpy(batch, "lcp")[1:], np.int32(next_lcp))),
        )

    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            yield append_lcp_next(pending, batch["lcp"][0].as_py())
        pending = batch
    if pending is not None:
        yield append_lcp_next(pending, 0)
