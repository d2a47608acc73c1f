"""An external-memory priority queue of rows that spills to files beyond a fixed memory budget."""

import bisect
import heapq
import itertools
import uuid
import weakref
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import sizes_to_offsets, stable_argsort
from tillcast.llm.folders import Folder

Key = int | bytes
_PAGES_PER_BLOCK = 16


class Run:
    """An immutable batch of rows, stored in memory or in a spill file and read one page at a time."""

    def __init__(self, batch: pa.RecordBatch, page_rows: int):
        self.size = len(batch)
        self._rows = batch
        self._page_rows = page_rows

    def spill(self, folder: Folder, name: str) -> None:
        pages = [
            self._rows.slice(start, self._page_rows).serialize()
            for start in range(0, self.size, self._page_rows)
        ]
        with folder.create(name) as stream:
            stream.writelines(pages)
        self._stored = (
            folder,
            name,
            self._rows.schema,
            sizes_to_offsets(np.array([page.size for page in pages])),
        )
        self._rows = None

    def rest_of_page(self, start: int) -> pa.RecordBatch:
        """Return the rows from index `start` to the end of the page that contains it."""
        page, row_offset = divmod(start, self._page_rows)
        if self._rows is not None:
            return self._rows.slice(start, self._page_rows - row_offset)
        folder, name, schema, offsets = self._stored
        with folder.open(name) as file:
            content = file.read_at(offsets[page + 1] - offsets[page], offsets[page])
        return pa.ipc.read_record_batch(pa.py_buffer(content), schema).slice(row_offset)

    def read(self) -> pa.RecordBatch:
        return pa.concat_batches(
            [self.rest_of_page(start) for start in range(0, self.size, self._page_rows)]
        )


class Workspace:
    """The memory budget and spill directory shared by all runs of one task attempt.

    When in-memory runs exceed `memory_bytes`, the oldest are spilled to a private directory under `location`.
    A spill file is deleted when its run is garbage collected, and the directory when the workspace closes.
    Rows are processed in blocks of about `block_rows`, so memory usage is limited to the in-memory runs,
    a few blocks, and one page per run in a queue.
    """

    def __init__(self, location: str, memory_bytes: int, block_rows: int):
        self.block_rows = block_rows
        self.page_rows = max(block_rows // _PAGES_PER_BLOCK, 1)
        self.spilled_bytes = 0
        self._location = f"{location}/spill-{uuid.uuid4().hex}"
        self._folder = None
        self._free_bytes = memory_bytes
        self._serials = itertools.count()
        self._resident: dict[int, tuple[weakref.ref, int]] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        folder, self._folder = self._folder, None
        if folder:
            folder.system.delete_dir(folder.path)

    def keep(self, batch: pa.RecordBatch) -> Run:
        run = Run(batch, self.page_rows)
        run_id = next(self._serials)
        size_bytes = batch.get_total_buffer_size()
        self._resident[run_id] = weakref.ref(run), size_bytes
        self._free_bytes -= size_bytes
        weakref.finalize(run, self._release, run_id)
        while self._free_bytes < 0:
            oldest_id = next(iter(self._resident))
            run_ref, size_bytes = self._resident.pop(oldest_id)
            self._folder = self._folder or Folder(self._location)
            run_ref().spill(self._folder, str(oldest_id))
            self._free_bytes += size_bytes
            self.spilled_bytes += size_bytes
        return run

    def _release(self, run_id: int) -> None:
        if run_id in self._resident:
            self._free_bytes += self._resident.pop(run_id)[1]
        elif self._folder:
            self._folder.system.delete_file(f"{self._folder.path}/{run_id}")


class ExternalPriorityQueue:
    """A priority queue of rows ordered by an integer or binary `key` column, with ties in insertion order.

    Each push creates a sorted run, and a heap tracks the first key of every page. A pop loads the pages at the top
    of the heap and returns only the rows that sort before all unloaded pages.
    """

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._turns = itertools.count(1)
        self._pages: list[tuple[Key, int, int, Run]] = []

    def __bool__(self) -> bool:
        return bool(self._pages)

    @property
    def smallest(self) -> Key:
        return self._pages[0][0]

    def push(self, batch: pa.RecordBatch, ahead: bool = False) -> None:
        """Enqueue a batch of rows. If `ahead` is set, they sort before queued rows with the same key."""
        if len(batch):
            batch = _sort_by_key(batch)
            seq_num = next(self._turns) * (-1 if ahead else 1)
            run, keys = self._space.keep(batch), batch["key"]
            for start in range(0, len(batch), self._space.page_rows):
                heapq.heappush(self._pages, (keys[start].as_py(), seq_num, start, run))

    def pop(self, upper_bound: int | None = None) -> pa.RecordBatch:
        """Dequeue about one block of rows (at least one row) with the smallest keys, below `upper_bound` if given."""
        loaded_pages, num_new_rows = [], 0
        while self._waits(upper_bound) and num_new_rows < self._space.block_rows:
            _, seq_num, start, run = heapq.heappop(self._pages)
            loaded_pages.append((seq_num, start, run, run.rest_of_page(start)))
            num_new_rows += (
                0 if start % self._space.page_rows else len(loaded_pages[-1][-1])
            )
        output_batches = []
        for seq_num, start, run, batch in sorted(loaded_pages):
            if self._waits(upper_bound):
                count = _count_before(
                    batch["key"], self.smallest, (seq_num, start) < self._pages[0][1:3]
                )
            else:
                count = (
                    len(batch)
                    if upper_bound is None
                    else _count_before(batch["key"], upper_bound, False)
                )
            output_batches.append(batch.slice(0, count))
            if count < len(batch):
                heapq.heappush(
                    self._pages,
                    (batch["key"][count].as_py(), seq_num, start + count, run),
                )
        return _sort_by_key(pa.concat_batches(output_batches))

    def drain(self, upper_bound: int | None = None) -> Iterator[pa.RecordBatch]:
        while self._waits(upper_bound):
            yield self.pop(upper_bound)

    def _waits(self, upper_bound: int | None) -> bool:
        return bool(self._pages) and (
            upper_bound is None or self.smallest < upper_bound
        )


def _count_before(keys: pa.Array, bound: Key, inclusive: bool) -> int:
    if isinstance(bound, bytes):
        return (bisect.bisect_right if inclusive else bisect.bisect_left)(
            keys, bound, key=lambda key: key.as_py()
        )
    return int(keys.to_numpy().searchsorted(bound, "right" if inclusive else "left"))


def _sort_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    if not pa.types.is_integer(batch["key"].type):
        return batch.take(pc.sort_indices(batch["key"]))
    keys = batch["key"].to_numpy()
    return batch if (keys[:-1] <= keys[1:]).all() else batch.take(stable_argsort(keys))
