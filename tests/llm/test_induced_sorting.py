import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from tillcast.llm.external_queue import ExternalPriorityQueue, Workspace
from tillcast.llm.induced_sorting import sort_suffixes, stored_text


def naive_suffix_sort(texts: list[bytes]) -> list[tuple[int, int, int]]:
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)]).tolist()
    suffixes = sorted(
        (
            (text[n:], offset + n)
            for text, offset in zip(texts, offsets)
            for n in range(len(text))
        ),
        reverse=True,
    )
    lcp = [
        0,
        *(
            len(os.path.commonprefix([left[0], right[0]]))
            for left, right in zip(suffixes, suffixes[1:])
        ),
        0,
    ]
    return [(position, lcp[n], lcp[n + 1]) for n, (_, position) in enumerate(suffixes)]


def induced_suffix_sort(
    texts: list[bytes], workspace: Workspace
) -> list[tuple[int, int, int]]:
    text = stored_text(
        [texts[start : start + 3] for start in range(0, len(texts), 3)], workspace
    )
    return [
        tuple(row.values())
        for batch in sort_suffixes(text, workspace)
        for row in batch.to_pylist()
    ]


@settings(deadline=None, max_examples=120)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"c", b"\0", b"\xff", b"abab", b"b" * 19]),
            max_size=25,
        ),
        max_size=7,
    ),
    st.sampled_from([3, 40, 4096]),
)
def test_suffix_order_and_lcp_match_naive_sort(tmp_path_factory, parts, block_rows):
    texts = [b"".join(text) for text in parts]
    with Workspace(
        str(tmp_path_factory.getbasetemp()), 1 << 30, block_rows
    ) as workspace:
        assert induced_suffix_sort(texts, workspace) == naive_suffix_sort(texts)


def test_sort_spills_to_disk_when_shard_exceeds_memory(tmp_path):
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = (
        [generate_text(n % 20, 60 + n, "abcé").encode() for n in range(60)]
        + fibonacci
        + [b"xy" * 200, bytes(range(256))]
    )
    with Workspace(str(tmp_path), memory_bytes=2000, block_rows=2048) as workspace:
        assert induced_suffix_sort(texts, workspace) == naive_suffix_sort(texts)
        assert workspace.spilled_bytes > sum(map(len, texts)) > 15 * 2000
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("memory_bytes", [0, 1 << 30])
def test_queue_order_is_stable_across_interleaved_pushes_and_pops(
    tmp_path, memory_bytes
):
    rng, pending = random.Random(0), []
    with Workspace(str(tmp_path), memory_bytes, block_rows=48) as workspace:
        queue = ExternalPriorityQueue(workspace)
        for step in range(40):
            rows = [
                {"key": rng.randint(-9, 9), "serial": 100 * step + n}
                for n in range(rng.randint(1, 99))
            ]
            queue.push(pa.RecordBatch.from_pylist(rows))
            pending = sorted(pending + rows, key=lambda row: row["key"])
            popped = queue.pop().to_pylist()
            assert popped and popped == pending[: len(popped)]
            pending = pending[len(popped) :]
        assert [row for batch in queue.drain(7) for row in batch.to_pylist()] == [
            row for row in pending if row["key"] < 7
        ]
