import heapq
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import prose
from txnrisk.llm import induced_sort
from txnrisk.llm.induced_sort import sort_suffixes
from txnrisk.llm.spilling import ScratchAllocator, SpillingPriorityQueue


def assert_suffixes_sorted(text, max_lcp, batches):
    positions, lcp = np.concatenate([np.zeros((0, 2), int), *batches]).T.tolist()
    prefixes = sorted(text[start : start + max_lcp] for start in range(len(text)))
    assert sorted(positions) == list(range(len(text)))
    assert [text[start : start + max_lcp] for start in positions] == prefixes
    assert lcp == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@st.composite
def repetitive_texts(draw):
    letters = st.sampled_from(
        draw(st.sampled_from([b"a", b"ab", b"abc", b"\0\xff", bytes(range(256))]))
    )
    segment = st.builds(
        lambda unit, n_repeats: bytes(unit) * n_repeats,
        st.lists(letters, max_size=8),
        st.integers(1, 20),
    )
    return b"".join(
        draw(
            st.lists(
                st.sampled_from(draw(st.lists(segment, min_size=1, max_size=4))),
                max_size=8,
            )
        )
    )


@given(
    repetitive_texts(),
    st.sampled_from([1, 3, 100, 255, 2_000]),
    st.sampled_from([0, 50_000, 1 << 26]),
)
@settings(max_examples=150, deadline=None, derandomize=True)
def test_suffix_and_lcp_arrays_match_comparison_sort(text, max_lcp, memory_bytes):
    chunks = np.array_split(np.frombuffer(text, np.uint8), 3)
    for n_blocks in (0, induced_sort.BLOCKS_IN_MEMORY):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(induced_sort, "BLOCKS_IN_MEMORY", n_blocks)
            assert_suffixes_sorted(
                text,
                max_lcp,
                sort_suffixes(chunks, max_lcp, ScratchAllocator(memory_bytes)),
            )


def test_sort_spills_to_disk_when_memory_budget_is_exceeded():
    passage = prose(random.Random(0), 20_000).encode()
    scratch = ScratchAllocator(1 << 20)
    text, n_sorted = passage + passage[1_000:], 0
    actual = np.zeros((len(text), 2), int)
    tracemalloc.start()
    for rows in sort_suffixes([np.frombuffer(text, np.uint8)], 20, scratch):
        actual[n_sorted : (n_sorted := n_sorted + len(rows))] = rows
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 3 << 20 and scratch.spilled_bytes > 50 << 20
    assert_suffixes_sorted(text, 20, [actual])


@pytest.mark.parametrize("n_keys", [5, 100_000])
def test_spilling_priority_queue_matches_heapq(n_keys):
    rng, scratch, heap, min_key, n_pushed = (
        np.random.default_rng(0),
        ScratchAllocator(64 << 10),
        [],
        0,
        0,
    )
    queue = SpillingPriorityQueue(scratch, n_keys)
    for size in [8_000, *rng.integers(0, 100, 60)]:
        rows = np.stack(
            [rng.integers(min_key, n_keys, size), np.arange(size) + n_pushed], axis=1
        )
        queue.push(rows)
        heap, n_pushed = sorted(heap + rows.tolist()), n_pushed + size
        popped = queue.pop(limit := int(rng.integers(1, 200))).tolist()
        assert popped == [heapq.heappop(heap) for _ in popped]
        min_key = popped[-1][0]
        assert len(popped) == limit or heap[0][0] > min_key
    assert scratch.spilled_bytes > 0
    assert queue.pop(n_pushed).tolist() == sorted(heap) and queue.pop(1) is None
