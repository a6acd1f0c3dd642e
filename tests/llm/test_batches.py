from itertools import count
from threading import Event
from time import sleep

import pyarrow as pa
import pytest

from tickloom.llm.batches import MAX_READ_AHEAD, flat_map, prefetch_batches


def test_flat_map_converts_each_distinct_item_once():
    seen = []

    def split_into_chars(words: pa.Array) -> pa.ListArray:
        seen.extend(words.to_pylist())
        return pa.array(list(map(list, words.to_pylist())))

    lists = pa.array([["skipped"], ["ab", "", "ab"], [], ["c", "ab"]])[1:]
    assert flat_map(lists, split_into_chars).to_pylist() == [
        list("abab"),
        [],
        list("cab"),
    ]
    assert seen == ["ab", "", "c"]


def test_prefetch_reads_ahead_while_consumer_is_blocked_and_propagates_errors():
    drained = Event()

    def generate_batches(error: Exception | None = None):
        yield from range(4)
        drained.set()
        if error:
            raise error

    batches = prefetch_batches(generate_batches(), patience=0.01)
    assert next(batches) == 0 and drained.wait(10) and list(batches) == [1, 2, 3]
    drained.clear()
    batches = prefetch_batches(generate_batches(EOFError()), patience=0.01)
    assert next(batches) == 0 and drained.wait(10)
    with pytest.raises(EOFError):
        list(batches)


def test_prefetch_limits_read_ahead_for_slow_consumer():
    source = count()
    batches = prefetch_batches(source, patience=0.001)
    next(batches)
    sleep(0.3)
    assert 1 < next(source) <= 1 + MAX_READ_AHEAD
