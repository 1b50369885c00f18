"""Python workers return the memory that they no longer need."""

import re

import numpy as np
import pyarrow as pa

from cinescope.llm.texts import slices


def _megabytes() -> int:
    return int(re.search(r"Pss_Anon:\s+(\d+)", open("/proc/self/smaps_rollup").read())[1]) >> 10


def test_memory_of_freed_arrays_is_returned_after_each_batch():
    batches = slices(iter([pa.RecordBatch.from_pydict({"text": ["a b"]})]))
    next(batches)
    arrays = [np.ones(100_000, np.uint8) for _ in range(2000)]
    last, used = arrays[-1], _megabytes()  # one array that is still in use must not hold on to the others
    del arrays
    assert next(batches, None) is None
    assert used - _megabytes() > 150
    assert last.all()
