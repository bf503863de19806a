"""Reuse freed memory in a Python worker during a task, and release it when the task finishes."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MAX_REUSED_BLOCK_BYTES = 31 * 2**20


def with_memory_reuse(results: Iterator) -> Iterator:
    """Yield a task's results while reusing freed memory, then release that memory to the OS.

    glibc immediately returns blocks above its mmap threshold to the OS, so every step would have to
    allocate new pages; freeing one large block raises the threshold. Workers outlive their tasks,
    so without the final release each would retain the peak memory of its largest task.
    """
    np.empty(_MAX_REUSED_BLOCK_BYTES, np.uint8)
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
