"""Keeping the memory of reused Python workers small."""

from __future__ import annotations

import ctypes
import functools
import os
from collections.abc import Callable

import pyarrow as pa


def use_one_core() -> None:
    """Keep the tokenizers library from starting a thread for every core: Spark has given each core a task already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def giving_back(work: Callable) -> Callable:
    """Wrap a function over batches so that its worker returns freed memory to the system when a task ends.

    Spark keeps Python workers for later tasks, also of other jobs, and the
    allocators would keep the most that any of these tasks had needed.
    """

    @functools.wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
        if trim:
            trim(0)

    return run
