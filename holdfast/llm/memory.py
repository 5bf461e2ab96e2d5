"""Helpers to reduce the memory footprint of idle Python workers.

Spark reuses workers between tasks, and allocators retain freed memory. After processing large batches, every worker
on an executor would otherwise hold hundreds of megabytes that the JVM needs for the next stage.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def releasing_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate a batch generator to release freed memory to the operating system once it is exhausted."""

    @wraps(work)
    def wrapper(*args) -> Iterator:
        yield from work(*args)
        release_memory()

    return wrapper


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
