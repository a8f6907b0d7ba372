"""Python workers live on between tasks; what they no longer use should go back to the executor."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system: Arrow's, and the C library's where it can (glibc)."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A generator for ``mapInArrow`` whose worker gives its freed memory back when the task ends."""
    @wraps(task)
    def run(*args) -> Iterator:
        yield from task(*args)
        give_back()
    return run
