"""What a Python worker keeps from one task to the next.

Spark reuses its Python workers for all jobs of an application, so whatever a
module stores in one stays there while other operators run in it. Each worker
therefore keeps a single thing at a time, and operators that hold many texts but
keep nothing have it dropped before they begin.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_KEPT: dict[Hashable, Any] = {}


def drop_kept() -> None:
    """Frees what this worker keeps, and the memory that Arrow holds ready."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """What this worker keeps under ``key``; if that is something else or nothing, it is dropped and ``build`` called."""
    if key not in _KEPT:
        drop_kept()
        _KEPT[key] = build()
    return _KEPT[key]
