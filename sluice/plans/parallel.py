"""Several tables in flight at once.

Each table's extract or load is a handful of Spark jobs; submitting them from a
few driver threads lets small tables finish while a large one still runs, and
keeps the cluster busy between one table's jobs. Results come back in input
order. On the first failure no further table is started, the ones already
running are allowed to finish, and the failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_TABLES_IN_FLIGHT = 4


def for_each_table(fn: Callable[[T], R], items: Iterable[T], in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> list[R]:
    items = list(items)
    if in_flight <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    results: dict[int, R] = {}
    with ThreadPoolExecutor(max_workers=min(in_flight, len(items)), thread_name_prefix="sluice-table") as pool:
        pending = {}
        queue = list(enumerate(items))
        failure = None
        while queue or pending:
            while queue and len(pending) < in_flight and failure is None:
                idx, item = queue.pop(0)
                pending[pool.submit(fn, item)] = idx
            if not pending:
                break
            done, _ = wait(list(pending), return_when=FIRST_COMPLETED)
            for f in done:
                idx = pending.pop(f)
                if f.exception() is not None:
                    if failure is None or idx < failure[0]:
                        failure = (idx, f.exception())
                else:
                    results[idx] = f.result()
            if failure is not None:
                queue.clear()
        if failure is not None:
            raise failure[1]
    return [results[i] for i in range(len(items))]
