"""Fault injection helpers for simulating job crashes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def crash(
    owner: object,
    method: str,
    on_call: int = 1,
    when: Callable[..., bool] | None = None,
) -> Iterator[None]:
    """Patch a method to raise on the n-th call whose arguments satisfy ``when``, and assert that the job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if (when is None or when(*args)) and next(call_counter) == on_call:
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(owner, method, inject_fault)
        yield


def crash_between_partitions(spark):
    """Simulate a crash after one table partition has been switched to its new files and before the next."""
    return crash(
        spark,
        "sql",
        on_call=2,
        when=lambda statement, *_: statement.startswith("ALTER TABLE"),
    )
