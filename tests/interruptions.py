"""Fault injection for simulating a job crash at a chosen point."""

from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(owner, function: str, call: int = 1, after: bool = False):
    """Inject a failure just before (or ``after``) the given call to ``function`` and expect the block to raise it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, function, inject_failure)
        yield
