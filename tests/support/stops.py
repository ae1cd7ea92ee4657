"""Fault injection that simulates a node failure at a chosen step of a job."""

from contextlib import contextmanager

import pytest


@contextmanager
def stopping_at(target, attr_name, after=False):
    """Inject a failure before or after ``target.<attr_name>`` runs and expect the block to raise it."""
    original = getattr(target, attr_name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, attr_name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
