"""Fault injection for testing that interrupted jobs are safe to rerun."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

_MESSAGE = "crash made up for the test"


@contextmanager
def crash_after(owner, name: str):
    """Patch a function to raise after it completes, and assert the block fails with that error."""
    original = getattr(owner, name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError(_MESSAGE)

    with patch.object(owner, name, call_then_raise), pytest.raises(
        Exception, match=_MESSAGE
    ):
        yield
