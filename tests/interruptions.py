"""Fault injection that simulates a job crashing at a chosen write."""

from contextlib import contextmanager
from itertools import count

import pytest

from ledgerhound.sources.outputs import Output


@contextmanager
def stopped_at(name: str, write: int = 1, after: bool = False):
    """Inject a failure at a write to a location ending in ``name`` and expect the block to raise.

    ``write`` selects the matching write, counting from 1. The failure occurs just before that
    write, or just after it if ``after`` is set.
    """
    original_publish = Output.publish
    write_counter = count(1)

    def failing_publish(output, *args):
        if not (output.location.endswith(name) and next(write_counter) == write):
            return original_publish(output, *args)
        if after:
            original_publish(output, *args)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Output, "publish", failing_publish)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
