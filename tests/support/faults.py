"""Fault injection helpers for simulating job failures."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from lotkeeper.sources.files import HadoopDirectory


@contextmanager
def stopped_at_commit(number=1, published=False):
    """Inject a failure at the n-th commit and assert that the block raises it.

    The failure occurs just before the commit is published, or just after if ``published`` is true.
    """
    original_publish = HadoopDirectory.publish_text
    commit_counter = count(1)

    def publish_or_fail(directory, name, text):
        should_fail = next(commit_counter) == number
        if published or not should_fail:
            original_publish(directory, name, text)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with (
        patch.object(HadoopDirectory, "publish_text", publish_or_fail),
        pytest.raises(Exception, match="stopped for the test"),
    ):
        yield
