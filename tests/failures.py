"""Fault injection to simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from coplay.sources import files


@contextmanager
def stopping_at_commit(number: int, published: bool = False):
    """Inject and expect a failure just before the ``number``-th commit (after if ``published``)."""
    original_publish = files.publish_text
    call_counter = count(1)

    def publish_with_failure(*args):
        should_fail = next(call_counter) == number
        if published or not should_fail:
            original_publish(*args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(files, "publish_text", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
