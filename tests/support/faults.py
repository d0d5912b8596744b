"""Fault injection for failing a job just before it publishes a release."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tabflow.sources.storage import StoragePath


@contextmanager
def stopped_before_publishing(after=0):
    """Allow ``after`` releases to publish, then fail the job just before it writes the next commit marker."""
    original_create = StoragePath.create
    allowed_releases = iter(range(after))

    def create_or_fail(path, text=""):
        if not text and next(allowed_releases, None) is None:
            raise InterruptedError("stopped on purpose")
        original_create(path, text)

    with patch.object(StoragePath, "create", create_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
