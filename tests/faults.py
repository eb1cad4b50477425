"""Fault injection for simulating job failures around table commits."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from cratebook.files import HadoopDirectory


@contextmanager
def stop_at_commit(number: int, *, after: bool) -> Iterator[None]:
    """Make the enclosed job fail just before or after the `number`th commit of a stored table."""
    create_text = HadoopDirectory.create_text
    call_counter = itertools.count(1)

    def create_text_with_fault(*args, **kwargs):
        should_fail = next(call_counter) == number
        if after or not should_fail:
            create_text(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(HadoopDirectory, "create_text", create_text_with_fault):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
