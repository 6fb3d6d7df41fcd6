"""Fault injection helpers that fail jobs at critical points."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from ordergauge.sources.store import Transaction

INJECTED_FAILURE_MESSAGE = "the job was stopped here"


@contextmanager
def stopped_at_publication(*, after: bool = False, skip: int = 0) -> Iterator[None]:
    """Inject and expect a failure just before or after a transaction with changes commits."""
    publish, intercepted = Transaction.publish, []

    def publish_with_failure(transaction: Transaction) -> None:
        if not transaction.changed:
            return
        if after or len(intercepted) < skip:
            publish(transaction)
        intercepted.append(transaction)
        if len(intercepted) > skip:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(Transaction, "publish", publish_with_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


@contextmanager
def unreadable(paths: Iterable) -> Iterator[None]:
    """Temporarily corrupt the Parquet files at or under ``paths`` so that reading them fails."""
    candidates = [
        f for path in map(Path, paths) for f in (path, *path.rglob("*.parquet"))
    ]
    original_contents = {
        file: file.read_bytes() for file in candidates if file.is_file()
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
