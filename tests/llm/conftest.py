"""Fixtures for the corpus tests."""

import pytest

from tallywire.llm import frames


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with broadcast joins, then with the broadcast threshold lowered to use shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
