"""Fixtures for the corpus operator tests."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    """Return the sample corpus directory: 1,000 documents with their pages, labels and benchmark."""
    return data_root / "sf0.01"
