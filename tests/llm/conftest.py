from __future__ import annotations

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the directory of a sample with enough labels for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
