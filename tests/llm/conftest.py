"""Fixtures for the LLM corpus tests."""

import pytest

from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def large_data():
    """Return the directory of a sample dataset with enough labelled data to learn rare words."""
    return get_sample_dir("sf0.1")
