"""Tests for in-place versioned writes: interruptions, retries, concurrent readers and expiry."""

import pytest

from tillsight.sources import storage


def test_existing_directory_cannot_be_claimed_or_discarded(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_owned_dir(spark, str(tmp_path))
    storage.discard(spark, str(tmp_path))
    assert tmp_path.exists()


def ids(df):
    return sorted(row.id for row in df.collect())
