"""Test helper for tracking the disk usage of intermediate tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from screentally.workspace import Scratch


def track_stored_bytes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list recording the total bytes of unreleased tables after each ``Scratch.store``."""
    original_store = Scratch.store
    files = []
    sizes = []

    def store_and_record_size(scratch, df):
        stored_df = original_store(scratch, df)
        files.extend(
            Path(unquote(urlparse(uri).path)) for uri in stored_df.inputFiles()
        )
        sizes.append(sum(file.stat().st_size for file in files if file.exists()))
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_record_size)
    return sizes
