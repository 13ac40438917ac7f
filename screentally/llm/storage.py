"""Access to shared storage from Python tasks."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    scheme = urlsplit(uri).scheme
    location = uri.removeprefix(f"{scheme}:")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), location.removeprefix("//")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{location}")
