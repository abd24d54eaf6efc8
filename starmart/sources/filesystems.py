"""Opening files from tasks by the paths that Spark gives them."""

from __future__ import annotations

import pyarrow as pa
from pyarrow import fs

#: Hadoop's names of schemes that Arrow knows by another one.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def arrow_uri(path: str) -> str:
    """``path`` under the scheme by which Arrow knows its storage."""
    scheme, colon, rest = path.partition("://")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def open_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for ``path``, and the path within it."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def arrow_reads(path: str) -> bool:
    """Whether Arrow has a file system for ``path``; Spark reads from more kinds of storage."""
    try:
        return open_file_system(path) is not None
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
        return False
