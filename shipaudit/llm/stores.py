"""Random access from executors to files in the store that all of them share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style URI, and the path in it."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
