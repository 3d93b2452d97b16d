"""Files and folders on the cluster's file systems (local, HDFS or object stores)."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyarrow import fs as pafs


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """A handle of the path's file system and the path within it."""
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), os.path.abspath(parsed.path if parsed.scheme else path)
    return pafs.FileSystem.from_uri(path)


def exists(path: str) -> bool:
    fs, own = file_system(path)
    return fs.get_file_info(own).type != pafs.FileType.NotFound


def child_names(folder: str) -> list[str]:
    """Names of what lies directly in the folder, in order; none if there is no such folder."""
    fs, own = file_system(folder)
    found = fs.get_file_info(pafs.FileSelector(own, allow_not_found=True))
    return sorted(f.base_name for f in found)
