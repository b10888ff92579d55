"""Files read or written by Python tasks, on the stores that Spark uses."""

from __future__ import annotations

from pyarrow import fs

#: Names that Hadoop gives to stores, and those that Arrow knows them by.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> tuple[str, str]:
    """The store of a Hadoop path as an Arrow URI ('' for local files), and the path in it."""
    scheme, found, rest = path.partition("://")
    if not found:
        return "", path.removeprefix("file:")
    if scheme == "file":
        return "", rest
    host, _, inner = rest.partition("/")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}://{host}/", inner


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop path and the path as that file system takes it."""
    uri, inner = arrow_uri(path)
    if not uri:
        return fs.LocalFileSystem(), inner
    store, root = fs.FileSystem.from_uri(uri)
    return store, f"{root.rstrip('/')}/{inner}"
