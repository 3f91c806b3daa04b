"""Path and URI helpers with Hadoop semantics: `%`, `?` and `#` are literal characters."""

import errno
import os
import posixpath
import re

_URI_PATTERN = re.compile(
    r"(?s)(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(?=/|\Z))?(.*)"
)


def split_uri(uri: str) -> tuple[str, str, str]:
    """Split a URI into scheme, authority and path; the first two are empty for a bare path."""
    return _URI_PATTERN.fullmatch(uri).groups("")


def has_scheme(uri: str) -> bool:
    """Return whether the string is a URI with a scheme rather than a bare path."""
    return split_uri(uri)[0] != ""


def to_absolute_uri(uri: str) -> str:
    """Return a directory's URI or absolute path, without a trailing slash."""
    return uri.rstrip("/") if has_scheme(uri) else os.path.abspath(uri)


def resolve_path(root: str, path: str) -> str:
    """Resolve a relative path against `root`, leaving URIs and absolute paths unchanged."""
    return path if has_scheme(path) or path.startswith("/") else f"{root}/{path}"


def uri_path(uri: str) -> str:
    """Return the normalised path component of a URI."""
    return posixpath.normpath(split_uri(uri)[2])


def normalise_uri(uri: str) -> str:
    """Normalise the path component of a URI or bare path to match what Hadoop reports."""
    scheme, authority, _ = split_uri(uri)
    return f"{scheme}://{authority}{uri_path(uri)}" if scheme else uri_path(uri)


def safe_join(root: str, path: str) -> str:
    """Join `path` to `root`, rejecting path traversal because paths come from manifests."""
    if ".." in path.split("/") or "\0" in path:
        raise PermissionError(errno.EPERM, "the path would leave its folder", path)
    return f"{root}/{path.lstrip('/')}"
