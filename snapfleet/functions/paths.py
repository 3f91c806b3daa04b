"""Path expressions for the directory layout of a server's disks and repository.

<root>/shadow/<number>/data/<db>/<table>/<directory>/<file>       frozen file
<root>/shadow/<number>/store/<prefix>/<uuid>/<directory>/<file>   frozen file, by table id
<snapshot>/<db>/<table>/<directory>/<file>.gz                     archived file
<snapshot>/<db>/<table>.sql.gz                                    table definition
<root>/data/<db>/<table>/detached/<directory>/<file>              restored file
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfleet.functions.text import null_if_empty

DEFAULT_DISK = "default"

# Characters that are valid in a URL path segment but are escaped by form encoding.
_SEGMENT_SAFE_CHARS = "~$&+=:@"
_FROZEN_FILE_PATTERN = r"(?s)/shadow/[0-9]+/(?:data|store)/[^/]+/[^/]+/(.+)"


def escaped(name: Column | str) -> Column:
    """Percent-encode a database or table name as a single path segment."""
    replacements = {"+": "%20", "*": "%2A"}
    replacements.update({f"%{ord(char):02X}": char for char in _SEGMENT_SAFE_CHARS})
    segment = F.url_encode(name)
    for encoded, replacement in replacements.items():
        segment = F.replace(segment, F.lit(encoded), F.lit(replacement))
    return segment


def percent_decode(text: Column | str) -> Column:
    """Decode a percent-encoded path or name, returning null if the encoding is malformed."""
    text = F.col(text) if isinstance(text, str) else text
    # Decode only when needed: scans evaluate this on the file path for every row, and few paths have escapes.
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def extract_uri_path(uri: Column | str) -> Column:
    """Strip the scheme and authority from a URI, since they have several equivalent forms."""
    return F.regexp_replace(uri, r"\A[^/]*:(//[^/]*)?", "")


def table_dir_columns() -> dict[str, Column]:
    """Return the `db_dir` and `table_dir` columns for a table that is about to be archived."""
    return {"db_dir": escaped("db_name"), "table_dir": escaped("table_name")}


def extract_frozen_file_name(file_path: Column | str = "file_path") -> Column:
    """Extract a frozen file's path relative to its table, or null if it does not match the expected layout."""
    return null_if_empty(F.regexp_extract(file_path, _FROZEN_FILE_PATTERN, 1))


def first_path_segment(path: Column | str) -> Column:
    """Return the text before the first slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", 1)


def extract_data_directory(file_name: str = "file_name") -> Column:
    """Extract a table file's data directory, or null if the file is directly under the table directory."""
    return F.when(F.col(file_name).contains("/"), first_path_segment(file_name))


def file_kind(file_name: Column | str = "file_name") -> Column:
    """Extract the file extension after the last dot, or an empty string if there is none."""
    return F.regexp_extract(file_name, r"\.([^./]*)\z", 1)


def disk_or_default(disk_name: Column | str = "disk_name") -> Column:
    """Return an entry's disk name, falling back to the default disk, which manifests omit."""
    return F.coalesce(null_if_empty(disk_name), F.lit(DEFAULT_DISK))


def non_default_disk(disk_name: Column | str = "disk_name") -> Column:
    """Return an entry's disk name, or null for the default disk."""
    return F.nullif(null_if_empty(disk_name), F.lit(DEFAULT_DISK))


def is_stored_in_own_snapshot() -> Column:
    """Check whether an entry's data is stored in its own snapshot rather than referenced from an older one."""
    return F.col("ref_name").isNull() | (F.col("ref_name") == "")


def holder_name() -> Column:
    """Return the name of the snapshot that stores an entry's data."""
    return F.coalesce(null_if_empty("ref_name"), "snapshot_name")


def archive_path(snapshot: Column | str = "snapshot_name") -> Column:
    """Build the path of a file's archive in `snapshot`."""
    return F.concat(_table_path(snapshot), F.lit("/"), "file_name", F.lit(".gz"))


def definition_path(snapshot: Column | str = "snapshot_name") -> Column:
    """Build the path of a table's definition in `snapshot`."""
    return F.concat(_table_path(snapshot), F.lit(".sql.gz"))


def strip_trailing_slashes(path: Column | str) -> Column:
    """Strip trailing slashes from a directory path so that `/name` can be appended."""
    return F.regexp_replace(path, r"/+\z", "")


def table_restore_path(root_path: Column | str) -> Column:
    """Build the path of a table's `detached` directory, where restored files are staged until attached."""
    table_path = F.concat_ws("/", escaped("db_name"), escaped("table_name"))
    return F.concat(
        strip_trailing_slashes(root_path),
        F.lit("/data/"),
        table_path,
        F.lit("/detached/"),
    )


def _table_path(snapshot: Column | str) -> Column:
    """Build a table's path in `snapshot`, using unescaped names for legacy manifests with no directory names."""
    db_dir = F.coalesce(null_if_empty("db_dir"), "db_name")
    table_dir = F.coalesce(null_if_empty("table_dir"), "table_name")
    return F.concat_ws("/", snapshot, db_dir, table_dir)
