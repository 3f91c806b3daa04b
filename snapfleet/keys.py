"""Key columns for each entity. Names and paths are unique only within a server."""

SERVER_KEY = ["server_id"]
SNAPSHOT_KEY = [*SERVER_KEY, "snapshot_name"]
TABLE_KEY = [*SERVER_KEY, "db_name", "table_name"]
DIRECTORY_KEY = [*TABLE_KEY, "dir_name"]
FILE_KEY = [*TABLE_KEY, "file_name"]
OBJECT_KEY = [*SERVER_KEY, "object_path"]
RUN_KEY = [*SERVER_KEY, "run_id"]

# Keys for a table within a snapshot, and for a file within that table.
SNAPSHOT_TABLE_KEY = [*SNAPSHOT_KEY, "db_name", "table_name"]
MANIFEST_ENTRY_KEY = [*SNAPSHOT_TABLE_KEY, "file_name"]
