"""Run SQL on live database servers in parallel from the executors."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapfleet.keys import SERVER_KEY, TABLE_KEY
from snapfleet.plans.joins import lookup_join
from snapfleet.plans.scratch import pin
from snapfleet.plans.tasks import flat_map_rows, reduce_sorted_groups, parallelism
from snapfleet.sources.storage import Storage

_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class ServerConnector:
    """Connects executors to the servers in `configs`, a `server_configs` table.

    `connect` opens a DB-API connection to a host name, and `errors` lists the exceptions that client
    raises when a server or statement fails. These are captured in the result's `error` column, so one
    server's failure does not stop the others. Each server's disks are under `<disks>/<server_id>` on `storage`.
    """

    configs: DataFrame
    connect: Callable[[str], Any]
    disks: str
    errors: tuple[type[Exception], ...] = ()
    storage: Storage = field(default_factory=Storage)

    def query(self, statement: str, schema: str) -> DataFrame:
        """Query every server and return rows matching `schema`, with an `error` row for each server that fails."""
        connect = self.connect
        error_types = (OSError, *self.errors)
        storage = self.storage
        null_row = (None,) * len(StructType.fromDDL(schema))

        def query_host(host_name: str) -> Iterator[tuple]:
            try:
                with closing(
                    storage.retrying(lambda: connect(host_name))
                ) as connection:
                    cursor = connection.cursor()
                    cursor.execute(statement)
                    while rows := cursor.fetchmany(_FETCH_SIZE):
                        yield from ((*row, None) for row in rows)
            except error_types as error:
                yield *null_row, str(error)

        hosts = self.configs.select(*SERVER_KEY, "host_name")
        partitioned = hosts.repartition(parallelism(hosts.sparkSession), *SERVER_KEY)
        return pin(
            flat_map_rows(
                partitioned, query_host, ["host_name"], f"{schema}, error string"
            ).drop("host_name")
        )

    def execute(self, statements: DataFrame) -> DataFrame:
        """Execute each table's statements in `step` order, and return each `statement` with any `error`.

        After an error, the table's later steps are skipped. Spark may retry a task, so the
        statements must be idempotent, as restore statements are.
        """
        connect = self.connect
        error_types = (OSError, *self.errors)
        storage = self.storage

        def execute_steps(key: tuple, steps: Iterator[tuple]) -> Iterator[tuple]:
            with ExitStack() as stack:
                cursor = failed_step = None
                for step, statement in steps:
                    if failed_step not in (None, step):
                        yield step, statement, "not run, since an earlier step failed"
                        continue
                    try:
                        if cursor is None:
                            connection = storage.retrying(lambda: connect(key[-1]))
                            cursor = stack.enter_context(closing(connection)).cursor()
                        cursor.execute(statement)
                        yield step, statement, None
                    except error_types as error:
                        failed_step = step
                        yield step, statement, str(error)

        group_keys = [*TABLE_KEY, "host_name"]
        with_hosts = lookup_join(
            statements, self.configs.select(*SERVER_KEY, "host_name"), SERVER_KEY
        )
        partitioned = with_hosts.repartition(
            parallelism(statements.sparkSession), *TABLE_KEY
        )
        ordered = partitioned.sortWithinPartitions(*TABLE_KEY, "step", "statement")
        results = reduce_sorted_groups(
            ordered,
            execute_steps,
            group_keys,
            ["step", "statement"],
            "step int, statement string, error string",
        )
        return pin(results.drop("host_name"))
