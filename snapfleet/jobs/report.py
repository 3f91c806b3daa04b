"""The info job: write a human-readable report of each server's snapshots."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfleet.keys import SERVER_KEY, SNAPSHOT_KEY
from snapfleet.operators.accounting import snapshot_report
from snapfleet.plans.scratch import pin, qualify_path
from snapfleet.plans.tasks import force_evaluation, reduce_sorted_groups
from snapfleet.sources.fleet import Fleet
from snapfleet.sources.storage import Storage


def write_report(fleet: Fleet, folder: str) -> DataFrame:
    """Write `snapshot_report` as text to `<folder>/<server_id>.txt`, oldest first, and return it."""
    report = pin(snapshot_report(fleet))
    root = qualify_path(fleet.spark, folder)
    storage = Storage()

    def write_server_report(
        server_key: tuple, sections: Iterator[tuple]
    ) -> Iterator[tuple]:
        yield (
            storage.write(
                f"{root}/{server_key[0]}.txt",
                (f"{text}\n".encode() for (text,) in sections),
            ),
        )

    formatted_df = report.fillna(
        "?", ["backup_type", "start_date", "stop_date"]
    ).withColumn("text", _format_snapshot_section())
    sorted_df = formatted_df.repartition(*SERVER_KEY).sortWithinPartitions(
        *SNAPSHOT_KEY
    )
    force_evaluation(
        reduce_sorted_groups(
            sorted_df, write_server_report, SERVER_KEY, ["text"], "n_bytes bigint"
        )
    )
    return report


def _format_snapshot_section() -> Column:
    """Format one snapshot's section, replacing control characters so names and labels cannot inject line breaks."""
    lines = [
        F.format_string("%s  %s", "snapshot_name", "backup_type"),
        F.format_string("ran         %s to %s", "start_date", "stop_date"),
        F.format_string("holds       %s, %s compressed", "raw_text", "gz_text"),
        F.format_string(
            "stores      %s, %s compressed", "repo_raw_text", "repo_gz_text"
        ),
        F.concat(F.lit("reuses      "), "refs_text"),
        F.concat(F.lit("partitions  "), "partitions_text"),
    ]
    return F.concat_ws(
        "\n    ", *(F.regexp_replace(line, r"\p{Cntrl}", "?") for line in lines)
    )
