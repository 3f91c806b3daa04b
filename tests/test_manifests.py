"""Tests for JSON manifest import and export, and for the text report."""

import gzip
import json
from pathlib import Path

from snapfleet import queries
from snapfleet.operators.legacy import manifest_counter_audit
from tests.helpers import read_folder_files, collect_tuples


def test_writes_text_report_per_server_sorted_by_snapshot_name(
    spark, hostile_folder, tmp_path
):
    report_rows = collect_tuples(
        queries.snapshot_report(spark, hostile_folder, str(tmp_path)),
        "server_id",
        "snapshot_name",
    )
    reports_by_server = {
        int(Path(name).stem): text.decode()
        for name, text in read_folder_files(tmp_path).items()
    }
    headings = [
        (server_id, line[:16])
        for server_id in sorted(reports_by_server)
        for line in reports_by_server[server_id].splitlines()
        if line[0] != " "
    ]
    assert headings == sorted(report_rows)
    assert all("\n    holds       " in text for text in reports_by_server.values())
    assert any("\n    reuses      2025" in text for text in reports_by_server.values())
