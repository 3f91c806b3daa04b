"""Example-based and property-based tests for column expressions and gzip helpers."""

import gzip
import random
import zlib
from datetime import datetime
from fractions import Fraction
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapfleet.functions import compression, ddl, paths, text, times
from snapfleet.functions.names import is_valid_name, build_snapshot_name
from snapfleet.plans.tasks import create_local_df
from tests.fleets import escape, gz
from tests.helpers import collect_tuples


def apply_column_function(spark, function, values, data_type: str = "string") -> dict:
    df = create_local_df(
        spark,
        [(value, "d b", "t") for value in values],
        f"value {data_type}, db_name string, table_name string",
    )
    return dict(
        collect_tuples(df.select("value", function(F.col("value")).alias("result")))
    )


def test_snapshot_name_validation_requires_exact_format(spark):
    valid = [
        build_snapshot_name(datetime(2025, 4, 1, 2, 3, 4), "incr"),
        "99999999_999999P",
    ]
    invalid = [
        "20250401_000000f",
        "20250401_000000F\n",
        " 20250401_000000F",
        "２0250401_000000F",
        "20250401_000000X",
        "",
    ]
    assert apply_column_function(
        spark, is_valid_name, valid + invalid
    ) == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    with pytest.raises(ValueError, match="unknown backup type"):
        build_snapshot_name(datetime(2025, 4, 1), "weekly")


def test_timestamp_parsing_returns_null_for_invalid_values(spark):
    expected = {
        "20240229_235959": datetime(2024, 2, 29, 23, 59, 59),
        "20250309_023000": datetime(2025, 3, 9, 2, 30),
    }
    expected |= dict.fromkeys(
        [
            "20250229_000000",
            "20250301_240000",
            "20250301_235960",
            "00000101_000000",
            "2025-03-01",
            "",
            None,
        ]
    )
    assert apply_column_function(spark, times.real_time, expected) == expected


def test_names_are_escaped_like_url_path_segments(spark):
    names = [*map(chr, range(128)), "a+b c%2B*~", "größen", "計測😀", "%24", ""]
    assert apply_column_function(spark, paths.escaped, names) == {
        name: escape(name) for name in names
    }


@pytest.mark.parametrize(
    ("base", "units"),
    [(1024, "B KiB MiB GiB TiB PiB EiB"), (1000, "B kB MB GB TB PB EB")],
)
def test_format_byte_size_rounds_half_to_even(spark, base, units):
    def format_expected(size: int) -> str:
        power = max(n for n in range(7) if n == 0 or base**n <= size)
        tenths = round(Fraction(size * 10, base**power))
        return (
            f"{tenths // 10}.{tenths % 10} {units.split()[power]}"
            if power
            else f"{size} B"
        )

    rng = random.Random(2)
    boundary_sizes = [
        base**power * quarters // 4 + delta
        for power in range(1, 7)
        for quarters in (4, 5, 7)
        for delta in (-1, 0, 1)
    ]
    sizes = [
        -5000,
        0,
        1050,
        2**63 - 1,
        *boundary_sizes,
        *(rng.getrandbits(bits) for bits in range(1, 63)),
    ]
    assert apply_column_function(
        spark, lambda size: text.format_byte_size(size, base), sizes, "bigint"
    ) == {size: format_expected(size) for size in sizes}


def test_replication_is_removed_from_current_and_legacy_engine_syntax(spark):
    ddl_prefix = "CREATE TABLE t (`😀` Date TTL d) ENGINE = "
    engines = {
        "ReplicatedMergeTree('/p', '{replica}')\n PARTITION BY y ORDER BY d": (
            "MergeTree()\n PARTITION BY y ORDER BY d"
        ),
        "ReplicatedMergeTree('/p', '{replica}', d, (id, d), 8192)": "MergeTree(d,(id,d),8192)",
        "ReplicatedSummingMergeTree('/p', '{replica}')": "MergeTree()",
        "MergeTree(d, (id, d), 8192)": "MergeTree(d, (id, d), 8192)",
    }
    expected = {
        ddl_prefix + before: ddl_prefix + after for before, after in engines.items()
    }
    assert apply_column_function(spark, ddl.without_replication, expected) == expected


def test_restorable_ddl_rewrite_is_idempotent(spark):
    expected = {
        "CREATE TABLE t (c COMMENT 'CREATE TABLE x')": (
            "CREATE TABLE IF NOT EXISTS t (c COMMENT 'CREATE TABLE x')"
        ),
        "ATTACH TABLE t(c)": "CREATE TABLE IF NOT EXISTS `d b`.`t`(c)",
        "ATTACH TABLE `t`\n(c)": "CREATE TABLE IF NOT EXISTS `d b`.`t`\n(c)",
        "ATTACH TABLE t2 (c)": "ATTACH TABLE t2 (c)",
        None: None,
    }
    assert apply_column_function(spark, ddl.restorable, expected) == expected
    assert (
        apply_column_function(
            spark, lambda value: ddl.restorable(ddl.restorable(value)), expected
        )
        == expected
    )


@given(
    members=st.lists(
        st.binary(max_size=40).map(lambda content: content * 9), min_size=1, max_size=3
    ),
    step=st.integers(1, 90),
)
def test_multi_member_gzip_stream_decompresses_in_bounded_chunks(members, step):
    archive = b"".join(
        b"".join(compression.gzip_chunks([member[:5], member[5:]]))
        for member in members
    )
    with patch.object(compression, "CHUNK_BYTES", 7):
        output_chunks = list(
            compression.gunzip_chunks(
                archive[offset : offset + step]
                for offset in range(0, len(archive), step)
            )
        )
    assert b"".join(output_chunks) == b"".join(members) == gzip.decompress(archive)
    assert max(map(len, output_chunks)) <= 7


@given(
    content=st.binary(max_size=60),
    cut=st.integers(1, 100),
    junk=st.binary(min_size=1, max_size=12),
)
def test_gunzip_rejects_truncated_padded_and_non_gzip_input(content, cut, junk):
    for archive in (
        gz(content)[:-cut],
        gz(content) + junk,
        zlib.compress(content),
        None,
    ):
        assert compression.gunzip_bytes(archive) is None
