"""Filter a table of long texts by row position without shuffling the texts.

Operators make their selection on narrow rows that carry the `PLACE` columns: a Parquet file and a row
index. The selected positions are packed into 64-row bitmasks and split into batches of bounded size.
Each batch scans only its own range of files and broadcast-joins them with its masks.
"""

from collections.abc import Iterator
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from snapfleet.llm.frames import working_name
from snapfleet.plans.joins import union
from snapfleet.plans.scratch import pin

_FILE, _ROW = PLACE = [working_name("file"), working_name("row")]
# Maximum number of masks per broadcast, covering up to 32 million rows.
WAVE_MASKS = 500_000

_WORD, _BITS, _COUNT = map(working_name, ("word", "bits", "count"))


def with_places(rows: DataFrame) -> DataFrame:
    """Add the `PLACE` columns, which uniquely identify every row, including duplicates.

    The input is materialized first unless each row comes from a distinct Parquet row.
    """
    with suppress(AnalysisException):
        indexed_rows = _with_file_positions(rows)
        n_positions, n_rows = (
            _build_row_bitmasks(indexed_rows.select(PLACE))
            .agg(F.sum(F.bit_count(_BITS)), F.sum(_COUNT))
            .first()
        )
        if n_positions == n_rows:
            return indexed_rows
    return _with_file_positions(pin(rows))


def filter_by_position(indexed_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter the output of `with_places` to the positions in `chosen`, adding any extra columns of `chosen`.

    The extra columns are also broadcast, so they should be small and have low cardinality. Every batch
    except the last is materialized sequentially so that broadcasts do not accumulate.
    """
    masks = pin(
        _build_row_bitmasks(chosen).drop(_COUNT).orderBy(_FILE, _WORD),
        maxRecordsPerFile=WAVE_MASKS,
    )

    def filter_batch(mask_files: list[Row]) -> DataFrame:
        batch_masks = masks.where(
            F.col("_metadata.file_name").isin(
                [mask_file.file_name for mask_file in mask_files]
            )
        )
        bounds = [
            bound
            for mask_file in mask_files
            for bound in (mask_file.first, mask_file.last)
        ] or [0]
        rows = indexed_rows.where(
            F.col(_FILE).between(min(bounds), max(bounds))
        ).withColumn(_WORD, F.shiftright(_ROW, 6))
        is_chosen = F.expr(f"bit_get({_BITS}, int({_ROW} & 63)) = 1")
        return (
            rows.join(F.broadcast(batch_masks), [_FILE, _WORD])
            .where(is_chosen)
            .drop(*PLACE, _WORD, _BITS)
        )

    *earlier_batches, last_batch = _batch_mask_files(masks)
    return union(
        *(pin(filter_batch(batch)) for batch in earlier_batches),
        filter_batch(last_batch),
    )


def _with_file_positions(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    return rows.withColumns(
        {_FILE: F.xxhash64(metadata["file_path"]), _ROW: metadata["row_index"]}
    )


def _build_row_bitmasks(positions: DataFrame) -> DataFrame:
    """Aggregate positions into a bitmask and row count, grouped by file, 64-row block and any extra columns."""
    extra_columns = (name for name in positions.columns if name not in PLACE)
    bits = F.bit_or(F.expr(f"shiftleft(1L, int({_ROW} & 63))")).alias(_BITS)
    return positions.groupBy(
        _FILE, F.shiftright(_ROW, 6).alias(_WORD), *extra_columns
    ).agg(bits, F.count("*").alias(_COUNT))


def _batch_mask_files(masks: DataFrame) -> Iterator[list[Row]]:
    """Yield the materialized mask files in order, in one or more batches of at most `WAVE_MASKS` masks each."""
    file_stats = (
        F.min(_FILE).alias("first"),
        F.max(_FILE).alias("last"),
        F.count("*").alias("n_masks"),
    )
    batch, n_masks = [], 0
    for mask_file in sorted(
        masks.groupBy("_metadata.file_name").agg(*file_stats).collect(),
        key=lambda row: row.first,
    ):
        if n_masks + mask_file.n_masks > WAVE_MASKS:
            yield batch
            batch, n_masks = [], 0
        batch.append(mask_file)
        n_masks += mask_file.n_masks
    yield batch
