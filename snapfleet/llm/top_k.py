"""Exact maximum inner product search, with one KD-tree per shard.

Shards are searched in batches of increasing size, called *waves*. Each query uses its k-th best
result from earlier waves as a threshold, so a shard can prune bounding boxes immediately and return
only better results. Because rows are hash-partitioned into shards, a wave adds about
`k * (WAVE_GROWTH - 1)` hits per query, regardless of its number of shards.

Scores may overflow a long, so they are ranked and passed on in an order-preserving binary encoding.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.llm.kd_tree import NO_SCORE, KdTree
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.scratch import pin, checkpoint_large
from snapfleet.plans.tasks import create_local_df, parallelism

# Maximum vector components per shard or query block (64 MiB as longs). Every block is paired with
# every shard, so larger sizes mean fewer copies of each vector are shuffled.
MAX_COMPONENTS = 8 << 20
# Each wave multiplies the total number of searched shards by this factor.
WAVE_GROWTH = 8

# Per-row memory overhead excluding the vector, measured in components.
_ROW_OVERHEAD = 8
_QUERIES_PER_TRAVERSAL = 2048
_HIT_COLUMNS = ["query_row", "query_id", "vec_id", "score", "exact"]
_HIT_SCHEMA = (
    "query_row bigint, query_id bigint, vec_id bigint, score bigint, exact binary"
)


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by `scale` and round down, returning doubles. Non-finite values become null."""

    def safe_floor(x: Column) -> Column:
        """Round down, skipping large doubles: they are already integral and `floor` would clamp them to a long."""
        return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).when(
            F.abs(x) < math.inf, x
        )

    return F.transform(vector, lambda x: safe_floor(x.cast("double") * scale))


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    is_candidate: Column | None = None,
    shard_rows: int | None = None,
    block_queries: int | None = None,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    `vectors` has a `vec_id` and an integer-valued `vector`. All rows are candidates unless excluded
    by `is_candidate`, but a row never matches itself; duplicate rows are separate queries and
    candidates. Ties go to the smaller `vec_id`. Shorter vectors are zero-padded. A row is skipped
    if its ID or vector is null, or if any component is null or non-finite. A pair whose score
    overflows a long keeps its exact rank but has a null `score`. Other columns are ignored, and
    the result is empty if there are no queries or no candidates.

    A task holds at most one shard of about `shard_rows` rows and one block of about `block_queries`
    queries. By default each has up to `MAX_COMPONENTS` components, or fewer to keep all cores busy.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_floating = vectors.select("vector").dtypes[0][1] in (
        "array<float>",
        "array<double>",
    )
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("vec_id").cast("bigint"),
        F.col("vector").cast("array<double>" if is_floating else "array<bigint>"),
        is_query.alias("is_query"),
        (F.lit(True) if is_candidate is None else is_candidate).alias("is_candidate"),
    )
    # Filter after assigning row IDs so that Spark does not evaluate a computed vector twice.
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    rows = pin(rows.where(F.col("vec_id").isNotNull() & is_finite))
    counts = map(F.count_if, ("is_query", "is_candidate"))
    n_queries, n_candidates, n_dims = rows.agg(
        *counts, F.zeroifnull(F.max(F.size("vector")))
    ).first()
    n_cores = parallelism(rows.sparkSession)
    max_rows = math.ceil(MAX_COMPONENTS / (n_dims + _ROW_OVERHEAD))
    n_shards = math.ceil(
        n_candidates / (shard_rows or min(max_rows, n_candidates // n_cores + 1))
    )
    shard = F.pmod(F.xxhash64("row_id"), F.lit(n_shards))
    queries = rows.where("is_query")
    candidates = rows.where("is_candidate").withColumn("shard", shard)

    top_hits = create_local_df(rows.sparkSession, [], f"{_HIT_SCHEMA}, rank int")
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("exact"), "vec_id")
    )
    for wave in _shard_batches(n_shards):
        thresholds = top_hits.where(F.col("rank") == k).selectExpr(
            "query_row AS row_id", "exact AS floor", "vec_id AS floor_id"
        )
        n_blocks = math.ceil(
            max(n_queries / (block_queries or max_rows), n_cores // len(wave), 1)
        )
        hits = _search(
            lookup_join(queries, thresholds, ["row_id"], "left"),
            candidates,
            k,
            wave,
            n_blocks,
        )
        top_hits = checkpoint_large(
            hits.union(top_hits.select(_HIT_COLUMNS))
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _shard_batches(n_shards: int) -> Iterator[range]:
    """Yield the range of shard IDs for each wave, starting with a single shard."""
    start = 0
    while start < n_shards:
        end = min(max(start * WAVE_GROWTH, 1), n_shards)
        yield range(start, end)
        start = end


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, wave: range, n_blocks: int
) -> DataFrame:
    """Search each shard in a wave for hits that outrank the query's threshold (`floor`, `floor_id`).

    Each task processes one `cell`: a shard paired with a query block.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        block = cell.filter(cell["is_query"])
        shard = cell.filter(pc.invert(cell["is_query"])).sort_by("vec_id")
        *ids, scores = np.hstack(
            [np.empty((4, 0), object), *_search_shard(k, block, shard)]
        ).tolist()
        scores = list(map(int, scores))
        long_columns = (
            *ids,
            [score if -(2**63) <= score < 2**63 else None for score in scores],
        )
        encoded_scores = pa.array(map(_encode_score, scores), pa.binary())
        return pa.table(
            [
                *(pa.array(values, pa.int64()) for values in long_columns),
                encoded_scores,
            ],
            _HIT_COLUMNS,
        )

    columns = ["row_id", "vec_id", "vector"]
    block_id = F.pmod(F.hash("row_id"), F.lit(n_blocks))
    query_rows = queries.select(
        *columns,
        _explode_range(wave).alias("shard"),
        block_id.alias("block"),
        "floor",
        "floor_id",
    )
    candidate_rows = candidates.where(F.col("shard").between(wave[0], wave[-1]))
    candidate_rows = candidate_rows.select(
        *columns, "shard", _explode_range(range(n_blocks)).alias("block")
    )
    cells = union(
        query_rows.withColumn("is_query", F.lit(True)),
        candidate_rows.withColumn("is_query", F.lit(False)),
    )
    cells = cells.withColumn(
        "cell", ((F.col("shard") - wave[0]) * n_blocks + F.col("block")).cast("int")
    )
    return (
        cells.repartitionById(len(wave) * n_blocks, "cell")
        .groupBy("cell")
        .applyInArrow(search_cell, _HIT_SCHEMA)
    )


def _search_shard(k: int, block: pa.Table, shard: pa.Table) -> Iterator[np.ndarray]:
    if not len(block) or not len(shard):
        return
    n_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (block, shard)
        ),
    )
    tree = KdTree(_to_matrix(shard["vector"], n_dims))
    ids = shard["vec_id"].to_numpy()
    for start in range(0, len(block), _QUERIES_PER_TRAVERSAL):
        batch = block.slice(start, _QUERIES_PER_TRAVERSAL)
        thresholds = np.array(
            [_decode_score(encoded) for encoded in batch["floor"].to_pylist()], object
        )
        self_indices = (
            pc.index_in(batch["row_id"], shard["row_id"]).fill_null(-1).to_numpy()
        )
        scores, rows = tree.search(
            _to_matrix(batch["vector"], n_dims), k, thresholds, self_indices
        )
        # Break ties by ID, or duplicates of a common vector would tie with the threshold in every shard.
        beats_threshold = (scores > thresholds[:, None]) | (
            ids[rows] < batch["floor_id"].fill_null(0).to_numpy()[:, None]
        )
        hit_indices = np.nonzero((scores > NO_SCORE) & beats_threshold)
        query_keys = (
            batch[name].to_numpy()[hit_indices[0]] for name in ("row_id", "vec_id")
        )
        yield np.array(
            [*query_keys, ids[rows[hit_indices]], scores[hit_indices]], object
        )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims), components.dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def _encode_score(score: int) -> bytes:
    """Encode a score as sortable bytes, with a two-byte length prefix that counts down for negative scores."""
    n_bytes = score.bit_length() // 8 + 1
    return (0x8000 + (-n_bytes if score < 0 else n_bytes)).to_bytes(2) + score.to_bytes(
        n_bytes, signed=True
    )


def _decode_score(encoded: bytes | None) -> int | float:
    return NO_SCORE if encoded is None else int.from_bytes(encoded[2:], signed=True)
