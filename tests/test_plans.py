"""Test query plans for correctness against brute-force results and for expected execution cost."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from snapfleet import Repository, queries
from snapfleet.plans import graph, joins, similarity, tasks
from snapfleet.plans.intervals import find_overlapping_pairs
from snapfleet.plans.tasks import create_local_df
from snapfleet.sources import packs
from tests.fleets import NOW
from tests.helpers import operator_input_columns, collect_rows, collect_tuples

LINKS_SCHEMA = "server_id bigint, node string, next_node string"
SEEDS_SCHEMA = "server_id bigint, node string, tag string"


def get_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def get_exchange_columns(plan: str) -> set[str]:
    return operator_input_columns(plan, "Exchange|BroadcastExchange")


def compute_expected_labels(
    edges: list[tuple], seeds: list[tuple], prefer: str
) -> list[tuple]:
    rank = {
        "nearest": lambda origin, hops: (hops, origin),
        "oldest": lambda origin, hops: origin,
        "newest": lambda origin, hops: -int(origin),
    }[prefer]
    candidate_labels = {}
    for server_id, origin, tag in seeds:
        hops, frontier, visited = 0, {origin}, set()
        while frontier:
            for node in frontier:
                candidate_labels.setdefault((server_id, node, tag), []).append(
                    (origin, hops)
                )
            visited |= frontier
            hops, frontier = (
                hops + 1,
                {
                    dst
                    for edge_server_id, src, dst in edges
                    if edge_server_id == server_id and src in frontier
                }
                - visited,
            )
    return sorted(
        (
            (*key, *min(labels, key=lambda label: rank(*label)))
            for key, labels in candidate_labels.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize("prefer", ["nearest", "oldest", "newest"])
def test_reach_matches_brute_force_on_small_and_large_graphs(
    spark, monkeypatch, prefer
):
    rng, edges, seeds = random.Random(3), [], []
    for server_id, n_nodes in enumerate([1, 6, 8, 40, 60]):
        nodes = [f"{n:03d}" for n in range(n_nodes)]
        edges += [
            (server_id, rng.choice(nodes), rng.choice(nodes))
            for _ in range(n_nodes * 3 // 2)
        ]
        seeds += [(server_id, rng.choice(nodes), rng.choice("ab")) for _ in range(6)]
    monkeypatch.setattr(graph, "MAX_TASK_STEPS", 50)
    labels_df = graph.reach(
        create_local_df(spark, edges, LINKS_SCHEMA),
        create_local_df(spark, seeds, SEEDS_SCHEMA),
        prefer,
    )
    assert collect_tuples(labels_df) == compute_expected_labels(edges, seeds, prefer)


def test_reach_converges_in_few_iterations_on_long_chains(spark, monkeypatch):
    iterations, original_doubled = [], graph._doubled
    monkeypatch.setattr(graph, "MAX_TASK_STEPS", 0)
    monkeypatch.setattr(
        graph,
        "_doubled",
        lambda shortcuts: (iterations.append(1), original_doubled(shortcuts))[1],
    )
    linear_chain = [(n, n + 1) for n in range(500)]
    topologies = [
        linear_chain,
        linear_chain + [(n, n + 1000) for n in range(500)],
        linear_chain + [(n, n + 3) for n in range(498)],
        linear_chain + [(500, 1500)] + [(n + 1, n) for n in range(1000, 1500)],
    ]
    edges = [
        (server_id, f"{src:04d}", f"{dst:04d}")
        for server_id, topology in enumerate(topologies)
        for src, dst in topology
    ]
    seeds = [(server_id, "0000", "gone") for server_id in range(len(topologies))]
    labels_df = graph.reach(
        create_local_df(spark, edges, LINKS_SCHEMA),
        create_local_df(spark, seeds, SEEDS_SCHEMA),
    )
    assert collect_tuples(labels_df) == compute_expected_labels(edges, seeds, "nearest")
    assert len(iterations) < 25


def test_finds_overlapping_intervals_of_widely_varying_lengths(spark):
    rng = random.Random(4)
    starts = [rng.randint(-3000, 3000) for _ in range(300)]
    intervals = sorted(
        (start, start + rng.choice([1, 2, 3, 16, 17, 255, 10**11]), n)
        for n, start in enumerate(starts)
    )
    intervals_df = create_local_df(
        spark,
        [(1, interval) for interval in intervals],
        "key int, span struct<start: bigint, stop: bigint, id: int>",
    )
    expected = sorted(
        (a[2], b[2]) for a, b in combinations(intervals, 2) if b[0] < a[1]
    )
    assert (
        sorted(
            collect_tuples(
                find_overlapping_pairs(intervals_df, ["key"]).selectExpr(
                    "earlier.id AS a", "later.id AS b"
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_sets_match_exact_jaccard_similarity(spark, monkeypatch, threshold):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 2)
    rng = random.Random(6)
    sets = [
        {0, *(int(rng.paretovariate(0.4)) % 60 for _ in range(rng.randint(0, 14)))}
        for _ in range(150)
    ]
    memberships_df = create_local_df(
        spark,
        [(n, element) for n, elements in enumerate(sets) for element in elements],
        "owner int, element int",
    )
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    assert sorted(
        collect_tuples(similarity.find_similar_sets(memberships_df, threshold))
    ) == [pair for pair in pairs if pair[2] >= threshold]


def test_element_shared_by_all_sets_generates_no_candidate_pairs(spark, monkeypatch):
    candidates = []
    original_scored = similarity._scored
    monkeypatch.setattr(
        similarity,
        "_scored",
        lambda pairs, shared: (
            candidates.append(pairs),
            original_scored(pairs, shared),
        )[1],
    )
    memberships_df = spark.range(20_000).selectExpr(
        "id AS owner", "explode(array(-1, id)) AS element"
    )
    assert similarity.find_similar_sets(memberships_df, 0.5).isEmpty()
    assert candidates[0].isEmpty()


def test_lookup_join_splits_skewed_key_between_two_aggregations(spark, capsys):
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "adaptive.advisoryPartitionSizeInBytes": 1000,
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS value"
    )
    joined_df = (
        joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    assert len(joined_df.collect()) == 60_001
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_lookup_join_never_broadcasts_left_side_even_when_small(spark, capsys):
    left_df = spark.range(10).withColumn("own", F.col("id") * 2)
    lookup_df = spark.range(5, 5000).withColumn("other", -F.col("id"))
    joined_df = joins.lookup_join(left_df, lookup_df, ["id"])
    assert {"own", "other"} & get_exchange_columns(
        get_query_plan(joined_df, capsys)
    ) == {"other"}
    assert collect_tuples(joined_df) == [(n, 2 * n, -n) for n in range(5, 10)]


def test_block_join_distributes_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 50)
    left_df, right_df = (
        spark.range(n).selectExpr("0 AS key", f"id AS {name}")
        for name, n in (("a", 900), ("b", 500))
    )
    pairs_df = joins.block_join(left_df, right_df, ["key"])
    rows_per_task = [
        n
        for (n,) in collect_tuples(
            pairs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(rows_per_task) == pairs_df.distinct().count() == 900 * 500
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


def test_opens_only_packs_containing_requested_objects(spark, tmp_path, monkeypatch):
    class RecordingStorage(packs.Storage):
        def open(self, uri):
            with (tmp_path / "opened").open("a") as log:
                log.write(f"{uri}\n")
            return super().open(uri)

    monkeypatch.setattr(packs, "Storage", RecordingStorage)
    repository = Repository(spark, f"file:{tmp_path}//packs 100% ü+")
    key_columns = (
        "id AS server_id",
        "string(id) AS object_path",
        "string(id) AS snapshot_name",
    )
    archives_df = spark.range(12).selectExpr(
        *key_columns, "binary(string(id)) AS payload"
    )
    repository.add_archives(archives_df, archives_df, NOW)
    requested_payloads = (
        repository.objects()
        .among(spark.range(5, 8).toDF("server_id"), ["server_id"])
        .payloads()
    )
    ((rows, files),) = requested_payloads.run(
        lambda df: (collect_tuples(df, "server_id", "payload"), df.inputFiles())
    )
    assert rows == [(n, b"%d" % n) for n in range(5, 8)]
    assert sorted(re.findall(r"/server=(\d+)/", (tmp_path / "opened").read_text())) == [
        "5",
        "6",
        "7",
    ]
    assert re.findall(r"/server=(\d+)/", " ".join(files)) == []


def test_transfers_are_repartitioned_by_byte_size(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_BYTES", 10**10)
    files_df = spark.range(5000).selectExpr("string(id) AS path", "100000000 AS size")
    assert (
        tasks.repartition_for_transfer(files_df, "size", "path")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 51
    )


@pytest.mark.parametrize(
    "name",
    [
        "file_checksums",
        "freeze_consistency",
        "delta_estimate",
        "verify_checksums",
        "verify_definitions",
        "last_restorable_copy",
        "orphan_archives",
        "definition_changes",
    ],
)
def test_queries_do_not_shuffle_or_broadcast_payloads(
    spark, hostile_folder, capsys, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(getattr(queries, name)(session, hostile_folder), capsys)
    assert "server_id" in get_exchange_columns(
        plan
    ) and "payload" not in get_exchange_columns(plan)
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) <= 1


@pytest.mark.parametrize(
    "name",
    [
        "backup_full",
        "backup_resume",
        "archive_write",
        "archive_extract",
        "sampled_scrub",
        "stream_continuous_backup",
    ],
)
def test_job_steps_do_not_shuffle_or_broadcast_payloads(
    spark, hostile_folder, tmp_path, monkeypatch, capsys, name
):
    session = spark.newSession()
    df_class = type(spark.range(0))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain_and_create_writer(df):
        df.explain("formatted")
        return DataFrameWriter(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_create_writer))
    for _ in range(2 if name == "archive_extract" else 1):
        result_df = getattr(queries, name)(session, hostile_folder, str(tmp_path))
    result_df.explain("formatted")
    exchange_columns = get_exchange_columns(capsys.readouterr().out)
    # archive_write has no join on addresses, so it exchanges them only as an aggregate and as bitmasks.
    address_column = "bits" if name == "archive_write" else "address"
    assert (
        collect_rows(result_df)
        and address_column in exchange_columns
        and "payload" not in exchange_columns
    )
