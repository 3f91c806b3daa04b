"""End-to-end tests for the corpus pipeline. All texts and the credential are synthetic."""

import random
from hashlib import sha256

import pytest

import corpus_pipeline
from snapfleet.plans.tasks import create_local_df
from tests.helpers import collect_tuples
from tests.llm.corpora import apply_random_edits, prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = " ".join(prose(random.Random(12), 30))


@pytest.fixture
def corpus_folder(spark, tmp_path) -> str:
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, corpus_folder):
    rng = random.Random(13)
    clean_docs = [prose(rng, 120) for _ in range(6)] + [prose(rng, 40_000)]
    texts = dict(enumerate(map(" ".join, clean_docs)))
    texts[5] += " password=made0up0value"
    texts |= {
        10: None,
        11: "",
        12: "1 2 3",
        13: "計測 計測",
        20: texts[0],
        21: " ".join(apply_random_edits(rng, clean_docs[1], 1)),
    }
    texts[30] = " ".join(
        prose(rng, 90) + BENCHMARK_ITEM.split()[15:] + BENCHMARK_ITEM.split()[:15]
    )
    rows = [
        (n, text, None if n in (2, 13) else "aa", None, None)
        for n, text in texts.items()
    ]
    rows += [rows[3], (None, " ".join(prose(rng, 50)), "aa", "web", 1)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_folder}/documents.parquet"
    )

    tokens_df = corpus_pipeline.run(spark, corpus_folder, f"{corpus_folder}/out")
    stage_dfs = [
        spark.read.parquet(f"{corpus_folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    ids_per_stage = [
        sorted(doc_id or 0 for (doc_id,) in collect_tuples(df, "doc_id"))
        for df in stage_dfs
    ]
    final_ids = [0, *range(7)]
    assert ids_per_stage == [
        sorted([*final_ids, 3, 20, 21, 30]),
        [*final_ids, 30],
        final_ids,
        final_ids,
        final_ids,
    ]
    assert all(df.columns == corpus_pipeline.OUTPUT_COLUMNS for df in stage_dfs[:-1])
    masked = texts[5].replace("made0up0value", "[SECRET]")
    assert (5, masked, "aa", None, len(masked)) in collect_tuples(stage_dfs[3])
    assert (5, sha256(masked.encode()).hexdigest()) in collect_tuples(
        tokens_df, "doc_id", "decoded_sha256"
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 3, 3, 3, 3])),
)
def test_stage_handles_empty_input_and_null_rows(spark, corpus_folder, stage, n_kept):
    assert (
        collect_tuples(stage(spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_folder))
        == []
    )
    rows = [(None,) * 5, (None,) * 5, (1, "", None, None, None)]
    assert (
        len(
            collect_tuples(
                stage(spark, table(spark, rows, DOCUMENTS_SCHEMA), corpus_folder)
            )
        )
        == n_kept
    )
