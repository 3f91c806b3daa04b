"""Convert raw documents to training tokens in five stages, saving each stage's output as Parquet.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

`FOLDER` contains `documents.parquet` and `benchmark.parquet`. Each stage reads the full output of
the previous one and ignores columns outside `OUTPUT_COLUMNS`. Null ids, languages and sources pass
through, texts are never truncated, and empty input produces empty output. The first stage drops
texts that tie between two languages, and the second deduplicates repeated rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.llm.byte_bpe import round_trip
from snapfleet.llm.decontamination import drop_contaminated
from snapfleet.llm.jaccard_join import drop_near_duplicates
from snapfleet.llm.language_id import fit_language_model, filter_by_language_score
from snapfleet.llm.parity_sketch import SimilarityConfig
from snapfleet.llm.queries import (
    load_multilingual_vocabulary,
    read_table,
    token_digests,
)
from snapfleet.llm.secret_scan import redact_secrets
from snapfleet.plans.scratch import qualify_path, save, new_scratch_folder
from snapfleet.session import session_builder

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not clearly match a labelled language."""
    docs = docs.select(OUTPUT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(
        docs.select(OUTPUT_COLUMNS), SimilarityConfig(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(
        docs.select(OUTPUT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`, without dropping any documents."""
    return redact_secrets(docs.select(OUTPUT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ids (none for null text), with digests of the ids and decoded text."""
    encoded = round_trip(docs.select(OUTPUT_COLUMNS), load_multilingual_vocabulary())
    return encoded.select(
        "doc_id", "n_tokens", *token_digests(), "lang", "source", "tokens"
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, saving each result by stage name in a new `output_dir`."""
    output_dir = (
        qualify_path(spark, output_dir)
        if output_dir
        else new_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "folder", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    arguments = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        arguments.folder,
        arguments.output,
    )
