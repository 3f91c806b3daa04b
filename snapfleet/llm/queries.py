"""Queries that run the corpus operators, given a SparkSession and a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
`embeddings` (vec_id, embedding), `benchmark` (item_id, text) and `preferences` (pair_id, side, turn,
role, text). Each query reads only the tables it needs and processes them in full. Long outputs are
reported as SHA-256 digests so that results can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfleet.llm.byte_bpe import Vocabulary, round_trip
from snapfleet.llm.decontamination import build_contamination_report
from snapfleet.llm.html_extraction import extract_main_text
from snapfleet.llm.jaccard_join import find_near_duplicate_groups
from snapfleet.llm.language_id import fit_language_model, identify_language
from snapfleet.llm.parity_sketch import SimilarityConfig
from snapfleet.llm.periodic_runs import find_runs, summarize_runs
from snapfleet.llm.preferences import format_preferences
from snapfleet.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from snapfleet.llm.simhash import SimHashConfig, fingerprint_to_hex, find_simhash_groups
from snapfleet.llm.spelling import group_variants, extract_word_occurrences
from snapfleet.llm.substring_dedup import remove_repeats
from snapfleet.llm.top_k import quantize, top_k
from snapfleet.llm.warc import index_pages, read_warc, write_warc
from snapfleet.plans.scratch import new_scratch_folder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_multilingual_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from `tokenizer_folder`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary.read(
        f"{tokenizer_folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its tokens and decoded text."""
    tokenized = round_trip(
        read_table(spark, folder, "documents"),
        load_multilingual_vocabulary(tokenizer_folder),
    )
    return tokenized.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    """Return SHA-256 columns for the tokens and decoded text produced by `round_trip`."""
    return [
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credential spans in each document; the counts and `base_sha256` cover pattern matches only."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scan_secrets(
        read_table(spark, folder, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated passages of at least 200 bytes and report what each document loses and retains."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(read_table(spark, folder, "documents"), min_bytes=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbors of each embedding whose ID is divisible by 50, quantized in steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write pages to `output` as WARC with deduplicated payloads, then read back and index them, reporting any `error`."""
    archives = write_warc(
        read_table(spark, folder, "pages"), output or new_scratch_folder(spark, "warc")
    )
    index = index_pages(read_warc(archives))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def preference_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one ChatML prompt and two loss-masked completions for each preference pair."""
    return format_preferences(read_table(spark, folder, "preferences"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds; the other is `held_out`.

    A document with a null ID belongs to no fold, so it is neither used for training nor held out.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = identify_language(docs, fit_language_model(docs.where(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash over three-word shingles and group by a Hamming radius of 3."""
    groups = find_simhash_groups(
        read_table(spark, folder, "documents"), SimHashConfig(shingle_words=3, radius=3)
    )
    return groups.withColumn("fingerprint", fingerprint_to_hex())


def word_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's periodic runs (at least six words and four periods) and its collapsed text."""
    return summarize_runs(
        find_runs(read_table(spark, folder, "documents"), min_periods=4, min_words=6)
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long word in the documents to a much more frequent word at edit distance 1, if any."""
    return group_variants(
        extract_word_occurrences(read_table(spark, folder, "documents"))
    )
