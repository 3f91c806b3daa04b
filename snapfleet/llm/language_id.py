"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word is a lowercased sequence of letters and marks. A word in any language's vocabulary is scored
by its log frequency in each language. An out-of-vocabulary word is scored by the mean over its
longest known n-grams.

Weights for the most frequent words are broadcast. All other words and their n-grams are joined
against the model, so model size is not limited. Weights are stored as sparse maps keyed by language
index, omitting languages that lack the feature.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfleet.functions.batches import python_values
from snapfleet.llm.frames import (
    to_list_array,
    split_batches,
    text_or_empty,
    with_computed_columns,
    working_name,
)
from snapfleet.llm.row_filter import PLACE, filter_by_position, with_places
from snapfleet.llm.words import hash_strings, mix64, split_and_normalize, window_hashes
from snapfleet.plans.joins import lookup_join, union
from snapfleet.plans.scratch import pin, checkpoint_large

UNDETERMINED = "und"
# Maximum number of weights to broadcast. Affects shuffle volume but not results.
MAX_BROADCAST_WEIGHTS = 800_000

# Even with a small corpus, unseen features are assumed to be as rare as in a model with this many rows.
_NOMINAL_ROWS = 20_000_000
_PREDICTION_COLUMN = working_name("verdict")
_TEXT_STATS_SCHEMA = "has_letter boolean, n_words bigint, common array<bigint>, rare array<struct<word: string, count: bigint>>"
_SEPARATOR = r"[^\p{L}\p{M}]+"
_WORD_FEATURE = 0
# Weights are log10 values stored as integer thousandths, so sums are order-independent.
_WEIGHT_SCALE = 1000


def fit_language_model(
    docs: DataFrame, longest_gram: int = 4, max_rows: int | None = None
) -> DataFrame:
    """Fit a model on every `text` with a non-null `lang`.

    The model has columns `lang`, `n` (0 for words), hashed `feature` and `weight`. Texts are counted
    in full, and by default every feature is kept. A weight is the log frequency relative to that of
    an unseen feature, which is assumed to be one tenth of a lower bound on all feature frequencies.

    If `max_rows` is set, that bound is raised so that no corpus can produce more rows, and features
    below it are pruned.
    """
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    words = labelled_docs.toDF("lang", "text").mapInArrow(
        _count_words, "lang string, word string, count bigint"
    )
    words = words.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    features = words.mapInArrow(
        partial(_count_features, longest_gram),
        "lang string, n int, feature bigint, count bigint",
    )
    counts = checkpoint_large(
        features.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count"))
    )
    totals = pin(counts.groupBy("lang", "n").agg(F.sum("count").alias("total")))
    scale = F.lit(
        (_NOMINAL_ROWS if max_rows is None else max_rows) / max(totals.count(), 1)
    )
    if max_rows is None:
        scale = F.greatest(scale, F.max("total").over(Window.partitionBy("n")))
    counts = lookup_join(counts, totals.withColumn("scale", scale), ["lang", "n"])
    scaled_frequency = F.col("count") * F.col("scale") / F.col("total")
    weight = (
        F.round(F.log10(10 * scaled_frequency) * _WEIGHT_SCALE)
        .cast("int")
        .alias("weight")
    )
    return pin(
        counts.where(scaled_frequency >= 1).select("lang", "n", "feature", weight)
    )


def identify_language(
    docs: DataFrame, model: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, based only on each document's full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model is
    empty. Ties resolve to the language that sorts first and score at most 0.5, as do texts with no
    known features. All rows are returned, and other columns pass through, except that existing
    `lang_pred` and `score` columns are overwritten. Empty input returns an empty result. Raises
    `ValueError` if `max_rows` is set and the model exceeds it.
    """
    if max_rows is not None and model.count() > max_rows:
        raise ValueError(
            f"the model has more than {max_rows} rows; fit it with that bound"
        )
    if model.isEmpty():
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    indexed_docs = with_places(docs)
    scored_docs = lookup_join(
        indexed_docs, _predict_languages(indexed_docs, model), PLACE, "left"
    )
    return scored_docs.withColumns(
        {name: F.col(_PREDICTION_COLUMN)[name] for name in ("lang_pred", "score")}
    ).drop(*PLACE, _PREDICTION_COLUMN)


def filter_by_language_score(
    docs: DataFrame, model: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language score exceeds `min_score`, filling a null `lang` with the prediction.

    The result matches filtering on `identify_language`. Text is never shuffled, and a document's rare
    words are looked up only if they could change the outcome. An empty model cannot score anything, so
    in that case only texts without letters are dropped.
    """
    if model.isEmpty():
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    indexed_docs = with_places(docs)
    prediction = F.col(_PREDICTION_COLUMN)
    predictions = _predict_languages(
        indexed_docs,
        model,
        F.col("lang").isNull().alias("is_unlabelled"),
        min_score=min_score,
    )
    label = F.when(F.col("is_unlabelled"), prediction["lang_pred"]).alias(
        _PREDICTION_COLUMN
    )
    filtered_docs = filter_by_position(
        indexed_docs,
        predictions.where(prediction["score"] > min_score).select(*PLACE, label),
    )
    return filtered_docs.withColumn("lang", F.coalesce("lang", prediction)).drop(
        _PREDICTION_COLUMN
    )


def _predict_languages(
    indexed_docs: DataFrame,
    model: DataFrame,
    *extra_cols: Column,
    min_score: float | None = None,
) -> DataFrame:
    """Return checkpointed predictions keyed by row position, passing `extra_cols` through.

    If `min_score` is set, a score above it only guarantees that the exact score is also above it.
    """
    model_stats = F.sort_array(F.collect_set("lang")), F.max("n"), F.max("weight")
    languages, longest_gram, max_weight = model.agg(*model_stats).first()
    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    weights = F.map_from_entries(F.collect_list(F.struct(lang_index, "weight"))).alias(
        "weights"
    )
    features = checkpoint_large(
        model.repartition("feature").groupBy("n", "feature").agg(weights)
    )
    broadcast_weights = indexed_docs.sparkSession.sparkContext.broadcast(
        _collect_common_word_weights(features)
    )

    texts = indexed_docs.select(*PLACE, "text", *extra_cols)
    n_languages = len(languages)
    texts = with_computed_columns(
        texts,
        text_or_empty(),
        lambda: partial(
            _sum_common_word_weights, n_languages, *broadcast_weights.value
        ),
        _TEXT_STATS_SCHEMA,
    )
    if min_score is not None:
        texts = _prune_rare_words(texts, languages, max_weight, min_score)
    texts = pin(texts.drop("text"))
    rare_words = texts.select(*PLACE, F.inline("rare"))
    rare_weights = _compute_word_weights(
        rare_words.select("word").distinct(), features, longest_gram
    )
    totals = texts.drop("rare").join(
        _sum_weights(lookup_join(rare_words, rare_weights, ["word"]), PLACE),
        PLACE,
        "left",
    )
    weights = F.transform(
        "common",
        lambda weight, i: weight + F.zeroifnull(F.try_element_at("weights", i)),
    )
    predictions = totals.withColumn("weights", weights).withColumn(
        _PREDICTION_COLUMN, _prediction_struct(languages)
    )
    return checkpoint_large(
        predictions.drop("has_letter", "n_words", "common", "weights", "n_known")
    )


def _prune_rare_words(
    texts: DataFrame, languages: list[str], max_weight: int, min_score: float
) -> DataFrame:
    """Set `rare` to null for texts whose outcome is already determined by their common words.

    In the worst case, each rare word adds 0 to the top language and `max_weight` to every other one. If
    the top language still ranks first and scores above `min_score`, it does so for any actual weights.
    """
    top_lang_index = F.array_position("common", F.array_max("common")) - 1
    max_rare_total = (
        F.aggregate("rare", F.lit(0).cast("bigint"), lambda acc, x: acc + x["count"])
        * max_weight
    )
    worst_case_weights = F.expr(
        "transform(common, (weight, number) -> weight + if(number = leader, 0, most))"
    )
    bounded = texts.withColumns(
        {"leader": top_lang_index, "most": max_rare_total}
    ).withColumn("weights", worst_case_weights)
    is_top_unchanged = F.array_position("weights", F.array_max("weights")) - 1 == F.col(
        "leader"
    )
    can_prune = is_top_unchanged & (_prediction_struct(languages)["score"] > min_score)
    return bounded.withColumn("rare", F.when(~can_prune, F.col("rare"))).select(
        texts.columns
    )


def _collect_common_word_weights(features: DataFrame) -> list[np.ndarray]:
    """Collect arrays of hash, language index and weight for the most frequent words, sorted by hash."""
    words = features.where(F.col("n") == _WORD_FEATURE).withColumn(
        "top", F.array_max(F.map_values("weights"))
    )
    budget = MAX_BROADCAST_WEIGHTS
    threshold = math.inf
    for top_weight, n_weights in sorted(
        words.groupBy("top").agg(F.sum(F.size("weights"))).collect(), reverse=True
    ):
        if (budget := budget - n_weights) >= 0:
            threshold = top_weight
    table = (
        words.where(F.col("top") >= threshold)
        .select("feature", F.explode("weights"))
        .toArrow()
    )
    return [column.to_numpy() for column in table.sort_by("feature").columns]


def _compute_word_weights(
    words: DataFrame, features: DataFrame, longest_gram: int
) -> DataFrame:
    """Look up `weights` for each `word`, backing off to ever shorter n-grams. Unmatched words are omitted."""
    matches = []
    mean_expr = "if(n_known > 0, transform_values(weights, (language, total) -> int(total DIV n_known)), NULL)"
    for n in (_WORD_FEATURE, *range(longest_gram, 0, -1)):
        word_features = words.mapInArrow(
            partial(_explode_features, n), "word string, feature bigint"
        )
        word_features = lookup_join(
            word_features, features.where(F.col("n") == n), ["feature"], "left"
        )
        if n != _WORD_FEATURE:
            word_features = _sum_weights(
                word_features.withColumn("count", F.lit(1)), ["word"]
            ).withColumn("weights", F.expr(mean_expr))
        word_weights = checkpoint_large(word_features.select("word", "weights"))
        matches.append(word_weights.dropna(subset="weights"))
        words = word_weights.where("weights IS NULL").select("word")
        if words.isEmpty():
            break
    return union(*matches)


def _sum_weights(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Sum `weights` multiplied by `count` per key, and count the rows that have weights as `n_known`.

    The number of rows per key is bounded by the number of letters in one text.
    """
    # Explode after the shuffle, because the maps are much smaller than their exploded entries.
    entries = rows.select(*keys, "count", "weights").repartition(*keys)
    entries = entries.select(
        *keys, "count", F.posexplode_outer("weights").alias("nth", "language", "weight")
    )
    total = F.sum(F.col("count") * F.col("weight")).alias("total")
    sums = entries.groupBy(*keys, "language").agg(
        total, F.count_if(F.col("nth") == 0).alias("n_known")
    )
    weights = F.map_from_entries(
        F.collect_list(
            F.when(F.col("language").isNotNull(), F.struct("language", "total"))
        )
    )
    return sums.groupBy(*keys).agg(
        F.sum("n_known").alias("n_known"), weights.alias("weights")
    )


def _prediction_struct(languages: list[str]) -> Column:
    # Words are not independent, so evidence scales with the square root of the word count. The
    # softmax also includes a baseline language with no known features and weight 0.
    max_weight = F.array_max("weights")
    scale = math.log(10) / _WEIGHT_SCALE / F.sqrt(F.greatest("n_words", F.lit(1)))
    exp_sum = F.aggregate(
        "weights",
        F.lit(0.0),
        lambda acc, weight: acc + F.exp((weight - max_weight) * scale),
    )
    language = F.get(
        F.lit(languages), F.array_position("weights", max_weight).cast("int") - 1
    )
    return F.struct(
        F.when(F.col("has_letter"), language)
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(F.col("has_letter"), 1 / (exp_sum + F.exp(-max_weight * scale)))
        .otherwise(0.0)
        .alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, n_bytes=4 << 20):
        words = split_and_normalize(batch["text"], _SEPARATOR)
        languages = batch["lang"].dictionary_encode()
        lang_indices = np.repeat(
            languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
        )
        pairs, counts = pc.value_counts(
            pa.array(lang_indices << 32 | words.codes)
        ).flatten()
        lang_indices, word_codes = np.divmod(pairs.to_numpy(), 1 << 32)
        columns = [
            languages.dictionary.take(lang_indices),
            words.vocabulary.take(word_codes),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "word", "count"])


def _count_features(
    longest_gram: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word", 256 << 10):
        words = python_values(batch["word"])
        for n in range(longest_gram + 1):
            word_indices, features = _hash_features(words, n)
            counts = pa.table(
                batch.select(["lang", "count"]).take(word_indices)
            ).append_column("feature", [features])
            counts = counts.group_by(["lang", "feature"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = [
                counts["lang"],
                np.full(len(counts), n, np.int32),
                counts["feature"],
                counts["count_sum"],
            ]
            yield from pa.table(columns, ["lang", "n", "feature", "count"]).to_batches()


def _hash_features(words: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole word or character n-gram. Words are space-padded if n > 1."""
    if n == _WORD_FEATURE:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padded = [f" {word} " for word in words] if n > 1 else words
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = window_hashes(mix64(code_points), n).view(np.int64)
    word_indices = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, padded), np.int64, len(padded))
    )
    within_word = np.flatnonzero(word_indices[: len(hashes)] == word_indices[n - 1 :])
    return word_indices[within_word], hashes[within_word]


def _explode_features(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "word", 256 << 10):
        word_indices, features = _hash_features(python_values(batch["word"]), n)
        yield pa.record_batch(
            [batch["word"].take(word_indices), features], ["word", "feature"]
        )


def _sum_common_word_weights(
    n_languages: int,
    features: np.ndarray,
    languages: np.ndarray,
    weights: np.ndarray,
    texts: pa.Array,
) -> list[pa.Array]:
    """Return each text's `has_letter` flag, word count, common-word weight per language and rare-word counts."""
    words = split_and_normalize(texts, _SEPARATOR)
    _, hashes = _hash_features(python_values(words.vocabulary), _WORD_FEATURE)
    starts, ends = (
        np.searchsorted(features, hashes, side) for side in ("left", "right")
    )
    n_words = np.diff(words.offsets).astype(np.int64)
    pairs, counts = np.unique(
        np.repeat(np.arange(len(texts)), n_words) << 32 | words.codes,
        return_counts=True,
    )
    text_indices, word_codes = np.divmod(pairs, 1 << 32)

    n_weights = (ends - starts)[word_codes]
    pair_indices = np.repeat(np.arange(len(pairs)), n_weights)
    weight_indices = (
        np.arange(len(pair_indices))
        + (ends[word_codes] - np.cumsum(n_weights))[pair_indices]
    )
    totals = np.zeros(len(texts) * n_languages, np.int64)
    np.add.at(
        totals,
        text_indices[pair_indices] * n_languages + languages[weight_indices],
        counts[pair_indices] * weights[weight_indices],
    )

    is_rare = n_weights == 0
    rare_words = pa.StructArray.from_arrays(
        [words.vocabulary.take(word_codes[is_rare]), counts[is_rare]], ["word", "count"]
    )
    return [
        pc.match_substring_regex(texts, r"\p{L}"),
        pa.array(n_words),
        to_list_array(list(totals.reshape(len(texts), n_languages)), np.int64),
        pa.ListArray.from_arrays(
            np.searchsorted(text_indices[is_rare], np.arange(len(texts) + 1)),
            rare_words,
        ),
    ]
