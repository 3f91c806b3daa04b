"""Group rare spelling variants under a frequent word at edit distance 1, using asymmetric q-chunks.

For each pair of words, the longer (or equal-length) word is split into two disjoint *chunks*. A
single edit affects only one chunk, so the other is a *gram* of the second word, at the same position
or shifted by one (Qin et al., SIGMOD 2011). Joining chunks to grams produces candidate pairs, which
are then verified.

The join is skewed when many words share a chunk, such as a common prefix. The edit must then be in
the remainder of each word, so the remainders are split and joined recursively until only small
groups remain. Everything runs in Spark SQL and, after the initial count, only on the vocabulary.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfleet.llm.frames import text_or_empty
from snapfleet.plans.joins import lookup_join, never_broadcast, union
from snapfleet.plans.scratch import pin

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_WORD = r"[A-Za-zÀ-ÿ]+"
# A group is verified without further splitting if it averages at most this many candidate pairs per member.
MAX_PARTNERS = 16


def extract_word_occurrences(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return one (`doc_id`, `word`) row per match of `pattern` in `text`, with ASCII letters lowercased.

    Null and empty texts produce no rows, duplicate rows count separately, and other columns are ignored.
    """
    word = F.col("word")
    matches = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(text_or_empty(), F.lit(pattern), 0)).alias(
            "word"
        ),
    )
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowercased = F.when(F.octet_length(word) == F.length(word), F.lower(word))
    return matches.withColumn(
        "word",
        lowercased.otherwise(F.translate(word, ascii_uppercase, ascii_lowercase)),
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    max_partners: int = MAX_PARTNERS,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per `word` with at least `min_length` code points and a count `n` of at least
    `min_count`. `n_near` counts its neighbors: such words that differ by exactly one code point
    insertion, deletion or substitution. The most frequent neighbor (ties go to the first in
    code-point order) is the word's `form` if its count `form_n` is at least `dominance` times `n`;
    otherwise both are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Each input row is one occurrence. Null words and other columns are ignored, there is no maximum
    word length, and empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or forms could lead in a circle"
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Filter on length after materializing, or predicate pushdown would evaluate every occurrence twice.
    words = pin(counts.where(F.col("n") >= min_count)).where(
        F.length("word") >= min_length
    )

    pairs = find_one_edit_pairs(words, max_partners).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    most_frequent = F.min(F.struct(-F.col("other_n"), "other", "other_n")).alias("best")
    neighbors = lookup_join(pairs, words.toDF("other", "other_n"), ["other"]).groupBy(
        "word"
    )
    neighbors = words.join(
        neighbors.agg(F.count("*").alias("n_near"), most_frequent), "word", "left"
    )
    best = F.when(F.col("best.other_n") >= dominance * F.col("n"), F.col("best"))
    variants = neighbors.withColumns(
        {
            "form": best["other"],
            "form_n": best["other_n"],
            "n_near": F.zeroifnull("n_near"),
        }
    )
    variants = pin(variants.drop("best"))

    with_roots = variants.join(_roots(variants), "word", "left").withColumn(
        "root", F.coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(
    words: DataFrame, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Return the unique (`word`, `other`) pairs at edit distance 1, given distinct words.

    `other` is the shorter word or, for equal lengths, the later one in code-point order.
    """
    # `shift` is how much shorter the gram-side word is; `size` is the length of the chunk-side remainder.
    sides = words.selectExpr(
        "word", "stack(4, true, 0, true, 1, false, 0, false, 1) AS (is_chunked, shift)"
    )
    remainders = sides.selectExpr(
        "*", "word AS rest", "length(word) + if(is_chunked, 0, shift) AS size"
    )
    remainders = remainders.withColumn("group", F.xxhash64("size", "shift"))
    leaf_members = []
    while True:
        segments = _split_segments(remainders)
        groups = pin(_find_candidate_groups(segments, max_partners))
        members = pin(lookup_join(segments, groups, ["group"]))
        leaf_members.append(members.where("NOT is_crowded"))
        if groups.where("is_crowded").isEmpty():
            break
        remainders = members.where("is_crowded").drop("is_crowded")

    members = union(*leaf_members)
    chunks = members.where("is_chunked").select("group", "word")
    grams = members.where("NOT is_chunked").select(
        "group", F.col("word").alias("other")
    )
    candidates = chunks.join(never_broadcast(grams), "group").where(
        "length(other) < length(word) OR word < other"
    )
    return (
        candidates.where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "other")
        .distinct()
    )


def _split_segments(remainders: DataFrame) -> DataFrame:
    """Split each remainder into two rows, each with the `group` key of a chunk or gram and the new remainder.

    Of the grams within one position of a chunk, only one needs to be checked: an unedited first
    chunk keeps its position, and an unedited second chunk shifts by the difference in length.
    """
    second_start = "size div 2 - if(is_chunked, 0, shift)"
    segments_expr = f"""stack(2,
        0, left(rest, size div 2), substr(rest, size div 2 + 1), size - size div 2,
        1, substr(rest, {second_start} + 1), left(rest, {second_start}), size div 2
    ) AS (nth, piece, rest, size)"""
    segments = remainders.selectExpr(
        "word", "is_chunked", "shift", "group", segments_expr
    )
    return segments.withColumn("group", F.xxhash64("group", "nth", "piece")).drop(
        "nth", "piece"
    )


def _find_candidate_groups(segments: DataFrame, max_partners: int) -> DataFrame:
    """Return the groups where a chunk matches another word's gram, flagging skewed ones as `is_crowded`.

    Once a single code point remains, every pair in the group is a true match, so splitting cannot help.
    """
    n_chunks = F.count_if("is_chunked")
    n_grams = F.count_if(~F.col("is_chunked"))
    group_stats = segments.groupBy("group").agg(
        (
            n_chunks.cast("double") * n_grams
            - F.count_if(F.expr("is_chunked AND shift = 0"))
        ).alias("n_pairs"),
        F.count("*").alias("n_members"),
        F.max("size").alias("size"),
    )
    is_skewed = (F.col("n_pairs") > max_partners * F.col("n_members")) & (
        F.col("size") > 1
    )
    return group_stats.where("n_pairs > 0").select(
        "group", is_skewed.alias("is_crowded")
    )


def _roots(variants: DataFrame) -> DataFrame:
    """Resolve the `root` of each word that has a form by pointer jumping, doubling the hops on each pass."""
    roots = variants.dropna(subset="form").select("word", F.col("form").alias("root"))
    while True:
        next_hops = pin(
            lookup_join(roots, roots.toDF("root", "further"), ["root"], "left")
        )
        roots = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.dropna(subset="further").isEmpty():
            return roots
