"""Quality filtering based on how far a document's character and word distributions diverge from its language.

Each document gets two histograms: one over character classes and one over its language's most common words.
After two base rules on length and repetition, documents are filtered by the Jensen-Shannon distance of each
histogram from a per-language reference, which is estimated from the corpus itself. Only DataFrame functions
are used, and all per-document metrics are computed within the row, so computing them never shuffles the text.
"""

from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    flatten,
    get,
    length,
    lit,
    log2,
    nvl,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from rankshelf.llm.frames import WORD, broadcast_if_small, unique_column_name
from rankshelf.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
# Each class is counted separately. Three more cover lowercase and uncased letters, whitespace, and everything else.
MARKED_CLASSES = (r"\p{Lu}", r"\p{N}", r"[.,;:'\-()’、。，]", "[!?]", SYMBOL_PATTERN)
UNMARKED_PATTERN = r"[\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Removed first: Java matches a plain list of characters much faster than Unicode categories.
ASCII_UNMARKED_PATTERN = f"[{ascii_lowercase} ]+"
HISTOGRAMS = ("char", "word")
BASE_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for each distance (in the range 0 to 1) and for their sum.

    Short texts have more sampling noise, so `noise / sqrt(n_words)` is first subtracted from each distance.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 12
    max_char_distance: float = 0.18
    max_word_distance: float = 0.22
    max_summed_distance: float = 0.22
    noise: float = 1.1
    min_reference_docs: int = 5


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
    key_col: str = "doc_id",
) -> DataFrame:
    """Return quality metrics for each row of `docs`, identified by `key_col`, with a pass/fail flag in `kept`.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate an earlier
    line, and `n_repeat_words` the words covered by repeated word trigrams. A document is `base_failed` if it
    is too short or too repetitive; null and empty texts count as too short. Other documents are kept unless
    `char_distance`, `word_distance` or their sum exceeds its threshold.

    A distance is null, and never causes a rejection, when there is nothing to compare: for texts without
    words, languages with too few documents, and (word distance only) a null language. Keys may be null or
    duplicated. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    docs = docs.select(
        col(key_col).alias("key"),
        struct(col(lang_col).alias("code")).alias("lang"),
        nvl(text_col, lit("")).alias("text"),
    )
    common_words = broadcast_if_small(
        materialize(_find_common_words(docs, rules.common_words))
    )
    profiles = materialize(
        _build_profiles(docs.join(common_words, "lang", "left"), rules)
    )

    # Low-quality documents bias the mean, so re-estimate the references from those accepted in the first pass.
    initial_references = _build_reference_histograms(
        profiles.where("NOT base_failed"), rules
    )
    references = _build_reference_histograms(
        _apply_quality_rules(profiles, initial_references, rules).where("kept"), rules
    )
    results = _apply_quality_rules(profiles, references, rules)
    return results.select(
        col("key").alias(key_col),
        *BASE_METRICS,
        "kept",
        "char_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns. No id column is required."""
    content_hash = struct(
        xxhash64(lang_col, text_col).alias("hash"),
        F.hash(text_col, lang_col).alias("check"),
    )
    key_col = unique_column_name(docs, "content")
    results = evaluate_quality(
        docs.withColumn(key_col, content_hash), rules, text_col, lang_col, key_col
    )
    rejected_keys = broadcast_if_small(
        materialize(results.where("NOT kept").select(key_col).distinct())
    )
    return docs.join(rejected_keys, content_hash == col(key_col), "anti")


def jensen_shannon_distance(distribution: Column, reference: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if identical, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        distribution, reference, lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(aggregate(terms, lit(0.0), lambda acc, term: acc + term)) / 2)


def _split_words() -> Column:
    """Split the text into the matches of `WORD`. Splitting on a literal character is twice as fast as the regex."""
    text = col("text")
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def _find_common_words(docs: DataFrame, top_n: int) -> DataFrame:
    """Return the most frequent alphabetic words per language, case-sensitive, with ties in code point order."""
    counts = (
        docs.select(col("lang.code"), explode(_split_words()).alias("word"))
        .groupBy("code", "word")
        .count()
    )
    # A plain filter would be pushed down below the aggregate and evaluate the regex on every occurrence of a word.
    counts = counts.withColumn(
        "count", when(col("word").rlike(r"\A\p{L}+\z"), col("count"))
    ).dropna()
    rank = row_number().over(Window.partitionBy("code").orderBy(desc("count"), "word"))
    top_words = counts.withColumn("place", rank).where(col("place") <= top_n)
    words_csv = array_join(sort_array(collect_list("word")), ",").alias("common")
    return top_words.groupBy(struct("code").alias("lang")).agg(
        words_csv, F.max("place").alias("n_common")
    )


def _build_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the base metrics and both histograms, using intermediate columns to avoid recomputation."""
    marked_counts = [regexp_count("marked", lit(pattern)) for pattern in MARKED_CLASSES]
    n_words = col("n_words")
    word_chars = col("word_chars")
    metrics = (
        docs.withColumns(
            {
                "words": _split_words(),
                "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
                "marked": regexp_replace(
                    regexp_replace("text", ASCII_UNMARKED_PATTERN, ""),
                    UNMARKED_PATTERN,
                    "",
                ),
                "n_chars": length("text"),
            }
        )
        .withColumns(
            {
                "n_words": size("words").cast("long"),
                "word_chars": length(concat_ws("", "words")).cast("long"),
                "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast(
                    "long"
                ),
                "marked_counts": array(*marked_counts),
                "hits": array_remove(
                    transform("words", lambda word: find_in_set(word, "common")), 0
                ),
                "windows": _sorted_trigrams(col("words")),
            }
        )
        .withColumn("n_repeat_words", _count_repeated_trigram_words(col("windows")))
    )
    other_count = length("marked") - aggregate(
        "marked_counts", lit(0), lambda acc, count: acc + count
    )
    unmarked_counts = array(
        word_chars - length("marked"), col("n_chars") - word_chars, other_count
    )
    word_indices = sequence(lit(1), "n_common")
    common_counts = transform(
        word_indices, lambda index: size("hits") - size(array_remove("hits", index))
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words

    def to_proportions(counts: Column, total_col: str) -> Column:
        return when(
            n_words > 0, transform(counts, lambda count: count / col(total_col))
        )

    return metrics.withColumns(
        {
            "n_symbols": col("marked_counts")[
                MARKED_CLASSES.index(SYMBOL_PATTERN)
            ].cast("long"),
            "base_failed": (n_words < rules.min_words) | is_repetitive,
            "char_shares": to_proportions(
                concat("marked_counts", unmarked_counts), "n_chars"
            ),
            "word_shares": to_proportions(
                concat(common_counts, array(n_words - size("hits"))), "n_words"
            ),
        }
    ).select("key", "lang", *BASE_METRICS, "char_shares", "word_shares")


def _sorted_trigrams(words: Column) -> Column:
    """Return the hash and start index of each word trigram, sorted by hash, or null if there are no trigrams."""

    def trigram_at(start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(trigram_hash.alias("hash"), start.alias("start"))

    return when(
        size(words) >= 3,
        sort_array(transform(sequence(lit(0), size(words) - 3), trigram_at)),
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        return trigram["hash"].isin(
            get(trigrams, index - 1)["hash"], get(trigrams, index + 1)["hash"]
        )

    covered = transform(
        F.filter(trigrams, is_repeated)["start"],
        lambda start: array(start, start + 1, start + 2),
    )
    return coalesce(array_size(array_distinct(flatten(covered))), lit(0)).cast("long")


def _build_reference_histograms(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Average the histograms for each language with enough documents, weighting all documents equally."""

    def mean_histogram(name: str, n_bins: int) -> Column:
        means = array_compact(
            array(*[avg(get(f"{name}_shares", index)) for index in range(n_bins)])
        )
        return when(size(means) > 0, means).alias(f"{name}_reference")

    means = mean_histogram("char", len(MARKED_CLASSES) + 3), mean_histogram(
        "word", rules.common_words + 1
    )
    references = profiles.groupBy("lang").agg(F.count("*").alias("n_docs"), *means)
    return broadcast_if_small(
        materialize(references.where(col("n_docs") >= rules.min_reference_docs))
    )


def _apply_quality_rules(
    profiles: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    distances = {
        f"{name}_distance": jensen_shannon_distance(
            col(f"{name}_shares"), col(f"{name}_reference")
        )
        for name in HISTOGRAMS
    }
    noise_margin = try_divide(lit(rules.noise), sqrt("n_words"))
    char_distance = col("char_distance") - noise_margin
    word_distance = col("word_distance") - noise_margin
    is_outlier = (char_distance > rules.max_char_distance) | (
        word_distance > rules.max_word_distance
    )
    is_outlier |= char_distance + word_distance > rules.max_summed_distance
    passes_rules = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    return (
        profiles.join(references, "lang", "left")
        .withColumns(distances)
        .withColumn("kept", passes_rules)
    )
