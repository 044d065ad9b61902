"""Quality rules that compare each document with reference distributions for its language.

Each document gets two histograms: one over a few character classes, and one over the most common
words of its language. Their Jensen-Shannon distances from the language's reference separate prose
from tables, keyword lists and all-caps text. The references are computed from the corpus itself.

Only built-in Spark functions are used, and texts are scanned but never shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rubricate.functions.rows import let
from rubricate.llm.texts import WORD
from rubricate.operators.skew import lookup
from rubricate.storage.scratch import ScratchDirectory, materialize, releasing_shuffles

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Lowercase and caseless letters, whitespace, uppercase letters, sentence punctuation, digits and
# markup symbols. All other characters fall into an implicit final class.
_CLASSES = [
    r"[a-z\p{Ll}\p{Lo}\p{M}]",
    r"[\x20\x09-\x0D]",
    r"\p{L}",
    r"""[.,;:'"()\-]""",
    r"\p{N}",
    r"[#*$%&|<>]",
]
_SPACES, _SYMBOLS = 1, 5
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class Rules:
    """Thresholds for the two distances (between 0 and 1), and minimum sample sizes.

    The character check requires at least ``min_chars`` characters and the word check at least
    ``min_words`` words. Each threshold is widened by the sampling noise expected at the document's
    length. A language needs ``min_reference_docs`` distinct documents to have a reference.
    """

    max_char_distance: float = 0.2
    max_word_distance: float = 0.26
    min_chars: int = 100
    min_words: int = 50
    common_words: int = 16
    min_reference_docs: int = 5


def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return counts, distances and pass/fail flags per row of ``doc_id``, ``text`` and ``lang``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts the words covered by a repeated 5-gram.
    ``base_failed`` is true for documents with under 10 words, including null and empty texts, or
    with over 20% repeated words.

    If the language is null or has no reference, the word check is skipped and characters are
    compared with the corpus-wide reference. A distance is null if there is no reference or no
    content. Ties between equally common words are broken by code point order. Texts are never
    truncated, duplicate rows each get a result, and other columns are ignored.
    """
    with releasing_shuffles(docs.sparkSession), ScratchDirectory(
        docs.sparkSession
    ) as scratch:
        texts = docs.select(
            "doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")
        )
        common_words = scratch.keep(_common_words(texts, rules.common_words))
        profiles = materialize(_profiles(lookup(texts, common_words, ["lang"])))
        valid_profiles = scratch.keep(
            profiles.where("NOT base_failed").drop("doc_id").distinct()
        )
        lang_refs = materialize(
            _references(valid_profiles.dropna(subset="lang"), ["lang"], rules)
        )
        global_ref = (
            materialize(_references(valid_profiles, [], rules))
            .select("usual_chars")
            .scalar()
        )

    scored = lookup(profiles, lang_refs, ["lang"])
    scored = scored.withColumn(
        "usual_chars", F.coalesce("usual_chars", global_ref)
    ).withColumns(
        {
            "char_distance": jensen_shannon(F.col("chars"), F.col("usual_chars")),
            "word_distance": jensen_shannon(F.col("words"), F.col("usual_words")),
        }
    )
    is_char_outlier = _exceeds(
        "char_distance", "chars", rules.max_char_distance, rules.min_chars
    )
    is_word_outlier = _exceeds(
        "word_distance", "words", rules.max_word_distance, rules.min_words
    )
    passed = ~(F.col("base_failed") | is_char_outlier | is_word_outlier)
    result_cols = [
        "base_failed",
        passed.alias("kept"),
        "char_distance",
        "word_distance",
    ]
    return scored.select("doc_id", *BASE_COUNTS, *result_cols)


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms.

    The result is null if either histogram is null or all zeros.
    """

    def normalize(counts: Column) -> Column:
        return let(
            _total(counts), lambda n: F.transform(counts, lambda x: F.try_divide(x, n))
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0 * q).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(_total(terms)) / 2)


def _exceeds(
    distance_col: str, histogram_col: str, threshold: float, min_size: int
) -> Column:
    sample_size = _total(F.col(histogram_col))
    dof = F.size(histogram_col) - 1
    # Under the null hypothesis, 8 ln(2) * sample_size * distance^2 is chi-squared distributed.
    noise_margin = F.try_divide(
        dof + 2 * F.sqrt(2 * dof), 8 * math.log(2) * sample_size
    )
    exceeds_threshold = F.col(distance_col) > F.sqrt(threshold**2 + noise_margin)
    return F.coalesce((sample_size >= min_size) & exceeds_threshold, F.lit(False))


def _common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` words by document frequency for each language."""
    word = F.explode(F.array_distinct(_words(F.col("text")))).alias("word")
    doc_freq = (
        texts.dropna(subset="lang").select("lang", word).groupBy("lang", "word").count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = doc_freq.withColumn("rank", rank).where(F.col("rank") <= top_n)
    return top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list("word")).alias("common")
    )


def _profiles(texts: DataFrame) -> DataFrame:
    """Compute each document's base counts and its ``chars`` and ``words`` histograms."""
    text, n_words = F.col("text"), F.col("n_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _word_histogram(words, F.col("common")).alias("words"),
            let(lines, _surplus).cast("long").alias("n_dup_lines"),
            _class_histogram(text, _CLASSES).alias("chars"),
        )

    # Use a generator so the struct is evaluated once, however many of its fields are read.
    stats = texts.select(
        "doc_id", "lang", F.inline(F.transform(F.array(_words(text)), build_stats))
    )
    return stats.withColumns(
        {
            "word_chars": (_total(F.col("chars")) - F.col("chars")[_SPACES]).cast(
                "long"
            ),
            "n_symbols": F.col("chars")[_SYMBOLS].cast("long"),
            "base_failed": (n_words < 10)
            | (100 * F.col("n_repeat_words") > 20 * n_words),
        }
    )


def _references(profiles: DataFrame, keys: list[str], rules: Rules) -> DataFrame:
    """Compute each group's reference histograms by summing its documents, excluding outliers.

    Low-quality documents would bias a plain sum, so the first pass is only used to filter them out.
    """

    def sum_histograms(df: DataFrame) -> DataFrame:
        bin_counts = {"chars": len(_CLASSES) + 1, "words": rules.common_words + 1}
        sums = [
            F.array_compact(F.array(*(F.sum(F.get(name, i)) for i in range(n_bins))))
            for name, n_bins in bin_counts.items()
        ]
        totals = df.groupBy(*keys).agg(F.count("*"), *sums)
        refs = totals.toDF(*keys, "n_docs", "usual_chars", "usual_words")
        return refs.where(F.col("n_docs") >= rules.min_reference_docs).drop("n_docs")

    initial_refs = materialize(sum_histograms(profiles))
    if keys:
        with_refs = lookup(profiles, initial_refs, keys, "inner")
    else:
        with_refs = profiles.withColumn(
            "usual_chars", initial_refs.select("usual_chars").scalar()
        )
    distance = jensen_shannon(F.col("chars"), F.col("usual_chars"))
    return sum_histograms(with_refs.where(distance <= rules.max_char_distance))


def _repeated_words(words: Column) -> Column:
    """Count the words covered by a 5-gram that occurs more than once."""

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def count_covered(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return let(
            F.sort_array(F.filter(ngrams, is_duplicate)["start"]), _union_of_windows
        )

    def to_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    # Distinct hashes imply distinct n-grams, which lets most texts skip the sort.
    all_unique = (F.size(words) <= _REPEAT_WINDOW) | (_surplus(hashes) == 0)
    return F.when(all_unique, 0).otherwise(
        let(F.sort_array(F.transform(starts, to_struct)), count_covered)
    )


def _union_of_windows(starts: Column) -> Column:
    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW))

    return _total(F.transform(starts, count_new_words))


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_histogram(hits: Column) -> Column:
        counts = F.transform(
            common_words, lambda w: F.size(hits) - F.size(F.array_remove(hits, w))
        )
        return F.concat(counts, F.array(F.size(words) - F.size(hits)))

    return let(
        F.filter(words, lambda word: F.array_contains(common_words, word)),
        build_histogram,
    )


def _class_histogram(text: Column, patterns: list[str]) -> Column:
    """Count characters per class, removing each class in turn so later regexes scan less text."""
    if not patterns:
        return F.array(F.length(text))

    def build_histogram(remaining: Column) -> Column:
        n_removed = F.length(text) - F.length(remaining)
        return F.concat(F.array(n_removed), _class_histogram(remaining, patterns[1:]))

    return let(F.regexp_replace(text, f"{patterns[0]}+", ""), build_histogram)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _surplus(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
