"""Text quality filters based on repetition counts and divergence from a language reference.

Each text is summarized by two histograms: its character classes, and its language's common words
versus all other words. Both must be within a Jensen-Shannon distance threshold of the language
reference. Symbol noise and all-caps text shift the first histogram; keyword lists and menus, which
lack common words, shift the second.

All logic uses Spark SQL expressions. The reference table has one row per language, and evaluating
a text requires only that row.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from framelake import storage
from framelake.llm import columns
from framelake.operators.joins import materialize_join_side

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
COMMON_WORDS, MIN_DOCUMENTS = 16, 10

# Character classes other than whitespace and symbols. Digits and other letters form the remainder.
MINOR_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "punctuation": r""".,;:'"()?¿\p{Pd}\p{Pi}\p{Pf}、。，""",
}
_REMAINDER_AND_SPACE = r"\s\p{Ll}\p{Lm}\p{Lo}\p{M}\p{N}"

# Java regexes use a lookup table for listed characters but test ranges one by one, so listing the
# most frequent characters puts most of the text on the fast path.
_COMMONEST = f"{string.ascii_lowercase} "

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CLASS_BINS = len(MINOR_CLASSES) + 2
_REFERENCE = """lang string, class_shares array<double>,
    common_words array<string>, word_shares array<double>"""

# Tables with up to this many languages are inlined in the query plan. Larger ones are joined.
INLINED_LANGUAGES = 32


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum allowed distances between a text and its language reference.

    Histograms built from fewer than ``min_chars`` characters or ``min_words`` words are mostly
    noise, so their distance is null and passes the check.
    """

    max_class_distance: float = 0.16
    max_word_distance: float = 0.28
    min_chars: int = 200
    min_words: int = 120


@dataclass(frozen=True)
class LanguageReference:
    """Histograms of typical text in a language. Each omits its last bin, the remainder.

    ``class_shares`` holds the character fractions of whitespace, ``MINOR_CLASSES`` and symbols.
    ``word_shares`` holds the relative frequency of each of the ``common_words`` among all words.
    """

    lang: str | None
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def fit_references(
    docs: DataFrame,
    max_common_words: int = COMMON_WORDS,
    min_documents: int = MIN_DOCUMENTS,
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` in two passes over all documents, and collect the results.

    A language's common words are those with the highest document frequency. Each bin is the median
    over documents with at least ``MIN_WORDS`` words and a quarter of the common words, so it is
    robust even if a third of the corpus is junk. A language needs at least ``min_documents``
    documents, regardless of corpus size. A null ``lang`` is treated as its own language.
    """
    languages = _find_common_words(docs, max_common_words, min_documents)
    texts = docs.select("lang", columns.sanitize_text().alias("text"))
    rows = _aggregate_references(
        _with_histograms(texts, languages), languages
    ).collect()
    return [
        LanguageReference(**row.asDict())
        for row in sorted(rows, key=lambda row: repr(row.lang))
    ]


def evaluate_quality(
    docs: DataFrame, references: Sequence[LanguageReference], **limits: float
) -> DataFrame:
    """Add full-text quality metrics and a ``kept`` flag. ``limits`` sets ``QualityThresholds``.

    - ``n_words`` and ``word_chars``: the number of whitespace-delimited words, and their total
      length in code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams that occur more than once.
    - ``base_failed``: true if there are fewer than ``MIN_WORDS`` words or over half are repeats.
    - ``nearest_lang``, ``class_distance`` and ``word_distance``: the language of the first
      reference matching the row's ``lang``, and the distances from that reference, from 0 to 1.

    If a language has no reference, ``nearest_lang`` and ``word_distance`` are null, and character
    classes are compared with the median of all references. With no references at all, both
    distances are null. Null distances pass the check. Null text has no words and therefore fails.
    Rows are evaluated independently and keep their other columns.
    """
    first_by_lang = {
        reference.lang: asdict(reference) for reference in reversed(references)
    }
    entries = _array_literal(
        list(first_by_lang.values()), StructType.fromDDL(_REFERENCE)
    )
    lookup = F.broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(F.inline(entries))
    )
    rows = columns.packed(docs, F.col("lang"), columns.sanitize_text().alias("text"))
    return _apply_thresholds(
        _compute_text_stats(rows, lookup), lookup, QualityThresholds(**limits)
    )


def fit_and_judge(
    docs: DataFrame, without: Sequence[str] = (), **limits: float
) -> DataFrame:
    """Return ``evaluate_quality(docs, fit_references(docs))``, computing text stats only once.

    The stats are materialized with the rows and reused for both fitting and evaluation. Columns
    listed in ``without`` are neither materialized nor returned.
    """
    languages = _find_common_words(docs, COMMON_WORDS, MIN_DOCUMENTS)
    rows = columns.packed(docs, F.col("lang"), columns.sanitize_text().alias("text"))
    if without:
        rows = rows.withColumn("row", F.col("row").dropFields(*without))
    stats = storage.materialize(_compute_text_stats(rows, languages))
    return _apply_thresholds(
        stats, _aggregate_references(stats, languages), QualityThresholds(**limits)
    )


def _compute_text_stats(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its counts and histograms."""
    other_cols = [name for name in rows.columns if name != "text"]
    non_blank_lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.btrim(line, F.lit(columns.WHITE_SPACE)) != "",
    )
    counts = {
        "n_symbols": _count_char_class("minor", "#*$%&|<>").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "long"
        ),
    }
    return (
        _with_repeat_counts(_with_histograms(rows, languages))
        .withColumn("lines", non_blank_lines)
        .withColumns(counts)
        .select(*other_cols, *_COUNTS, "n_chars", "class_shares", "word_shares")
    )


def _apply_thresholds(
    stats: DataFrame, references: DataFrame, limits: QualityThresholds
) -> DataFrame:
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    medians = (
        F.median(F.get("class_shares", bin_index)) for bin_index in range(_CLASS_BINS)
    )
    fallback_shares = references.agg(
        F.when(F.count("*") > 0, F.array(*medians))
    ).first()[0]
    expected_shares = F.coalesce(
        "own.class_shares", F.lit(fallback_shares).cast("array<double>")
    )
    class_distance = _jensen_shannon_distance(F.col("class_shares"), expected_shares)
    word_distance = _jensen_shannon_distance(
        F.col("word_shares"), F.col("own.word_shares")
    )
    distances = {
        "class_distance": F.when(F.col("n_chars") >= limits.min_chars, class_distance),
        "word_distance": F.when(n_words >= limits.min_words, word_distance),
    }
    max_distance_ratio = F.greatest(
        F.col("class_distance") / limits.max_class_distance,
        F.col("word_distance") / limits.max_word_distance,
        F.lit(0.0),
    )
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    result = F.struct(
        *_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (max_distance_ratio <= 1)).alias("kept"),
        F.col("own.lang").alias("nearest_lang"),
        *distances,
    )
    return columns.unpack_with_fields(
        _with_language_reference(stats, references).withColumns(distances), result
    )


def _with_language_reference(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Add an ``own`` struct holding the ``languages`` row with the same ``lang``, or null."""
    head = languages.take(INLINED_LANGUAGES + 1)
    if len(head) > INLINED_LANGUAGES:
        lookup = languages.select(
            F.col("lang").alias("own_lang"), F.struct("*").alias("own")
        )
        return rows.join(
            lookup, F.col("lang").eqNullSafe(F.col("own_lang")), "left"
        ).drop("own_lang")
    entries = _array_literal([row.asDict() for row in head], languages.schema)
    return rows.withColumn(
        "own", F.get(entries, _language_index([row.lang for row in head]))
    )


def _language_index(langs: list[str | None]) -> Column:
    """Return the index of the row's nullable ``lang`` in ``langs``, or -1 if it is absent."""
    known_langs = F.lit([[lang] for lang in langs]).cast("array<array<string>>")
    return F.array_position(known_langs, F.array("lang")).cast("int") - 1


def _find_common_words(
    docs: DataFrame, max_common_words: int, min_documents: int
) -> DataFrame:
    """Return the ``common_words`` of each ``lang`` with at least ``min_documents`` documents.

    These are the top words by document frequency. Each must occur in at least 20% of the
    language's documents.
    """
    doc_counts = docs.groupBy("lang").agg(F.count("*").alias("documents"))
    doc_counts, _ = materialize_join_side(
        doc_counts.filter(F.col("documents") >= min_documents)
    )
    texts = docs.select("lang", columns.sanitize_text().alias("text"))
    doc_words = texts.select(
        "lang", F.explode(F.array_distinct(_split_words())).alias("word")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked = (
        _with_language_reference(doc_words.groupBy("lang", "word").count(), doc_counts)
        .filter(5 * F.col("count") >= F.col("own.documents"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_common_words)
        .select("lang", F.struct("rank", "word").alias("entry"))
    )
    words = F.sort_array(F.collect_list("entry"))["word"].alias("common_words")
    entries = ranked.unionByName(doc_counts.select("lang"), allowMissingColumns=True)
    return materialize_join_side(entries.groupBy("lang").agg(words))[0]


def _aggregate_references(histograms: DataFrame, languages: DataFrame) -> DataFrame:
    """Return the ``LanguageReference`` fields for each language, using the median of each bin."""
    n_present = F.size(F.array_remove("word_shares", 0.0))
    is_typical = (F.col("n_words") >= MIN_WORDS) & (
        4 * n_present >= F.size("word_shares")
    )
    shares = F.when(is_typical, F.concat("class_shares", "word_shares"))
    medians = (
        histograms.select("lang", F.posexplode(shares).alias("bin", "share"))
        .groupBy("lang", "bin", F.round("share", 4).alias("share"))
        .count()
        .groupBy("lang", "bin")
        .agg(F.percentile("share", 0.5, F.col("count")).alias("share"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("bin", "share")))["share"].alias(
                "shares"
            )
        )
    )
    references = _with_language_reference(medians, languages).select(
        "lang",
        F.slice("shares", 1, _CLASS_BINS).alias("class_shares"),
        "own.common_words",
        F.slice("shares", _CLASS_BINS + 1, F.size("shares")).alias("word_shares"),
    )
    return materialize_join_side(references)[0]


def _split_words() -> Column:
    """Split ``text`` into words after replacing all whitespace with spaces.

    Java splits on a literal space without using a regex, which is twice as fast.
    """
    normalized = F.col("text")
    for char in columns.WHITE_SPACE.replace(" ", ""):
        normalized = F.replace(normalized, F.lit(char), F.lit(" "))
    return F.array_remove(F.split(normalized, " "), "")


def _count_char_class(column: str, members: str) -> Column:
    return F.length(F.regexp_replace(column, f"[^{members}]+", ""))


def _with_histograms(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Add ``words``, word and character counts, ``class_shares`` and ``word_shares``."""
    uncommon_chars = F.regexp_replace("text", f"[{_COMMONEST}]+", "")
    # The generator makes Spark look up the common words once per text instead of once per word.
    lang_words = F.explode(F.array("own.common_words")).alias("own_words")
    rows = _with_language_reference(rows, languages).select("*", lang_words)
    rows = rows.withColumns(
        {
            "words": _split_words(),
            "n_chars": F.length("text"),
            "minor": F.regexp_replace(uncommon_chars, f"[{_REMAINDER_AND_SPACE}]+", ""),
        }
    )
    class_counts = [
        _count_char_class("minor", members) for members in MINOR_CLASSES.values()
    ]
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
            "common": F.sort_array(
                F.filter("words", lambda w: F.array_contains("own_words", w))
            ),
        }
    )
    counts = [
        F.col("n_chars") - F.col("word_chars"),
        *class_counts,
        F.length("minor") - sum(class_counts),
    ]
    run_starts = """filter(
        sequence(0, size(common)), i -> NOT get(common, i) <=> get(common, i - 1))"""
    run_lengths = """map_from_entries(transform(
        slice(runs, 2, size(runs)), (next, i) -> struct(common[runs[i]], next - runs[i])))"""
    shares = F.array(*(count / F.greatest("n_chars", F.lit(1)) for count in counts))
    histograms = F.struct(
        shares.alias("class_shares"), F.expr(run_lengths).alias("word_counts")
    )
    # The generator stops the optimizer from inlining both histograms into the loops that read them.
    rows = rows.withColumn("runs", F.expr(run_starts)).select(
        "*", F.inline(F.array(histograms))
    )
    return rows.withColumn("word_shares", _word_shares(F.col("own_words")))


def _with_repeat_counts(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent. They are first sorted as integers, with the hash in the
    high bits and the position in the low bits. Only those sharing a hash are re-sorted as text.
    """
    packed_hashes = """sort_array(transform(slice(words, 3, size(words)),
        (third, i) -> shiftleft(bigint(hash(words[i], words[i + 1], third)), 31) | i))"""
    hash_matches = """IF(size(codes) < 2, array(),
        filter(sequence(1, size(codes) - 1), (next, i) -> codes[next] - codes[i] < 2147483648))"""
    candidate_positions = f"""array_distinct(transform(
        flatten(transform({hash_matches}, next -> array(codes[next - 1], codes[next]))),
        code -> int(code & 2147483647)))"""
    trigrams = f"""sort_array(transform({candidate_positions},
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS run, i AS start)))"""
    covered = """flatten(transform(
        filter(windows, (w, i) -> w.run IN (get(windows, i - 1).run, get(windows, i + 1).run)),
        w -> sequence(w.start, w.start + 2)))"""
    rows = rows.withColumn("codes", F.expr(packed_hashes)).withColumn(
        "windows", F.expr(trigrams)
    )
    return rows.withColumn(
        "n_repeat_words", F.size(F.array_distinct(F.expr(covered))).cast("long")
    )


def _word_shares(words: Column) -> Column:
    def relative_frequency(word: Column) -> Column:
        count = F.coalesce(F.try_element_at("word_counts", word), F.lit(0))
        return count / F.greatest("n_words", F.lit(1))

    return F.transform(words, relative_frequency)


def _jensen_shannon_distance(observed: Column, expected: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between histograms that omit the remainder bin."""

    def bin_divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0) for x in (p, q)
        )
        return sum(kl_terms) / 2

    def merge(acc: Column, pair: Column) -> Column:
        return F.array(
            acc[0] - pair[0],
            acc[1] - pair[1],
            acc[2] + bin_divergence(pair[0], pair[1]),
        )

    def finish(acc: Column) -> Column:
        remainders = (F.greatest(acc[i], F.lit(0.0)) for i in (0, 1))
        return F.sqrt(F.greatest(acc[2] + bin_divergence(*remainders), F.lit(0.0)))

    pairs = F.zip_with(observed, expected, lambda p, q: F.array(p, q))
    return F.aggregate(pairs, F.lit([1.0, 1.0, 0.0]), merge, finish)


def _array_literal(rows: list[dict], schema: StructType) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), ArrayType(schema))
