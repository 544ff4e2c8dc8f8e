"""Quality rules that compare character-class and common-word distributions to language references.

Prose has a stable distribution of lowercase letters, uppercase letters, spaces and punctuation, and
of a few dozen common words. All-caps text, symbol runs, menus and keyword lists do not. The
difference is measured as the base-2 Jensen-Shannon distance, from 0 for identical distributions to
1 for disjoint ones. Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import bind
from loadwatch.llm.samples import count_rows_per_language
from loadwatch.llm.text_stats import split_words, text_stats
from loadwatch.operators.ordered import trailing_rows

# Character classes besides lowercase or caseless letters, whitespace and the catch-all "other".
_RARER_CLASSES = {
    "capital": r"[\p{Lu}\p{Lt}]",
    "digit": r"\p{N}",
    "stop": r"[.,;:。、，]",
    "exclamation": r"[!?¡¿！？]",
    "quote_or_dash": r"""['"()\p{Pd}\p{Pi}\p{Pf}]""",
}
CHARACTER_CLASSES = ["letter", "space", *_RARER_CLASSES, "other"]

_REFERENCE_SCHEMA = "struct<lang string, classes array<double>, words array<string>, shares array<double>>"


@dataclass(frozen=True)
class LanguageReference:
    lang: str
    class_shares: list[float]  # in the order of CHARACTER_CLASSES
    word_shares: dict[
        str, float
    ]  # fractions of all words; the remainder is the out-of-vocabulary bin


@dataclass(frozen=True)
class DivergenceRules:
    """Quality thresholds: a text needs `min_words` words, at most `max_repeat_percent` repeated.

    Short texts have noisy histograms, so each distance threshold applies only from a minimum length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.25
    min_chars_for_classes: int = 100
    max_word_distance: float = 0.3
    min_words_for_words: int = 100


def build_language_references(
    docs: DataFrame, common_words: int = 20, max_languages: int = 250
) -> list[LanguageReference]:
    """Build reference distributions from all texts of each non-null `lang` with at least one word.

    Class shares are the centroid of the texts under the Hellinger distance, which is robust to a
    minority of junk. Common words are the most frequent after lowercasing; ties go to the word that
    sorts last.
    """
    count_rows_per_language(docs, max_languages)
    texts = docs.select("lang", "text").dropna()
    words = texts.select("lang", F.explode(split_words(F.lower("text"))).alias("word"))
    counts = words.groupBy("lang", "word").count()
    top_words = trailing_rows(counts, ["lang"], ["count", "word"], common_words)
    entries = F.sort_array(F.collect_list(F.struct("word", "count")))
    per_language = top_words.groupBy("lang").agg(
        F.map_from_entries(entries).alias("counts")
    )

    def compute_metrics(words: Column) -> Column:
        shares = _char_class_distribution(
            F.col("text"), F.length(F.concat_ws("", words))
        )
        return F.struct(F.size(words).alias("n_words"), shares.alias("shares"))

    metrics = F.transform(F.array(split_words(F.col("text"))), compute_metrics)
    mean_sqrts = [
        F.avg(F.sqrt(F.col("shares")[i])) for i in range(len(CHARACTER_CLASSES))
    ]
    centroids = (
        texts.select("lang", F.inline(metrics))
        .filter("n_words > 0")
        .groupBy("lang")
        .agg(
            F.sum("n_words").alias("n_words"),
            F.array(*[m * m for m in mean_sqrts]).alias("centre"),
        )
    )
    return [
        LanguageReference(
            row["lang"],
            # Round so the result does not depend on Spark's floating-point summation order.
            [round(share / sum(row["centre"]), 9) for share in row["centre"]],
            {
                word: count / row["n_words"]
                for word, count in sorted(row["counts"].items())
            },
        )
        for row in sorted(centroids.join(per_language, "lang").collect())
    ]


def check_divergence(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: DivergenceRules = DivergenceRules(),
) -> DataFrame:
    """Add the `text_stats` columns, `base_failed`, both distances, `reference_lang` and `kept`.

    Each text is compared with the reference nearest by word distance, with ties going to the first,
    so no language label is needed. `base_failed` flags texts that are too short (including null or
    empty) or too repetitive. Other texts are kept unless they exceed an applicable distance
    threshold. Distances are null if there are no words or no references, and then reject nothing.

    Rows are evaluated independently and without truncation, regardless of id, length or duplicates.
    Empty input produces empty output. Input columns with the added names are overwritten.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_metrics(words: Column) -> Column:
        stats = F.struct(
            *[c.alias(name) for name, c in text_stats(text, words).items()]
        )
        nearest = F.when(F.size(words) > 0, _find_nearest_reference(words, references))
        return bind(
            stats,
            lambda s: bind(nearest, lambda reference: add_distances(s, reference)),
        )

    def add_distances(stats: Column, reference: Column) -> Column:
        shares = _char_class_distribution(text, stats["word_chars"])
        return (
            stats.withField(
                "class_distance", _jensen_shannon_distance(shares, reference["classes"])
            )
            .withField("word_distance", reference["distance"])
            .withField("reference_lang", reference["lang"])
        )

    metrics = F.transform(F.array(split_words(text)), compute_metrics)
    metric_names = docs.select(F.inline(metrics)).columns
    # Unlike a projection, a generator is not re-evaluated inside a downstream filter.
    with_metrics = docs.drop(*metric_names).select("*", F.inline(metrics))

    n_words = F.col("n_words")
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | repetitive
    classes_diverge = (F.col("word_chars") >= rules.min_chars_for_classes) & (
        F.col("class_distance") > rules.max_class_distance
    )
    words_diverge = (n_words >= rules.min_words_for_words) & (
        F.col("word_distance") > rules.max_word_distance
    )
    diverges = F.coalesce(classes_diverge | words_diverge, F.lit(False))
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~diverges}
    )


def _char_class_distribution(text: Column, word_chars: Column) -> Column:
    """Return the fraction of characters in each of `CHARACTER_CLASSES`, or nulls for empty text."""

    def count_classes(rest: Column) -> Column:
        rare_counts = F.array(
            *[F.regexp_count(rest, F.lit(c)) for c in _RARER_CLASSES.values()]
        )
        common_counts = F.array(
            word_chars - F.length(rest), F.length(text) - word_chars
        )
        return bind(
            rare_counts,
            lambda arr: F.concat(
                common_counts, arr, F.array(F.length(rest) - _array_sum(arr))
            ),
        )

    # Strip common characters first so the expensive Unicode class patterns scan less text.
    uncommon = F.regexp_replace(text, "[abcdefghijklmnopqrstuvwxyz ]+", "")
    counts = bind(
        F.regexp_replace(uncommon, r"[\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""),
        count_classes,
    )
    return bind(
        F.length(text),
        lambda n: F.transform(counts, lambda count: F.try_divide(count, n)),
    )


def _find_nearest_reference(
    words: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return a struct of the minimum word `distance` and that reference's `lang` and `classes`."""
    vocabulary = sorted(
        {word for reference in references for word in reference.word_shares}
    )
    reference_array = F.array(*map(_as_struct, references)).cast(
        f"array<{_REFERENCE_SCHEMA}>"
    )

    def compare(counts: Column, reference: Column) -> Column:
        def get_word_share(word: Column) -> Column:
            return F.coalesce(F.try_element_at(counts, word), F.lit(0)) / F.size(words)

        shares = bind(
            F.transform(reference["words"], get_word_share), _append_remainder
        )
        distance = _jensen_shannon_distance(
            shares, _append_remainder(reference["shares"])
        )
        fields = [reference[name].alias(name) for name in ("lang", "classes")]
        return F.struct(distance.alias("distance"), *fields)

    def find_nearest(counts: Column) -> Column:
        return F.array_min(
            F.transform(reference_array, lambda reference: compare(counts, reference))
        )

    lowercased = F.transform(words, lambda word: F.lower(word))
    return bind(
        bind(F.filter(lowercased, lambda word: word.isin(vocabulary)), _histogram),
        find_nearest,
    )


def _as_struct(reference: LanguageReference) -> Column:
    word_shares = reference.word_shares
    fields = (
        reference.lang,
        reference.class_shares,
        list(word_shares),
        list(word_shares.values()),
    )
    return F.struct(*[F.lit(value) for value in fields])


def _histogram(values: Column) -> Column:
    """Return a map of value counts for a low-cardinality array."""

    def count_values(hashes: Column) -> Column:
        def build_entry(value: Column) -> Column:
            other_hashes = F.array_remove(hashes, F.xxhash64(value))
            return F.struct(value, F.size(hashes) - F.size(other_hashes))

        return F.map_from_entries(F.transform(F.array_distinct(values), build_entry))

    return bind(F.transform(values, lambda value: F.xxhash64(value)), count_values)


def _append_remainder(shares: Column) -> Column:
    return F.concat(shares, F.array(F.greatest(1 - _array_sum(shares), F.lit(0.0))))


def _jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """Return the Jensen-Shannon distance between two distributions."""

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = [
            F.when(s == 0, 0.0).otherwise(s / 2 * F.log2(2 * s / (p + q)))
            for s in (p, q)
        ]
        return kl_terms[0] + kl_terms[1]

    return F.sqrt(F.abs(_array_sum(F.zip_with(shares, other_shares, divergence))))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
