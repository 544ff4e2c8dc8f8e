"""Word, symbol and repetition counts for text, using built-in column expressions."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwatch.functions.evaluation import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def text_stats(text: Column, words: Column) -> dict[str, Column]:
    """Return five count columns for a non-null text. Pass its `split_words` as `words` via `bind`.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": bind(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return {name: count.cast("long") for name, count in stats.items()}


def _count_repeated_words(words: Column) -> Column:
    def merge_adjacent_ngrams(ngrams: Column, length: int) -> Column:
        """Return 64-bit hashes of all n-grams of size 2 * `length`, each computed from its two halves."""
        second_halves = F.slice(ngrams, length + 1, F.size(ngrams))
        first_halves = F.slice(ngrams, 1, F.size(ngrams) - length)
        return F.zip_with(first_halves, second_halves, lambda a, b: F.xxhash64(a, b))

    def count_repeats(ngrams: Column) -> Column:
        # Most texts have no duplicate n-grams, and a hash set detects that more cheaply than a sort.
        all_unique = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_unique, 0).otherwise(
            bind(_find_duplicate_positions(ngrams), _count_covered_words)
        )

    ngrams = words
    for length in (1, 2, 4):
        ngrams = bind(ngrams, partial(merge_adjacent_ngrams, length=length))
    return F.when(
        F.size(words) > _REPEAT_WINDOW, bind(ngrams, count_repeats)
    ).otherwise(0)


def _find_duplicate_positions(ngrams: Column) -> Column:
    """Return the positions of values that occur more than once, in ascending order."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["value"].isin(
                *[F.get(sorted_entries, i + offset)["value"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["at"])

    entries = F.transform(
        ngrams, lambda value, pos: F.struct(value.alias("value"), pos.alias("at"))
    )
    return bind(F.sort_array(entries), select_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
    return F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_REPEAT_WINDOW))
    )
