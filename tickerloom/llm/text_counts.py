"""Compute word, character and line counts as a single native Spark expression."""

from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.frames import WORD

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Length of the word n-grams used to detect repetition within a text.
REPEAT_WINDOW = 5


class _TextColumns(NamedTuple):
    whole: Column
    words: Column
    lines: Column
    stop_words: list[str]

    def characters(self, pattern: str) -> Column:
        return regexp_count(self.whole, lit(pattern))

    def is_stop_word(self, word: Column) -> Column:
        max_length = max(map(len, self.stop_words), default=0)
        return (length(word) <= max_length) & lower(word).isin(self.stop_words)

    def lines_like(self, pattern: str) -> Column:
        return size(F.filter(self.lines, lambda line: line.rlike(pattern)))


_COUNTS: dict[str, Callable[[_TextColumns], Column]] = {
    "n_words": lambda text: size(text.words),
    "n_distinct_words": lambda text: size(array_distinct(text.words)),
    "n_stop_words": lambda text: size(F.filter(text.words, text.is_stop_word)),
    "n_repeat_words": lambda text: _count_repeated_words(text.words),
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": lambda text: text.characters("[#*$%&|<>]"),
    "n_capitals": lambda text: text.characters(r"\p{Lu}"),
    "n_digits": lambda text: text.characters("[0-9]"),
    "n_sentence_marks": lambda text: text.characters("[.!?]"),
    "n_lines": lambda text: size(text.lines),
    "n_dup_lines": lambda text: size(text.lines) - size(array_distinct(text.lines)),
    "n_bullet_lines": lambda text: text.lines_like(r"^\s*+[-*•]\s"),
    "n_ellipsis_lines": lambda text: size(F.filter(text.lines, _ends_with_ellipsis)),
    "n_closed_lines": lambda text: text.lines_like(r"[.!?\"]\s*+$"),
}


def text_counts(
    text: Column, names: Iterable[str], stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the named counts for a non-null text, ignoring lines without words."""

    def build_counts(words: Column, lines: Column) -> Column:
        columns = _TextColumns(text, words, lines, sorted(stop_words))
        count_names = sorted(set(names))
        return struct(
            *[_COUNTS[name](columns).cast("long").alias(name) for name in count_names]
        )

    all_words = regexp_extract_all(text, lit(WORD), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return once(
        all_words,
        lambda words: once(all_lines, lambda lines: build_counts(words, lines)),
    )


def ratio(counts: Column, field: str, divisor: str | None) -> Column:
    """Return a :func:`text_counts` field, optionally divided by another (0 if the divisor is 0)."""
    return coalesce(
        try_divide(counts[field], counts[divisor] if divisor else lit(1)), lit(0.0)
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def _ends_with_ellipsis(line: Column) -> Column:
    # The substring check skips the much slower regex for nearly all lines.
    return (line.contains("...") | line.contains("…")) & line.rlike(r"(\.\.\.|…)\s*+$")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, including their first occurrences.

    Most texts have no duplicate n-gram hashes, so n-gram strings are only built and compared for
    those that do.
    """

    def combine_hashes(*hashes: Column) -> Column:
        shifted = [shiftleft(value, shift) for shift, value in enumerate(hashes[1:], 1)]
        return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted, hashes[0])

    word_hashes = transform(words, lambda word: xxhash64(word))
    ngram_hashes = once(
        word_hashes, lambda hashes: _map_sliding_windows(hashes, combine_hashes)
    )
    may_repeat = once(ngram_hashes, lambda arr: size(array_distinct(arr)) < size(arr))

    ngrams = _map_sliding_windows(words, partial(concat_ws, " "))
    indexed = transform(
        ngrams, lambda text, i: struct(text.alias("text"), i.alias("at"))
    )
    starts = once(sort_array(indexed), _repeated_window_starts)
    return when(may_repeat, once(starts, _count_covered_words)).otherwise(0)


def _map_sliding_windows(values: Column, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of :data:`REPEAT_WINDOW` array elements."""
    heads = F.slice(values, 1, greatest(size(values) - (REPEAT_WINDOW - 1), lit(0)))
    offsets = range(1, REPEAT_WINDOW)
    return transform(
        heads, lambda head, i: combine(head, *[values[i + n] for n in offsets])
    )


def _repeated_window_starts(in_order: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_ngram = get(in_order, i - 1)
        next_ngram = get(in_order, i + 1)
        return (ngram["text"] == prev_ngram["text"]) | (
            ngram["text"] == next_ngram["text"]
        )

    return sort_array(F.filter(in_order, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)
