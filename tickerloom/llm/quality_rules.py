"""Filter documents with threshold rules on their length, symbols, stop words and lines.

The rules compile to a single projection of built-in functions, with no shuffle or Python UDFs.
Null or blank text has no words and fails the length rule. Each row is evaluated independently.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, when

from tickerloom.llm.frames import text_of
from tickerloom.llm.text_counts import STOP_WORDS, once, ratio, text_counts


class Rule(NamedTuple):
    """Requires ``low <= count / per <= high`` for texts with at least ``from_words`` words."""

    name: str
    count: str
    per: str | None = None
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0


# Adapted from Rae et al., "Scaling Language Models" (2021), appendix A. A single sentence may
# have no stop words, so that rule only applies to texts of at least paragraph length.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_words", "n_repeat_words", "n_words", high=0.2),
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("capitals", "n_capitals", "word_chars", high=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", low=0.04, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the counts used by the rules, ``broken_rules`` and a ``kept`` flag."""
    counts_df = docs.select("doc_id", _rule_counts(rules, stop_words).alias("counts"))
    failures = _failed_rules(col("counts"), rules)
    return counts_df.select(
        "doc_id",
        "counts.*",
        failures.alias("broken_rules"),
        (size(failures) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the documents that pass every rule."""
    failures = once(
        _rule_counts(rules, stop_words), lambda counts: _failed_rules(counts, rules)
    )
    return docs.filter(size(failures) == 0)


def _rule_counts(rules: Sequence[Rule], stop_words: Iterable[str]) -> Column:
    names = [name for rule in rules for name in (rule.count, rule.per) if name]
    return text_counts(text_of(), ["n_words", *names], stop_words)


def _failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    def get_name_if_failed(rule: Rule) -> Column:
        in_range = ratio(counts, rule.count, rule.per).between(rule.low, rule.high)
        return when((counts["n_words"] >= rule.from_words) & ~in_range, rule.name)

    return array_compact(array(*map(get_name_if_failed, rules)).cast("array<string>"))
