"""Allow or block pages by URL using a curated rule list, falling back to mined rules.

The host follows the first ``://`` and is lowercased (ASCII only); the path excludes any query or
fragment. A null URL or one without ``://`` gets an empty host and path, and the default verdict.
Rows are classified independently, without a shuffle, so data skew by host is not a problem.
"""

import heapq
import math
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import zip_longest
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tickerloom.llm.frames import text_of
from tickerloom.llm.rule_growth import grow_rules
from tickerloom.sources.scratch import materialized

ALLOW, BLOCK = "allow", "block"
_VERDICTS = ALLOW, BLOCK


class ListedRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """Matches URLs that contain each of ``tokens`` or an equivalent token from ``stand_ins``."""

    verdict: str
    tokens: tuple[str, ...]
    confidence: float
    support: float
    # For each token, the equivalent tokens that occur in exactly the same labelled URLs.
    # Empty if no token has any.
    stand_ins: tuple[tuple[str, ...], ...] = ()

    def classes(self) -> list[tuple[str, ...]]:
        pairs = zip_longest(self.tokens, self.stand_ins, fillvalue=())
        return [(token, *equivalents) for token, equivalents in pairs]


class MiningConfig(NamedTuple):
    # Minimum rule support, as a fraction of labelled URLs and as a count. Both must be met.
    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9


class RuleIndex:
    """An inverted index from tokens to rules. The earliest added matching rule takes precedence.

    Equivalent tokens share one posting, which maps each position to a bitmask of the rules that
    have their class at that position. Two tokens from one equivalence class therefore cannot
    compensate for a missing token from another.
    """

    def __init__(self, rules: Iterable[MinedRule] = ()):
        self.rules: list[MinedRule] = []
        self.postings: dict[str, list[dict[int, int]]] = defaultdict(list)
        self._of_class: dict[tuple[str, ...], dict[int, int]] = {}
        self._needed: dict[int, int] = defaultdict(int)
        for rule in rules:
            self.add(rule)

    def add(self, rule: MinedRule) -> None:
        rule_bit = 1 << len(self.rules)
        for pos, members in enumerate(rule.classes()):
            if members not in self._of_class:
                self._of_class[members] = posting = defaultdict(int)
                for token in members:
                    self.postings[token].append(posting)
            self._of_class[members][pos] |= rule_bit
            self._needed[pos] |= rule_bit
        self.rules.append(rule)

    def best(self, tokens: Iterable[str]) -> MinedRule | None:
        satisfied = dict.fromkeys(self._needed, 0)
        for token in tokens:
            for posting in self.postings.get(token, ()):
                for pos, mask in posting.items():
                    satisfied[pos] |= mask
        unsatisfied = reduce(
            or_, (mask ^ satisfied[pos] for pos, mask in self._needed.items()), 0
        )
        matches = satisfied.get(0, 0) & ~unsatisfied
        return self.rules[(matches & -matches).bit_length() - 1] if matches else None


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
    default: str = ALLOW,
) -> DataFrame:
    """Classify pages with :func:`apply_listed_rules`, falling back to the best mined rule.

    Adds ``mined_rule``, a struct of the rule's verdict, confidence and support, and the URL
    ``tokens`` that matched it. If no rule matches, the verdict is ``default``.
    """
    index = RuleIndex(mined_rules)
    field_types = [pa.string(), pa.list_(pa.string()), pa.float64(), pa.float64()]

    def match_tokens(tokens: set[str]) -> tuple | None:
        if not (rule := index.best(tokens)):
            return None
        matched_tokens = sorted(
            min(tokens.intersection(members)) for members in rule.classes()
        )
        return rule.verdict, matched_tokens, rule.confidence, rule.support

    @arrow_udf(
        "verdict string, tokens array<string>, confidence double, support double"
    )
    def find_best_rule(token_lists: pa.Array) -> pa.Array:
        matches = [
            match_tokens(set(tokens or ())) for tokens in token_lists.to_pylist()
        ]
        return pa.array(matches, pa.struct(zip(MinedRule._fields, field_types)))

    unlisted_tokens = when(col("rule").isNull(), url_tokens("url"))
    classified = apply_listed_rules(pages, listed_rules).withColumn(
        "mined_rule", find_best_rule(unlisted_tokens)
    )
    return classified.withColumn(
        "verdict", coalesce("verdict", "mined_rule.verdict", lit(default))
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Find the longest matching listed rule for each page, breaking ties by list order.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict``. The last two are
    null if no rule matches.
    """
    host, path = _host_and_path("url")
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))

    def match_rule(rule: ListedRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        fields = lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias(
            "verdict"
        )
        return when(host_matches & col("path").startswith(rule.path), struct(*fields))

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    best_match = coalesce(*map(match_rule, longest_first), no_match)
    return parsed.withColumn("best", best_match).select(*parsed.columns, "best.*")


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> list[MinedRule]:
    """Mine association rules that predict ``verdict`` from ``url``, highest confidence first.

    Rows with a verdict other than allow or block are ignored, and rows are not deduplicated. Rules
    subsumed by a higher-ranked rule are pruned. Long URLs are not truncated.
    """
    valid = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    with materialized(
        valid.select(url_tokens("url").alias("tokens"), "verdict")
    ) as examples:
        total = examples.count()
        min_count = max(
            math.ceil(Fraction(str(config.min_support)) * total), config.min_count, 1
        )
        vocabulary = _find_frequent_token_classes(examples, min_count)
        if not vocabulary:
            return []
        tokens = [row.members[0] for row in vocabulary]
        equivalents_by_token = {
            row.members[0]: tuple(row.members[1:]) for row in vocabulary
        }
        counts = np.array([(row.urls - row.blocked, row.blocked) for row in vocabulary])
        token_confidence = counts / counts.sum(axis=1, keepdims=True)

        def build_rule(
            label: int, items: Sequence[int], confidence: float, count: int
        ) -> MinedRule:
            antecedent = tuple(sorted(tokens[item] for item in items))
            equivalents = tuple(equivalents_by_token[token] for token in antecedent)
            metrics = float(confidence), int(count) / total
            return MinedRule(
                _VERDICTS[label],
                antecedent,
                *metrics,
                equivalents if any(equivalents) else (),
            )

        single_token_rules = [
            build_rule(
                label, [item], token_confidence[item, label], counts[item, label]
            )
            for item, label in np.argwhere(
                (counts >= min_count) & (token_confidence >= config.min_confidence)
            )
        ]
        # A token seen with only one verdict already has 100% confidence, so no combination
        # containing it can rank higher.
        ambiguous_tokens = {
            tokens[item]: int(item) for item in np.flatnonzero(counts.all(axis=1))
        }
        candidates = grow_rules(
            _build_baskets(examples, ambiguous_tokens),
            token_confidence,
            min_count,
            config.min_confidence,
        )
        index = RuleIndex()
        with materialized(candidates) as rules:
            ranked = rules.orderBy(
                desc("confidence"), desc("count"), size("items"), "label"
            )
            multi_token_rules = (build_rule(*row) for row in ranked.toLocalIterator())
            for rule in heapq.merge(
                sorted(single_token_rules, key=_rule_sort_key),
                multi_token_rules,
                key=_rule_sort_key,
            ):
                if not index.best(rule.tokens):
                    index.add(rule)
    return sorted(index.rules, key=lambda rule: (_rule_sort_key(rule), rule.tokens))


def url_tokens(url_col: str) -> Column:
    """Extract a URL's distinct alphanumeric tokens, such as ``host:example`` or ``path:en``."""

    def tokenize(prefix: str, component: Column) -> Column:
        tokens = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    return array_distinct(
        concat(*map(tokenize, ("host", "path"), _host_and_path(url_col)))
    )


def _host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_of(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _rule_sort_key(rule: MinedRule) -> tuple:
    return -rule.confidence, -rule.support, len(rule.tokens), rule.verdict


def _find_frequent_token_classes(examples: DataFrame, min_count: int) -> list[Row]:
    """Group frequent tokens into equivalence classes of sorted ``members``, most frequent first.

    Tokens that occur in exactly the same URLs produce the same rules, so they are mined as one
    item. A class is identified by its counts and the exact sum of its URLs' 64-bit hashes.
    """
    url_hash = xxhash64("tokens").cast("decimal(28, 0)")
    classes = (
        examples.select("verdict", url_hash.alias("url_hash"), "tokens")
        .select("verdict", "url_hash", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(
            F.count("*").alias("urls"),
            count_if(col("verdict") == BLOCK).alias("blocked"),
            F.sum("url_hash").alias("which_urls"),
        )
        .filter(col("urls") >= min_count)
        .groupBy("urls", "blocked", "which_urls")
        .agg(sort_array(collect_list("token")).alias("members"))
    )
    return sorted(classes.collect(), key=lambda row: (-row.urls, row.members[0]))


def _build_baskets(examples: DataFrame, item_ids: dict[str, int]) -> DataFrame:
    @arrow_udf("array<int>")
    def to_item_ids(token_lists: pa.Array) -> pa.Array:
        items = [
            [item_ids[token] for token in tokens if token in item_ids]
            for tokens in token_lists.to_pylist()
        ]
        return pa.array(items, pa.list_(pa.int32()))

    label = (col("verdict") == BLOCK).cast("int")
    return examples.select(to_item_ids("tokens").alias("items"), label.alias("label"))
