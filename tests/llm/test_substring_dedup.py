import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm.previous_factors import longest_previous_factors
from tickerloom.llm.substring_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, length, keep_first):
    """Yield each row's id, size, removed spans and remaining bytes by counting all windows."""

    def corpus_sort_key(row):
        text_hash = int.from_bytes(xxhash.xxh64_digest(row[1], 42), signed=True)
        return row[0] is not None, row[0] or 0, text_hash

    def get_windows(text):
        return [
            text[offset : offset + length] for offset in range(len(text) - length + 1)
        ]

    texts = sorted(
        ((doc_id, (text or "").encode()) for doc_id, text in rows), key=corpus_sort_key
    )
    counts = Counter(window for _, text in texts for window in get_windows(text))
    seen = set()
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for offset, window in enumerate(get_windows(text)):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[offset : offset + length] = True
            seen.add(window)
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(text), list(
            zip(boundaries[::2], boundaries[1::2])
        ), deduped_bytes


def collect_dedup_results(result_df):
    return normalize_rows(
        (*row[:2], [*map(tuple, row.removed)], row[3]) for row in result_df.collect()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=8, max_size=60).map(bytes),
    st.integers(1, 8),
)
def test_longest_previous_factors_match_brute_force(data, length):
    windows = [data[i : i + length] for i in range(len(data) - length + 1)]
    factors = longest_previous_factors(data, np.arange(len(windows)), length)
    for i, window in enumerate(windows):
        prefix_lengths = [
            len(commonprefix([window, previous_window]))
            for previous_window in windows[:i]
        ]
        assert factors.previous[i] == max(prefix_lengths, default=0)
        assert (length in (factors.previous[i], factors.copied[i])) == (
            windows.count(window) > 1
        )


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("max_group", [2048, 3])
def test_passage_and_document_dedup_matches_brute_force(
    spark, configure, keep_first, max_group
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    passage = generate_text(1, 70)
    at_threshold = generate_text(2, 99).encode()[:200].hex()[:200]
    below_threshold = "ñ" * 99 + "x"
    rows = [
        (
            n,
            f"{generate_text(n, n)} {passage[n % 9 :]} {generate_text(n + 100, n % 50)}",
        )
        for n in range(10, 90)
    ]
    rows += [(n, generate_text(7, 300)) for n in (100, 100, 101, None)] + [
        (102, "ab" * 4000)
    ]
    rows += enumerate(
        [
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ],
        start=103,
    )
    rows += [
        *EDGE_CASE_ROWS,
        (107, f"{generate_text(8, 30_000)} {passage} {generate_text(8, 100)}"),
        (107, at_threshold),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = remove_duplicate_substrings(docs, 200, keep_first, max_group)
    assert collect_dedup_results(result_df) == normalize_rows(
        brute_force_dedup(rows, 200, keep_first)
    )


@pytest.mark.parametrize(("length", "keep_first"), [(1, True), (12, False), (17, True)])
def test_dedup_matches_brute_force_on_two_letter_alphabet(spark, length, keep_first):
    rng = random.Random(length)
    rows = [
        (n // 2, "".join(rng.choices("aab", k=rng.randrange(120)))) for n in range(150)
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), length, keep_first, max_group=5
    )
    assert collect_dedup_results(result_df) == normalize_rows(
        brute_force_dedup(rows, length, keep_first)
    )


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, "abcdé"), (2, "abcdè!")]), min_length=5
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "abcdé",
        2: "\ufffd!",
    }
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0
