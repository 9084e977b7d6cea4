import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickerloom.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tickerloom.operators.components import connected_components


def simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_components(fingerprints, ids):
    """Return the minimum id in each fingerprint's connected component by comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= 3
    labels = np.array(ids)
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize("bits", [2**64 - 1, 0b1011_0100, 0xF0F0_0000_0000_FF01])
def test_any_three_bits_are_excluded_by_some_mask(bits):
    masks = [mask % 2**64 for mask in covering_masks(bits, 3)]
    assert len(masks) == 15 and all(mask and mask & ~bits == 0 for mask in masks)
    for flipped_bits in combinations(
        [1 << bit for bit in range(64) if bits >> bit & 1], 3
    ):
        assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("max_bucket", [1024, 24])
def test_bucket_splitting_preserves_dense_cluster_components(spark, max_bucket):
    rng = random.Random(1)
    centres = [rng.getrandbits(64), 0]
    bit_flips = (rng.sample(range(40, 64), rng.randint(0, 7)) for _ in range(900))
    values = sorted(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints = frame(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints, SimHashConfig(max_bucket=max_bucket))
    roots = dict(connected_components(edges).collect())
    assert [
        roots.get(value, value) for value in signed_values
    ] == brute_force_components(values, signed_values)


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (n, f"{generate_text(n % 5, 400)} {generate_text(n, n // 5)}")
        for n in range(100)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0]] + [
        (200, generate_text(3, 400).replace("k", "K"))
    ]
    rows += [
        (201, "two\twords"),
        (202, " two words\n"),
        (203, generate_text(9, 400_000)),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash(text) for _, text in rows]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert normalize_rows(unsigned_rows) == normalize_rows(
        zip(ids, fingerprints, brute_force_components(fingerprints, ids))
    )
    assert len({row.component_id for row in actual}) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (None, "ONE"), (950, "one")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {*EDGE_CASE_ROWS} - {*EDGE_CASE_ROWS[1:3]}
    assert normalize_rows(deduped_df.select("doc_id", "text")) == normalize_rows(
        expected
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0
