import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    lower_ascii,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm import decontamination
from tickerloom.llm.batches import LOWER_ALPHANUMERIC, split_words
from tickerloom.llm.decontamination import (
    DecontaminationConfig,
    benchmark_overlap,
    decontaminate,
)
from tickerloom.llm.suffix_automaton import SuffixAutomaton
from tickerloom.sources.scratch import materialize

BENCHMARK_TEXT = generate_text(1, 20)


def benchmark(spark, rows):
    return frame(spark, rows, "item_id long, text string")


def find_window_matches(text, items, window):
    """Return matching n-grams as (item ID, start word, end word), and the text's word count."""
    words, *tokenized_items = (
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(body))
        for body in [text, *(body for _, body in items)]
    )
    matches = set()
    for (item_id, _), item_words in zip(items, tokenized_items):
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        starts = [i for i in range(len(words)) if tuple(words[i : i + size]) in ngrams]
        matches |= {
            ("" if item_id is None else str(item_id), i, i + size) for i in starts
        }
    return matches, len(words)


texts = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14).map(" ".join), max_size=5
)


@settings(max_examples=300, deadline=None)
@given(texts, texts.filter(len), st.integers(1, 5))
def test_automaton_matches_brute_force_ngram_search(items, docs, window):
    item_words, doc_words = (
        split_words(pa.array(group, pa.binary()), LOWER_ALPHANUMERIC)
        for group in (items, docs)
    )
    automaton = SuffixAutomaton([str(n) for n in range(len(items))], item_words, window)
    matches = {
        (item_id, match.end - match.size, match.end)
        for match in automaton.matches(doc_words)
        for item_id in match.item_ids
    }
    assert matches == {
        (item_id, offset + start, offset + end)
        for text, offset in zip(docs, doc_words.bounds)
        for item_id, start, end in find_window_matches(
            text, list(enumerate(items)), window
        )[0]
    }
    assert len(automaton.length) <= 2 * len(item_words.values) + 1


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 150])
def test_overlap_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_bytes
):
    items = [
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (9, generate_text(2, 15)),
        (3, "Same, ROW!"),
        (None, "an id"),
    ]
    items += [(4, None), (5, "?!"), (6, "字 😀\u00a0no")]
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(n, rng.randrange(400))} {BENCHMARK_TEXT.upper()[rng.randrange(60) :]}--{generate_text(2, n)}",
        )
        for n in range(10, 40)
    ]
    rows += [*EDGE_CASE_ROWS, (1, f"{generate_text(5, 400_000)} {BENCHMARK_TEXT}")]

    def build_expected_row(doc_id, text):
        matches, n_words = find_window_matches(text, items, 13)
        n_hit = len(
            {
                word_index
                for _, start, end in matches
                for word_index in range(start, end)
            }
        )
        item_ids = sorted({item_id for item_id, _, _ in matches})
        return doc_id, n_words, n_hit, item_ids, n_hit > 0 and 20 * n_hit >= n_words

    config = DecontaminationConfig(automaton_bytes=automaton_bytes)
    overlap_df = benchmark_overlap(
        documents(spark, rows), benchmark(spark, items), config
    )
    actual_df = overlap_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert normalize_rows(actual_df) == normalize_rows(
        build_expected_row(*row) for row in rows
    )


def test_multiple_automata_remove_same_spans_without_materializing_corpus(
    spark, monkeypatch
):
    passage = generate_text(3, 40).split()
    texts = [
        BENCHMARK_TEXT,
        " ".join(passage[:25]),
        " ".join(passage[10:]),
        generate_text(4, 15),
    ]
    rows = [(n, generate_text(n + 100, 50)) for n in range(200)] + EDGE_CASE_ROWS
    rows += [
        (300, f"{texts[3]} | {' '.join(passage)} | {BENCHMARK_TEXT}"),
        *[(301, f"<{texts[2]}>")] * 3,
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, list(enumerate(texts)))
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    multi_config = DecontaminationConfig(hit_share=2, automaton_bytes=1)
    single_config = replace(multi_config, automaton_bytes=1 << 20)
    multi_df, single_df = (
        benchmark_overlap(docs, items, config)
        for config in (multi_config, single_config)
    )
    assert normalize_rows(multi_df) == normalize_rows(single_df)
    assert [df.columns for df in materialized_dfs] == [["automaton"]] * 2
    assert [df.count() for df in materialized_dfs] == [4, 1]

    clean_df = decontaminate(with_conflicting_columns(docs), items, multi_config)
    assert normalize_rows(clean_df["doc_id", "text"]) == normalize_rows(
        single_df["doc_id", "clean_text"]
    )


def test_builds_automata_on_executors_and_scans_corpus_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def split_words_on_executor(*args):
        if TaskContext.get() is None:
            raise RuntimeError("words were split outside a task")
        return split_words(*args)

    monkeypatch.setattr(decontamination, "split_words", split_words_on_executor)
    rows = [(n, generate_text(n, 20)) for n in range(5)]
    docs = frame(spark, rows, "doc_id long, text string")
    docs = docs.mapInArrow(count_rows, docs.schema)
    overlap_df = benchmark_overlap(
        docs, benchmark(spark, rows), DecontaminationConfig(automaton_bytes=1)
    )
    assert sorted(overlap_df["doc_id", "item_ids"].collect()) == [
        (n, [str(n)]) for n in range(5)
    ]
    assert rows_read.value == len(rows)


def test_drops_contaminated_documents_and_removes_remaining_spans(spark):
    rows = [
        (1, f"{generate_text(7, 380)} {BENCHMARK_TEXT}"),
        (2, f"{generate_text(7, 380)} <{BENCHMARK_TEXT}> é"),
        *[(3, None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = benchmark(spark, [(1, BENCHMARK_TEXT)])
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert normalize_rows(clean_df.select("doc_id", "text", "overlap")) == [
        (2, f"{generate_text(7, 380)} <> é", "extra"),
        *[(3, None, "extra")] * 2,
    ]
    report = benchmark_overlap(docs, items).filter("doc_id = 2").first()
    assert (report.longest_match, report.spans[0][:2]) == (20, (380, 400))


def test_handles_empty_inputs_and_avoids_shuffle(spark):
    docs = frame(spark, [(1, BENCHMARK_TEXT)], "doc_id long, text string")
    assert decontaminate(docs, benchmark(spark, [])).collect() == [(1, BENCHMARK_TEXT)]
    assert (
        benchmark_overlap(
            docs.limit(0), benchmark(spark, [(1, BENCHMARK_TEXT)])
        ).count()
        == 0
    )
    plan = get_physical_plan(
        decontaminate(docs, benchmark(spark, [(1, BENCHMARK_TEXT)]))
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
