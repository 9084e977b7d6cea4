import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    with_conflicting_columns,
)
from tickerloom.llm import tokenizing
from tickerloom.llm.token_store import StoreOptions, read_token_store, write_token_store

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(tokenizer_file(WORD_LEVEL)).read_text("utf-8")
    return tokenizing.TextEncoder(tokenizer_json), tokenizing.WordEncoder(
        tokenizer_json
    )


pieces = st.sampled_from(
    [*" \n\v\x1c\xa0\N{COMBINING ACUTE ACCENT}Σİa.,", "'s", "<|endoftext|>"]
)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(pieces | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    text_encoding, word_encoding = (
        encoder.encode(pa.array(texts, pa.binary())) for encoder in encoders
    )
    assert all(map(np.array_equal, text_encoding, word_encoding))


def test_word_splitting_preserves_token_ids_for_every_unicode_letter(encoders):
    letters = [
        letter for letter in map(chr, range(sys.maxunicode + 1)) if letter.isalpha()
    ]
    texts = pa.array(letters, pa.binary())
    token_ids, offsets = encoders[0].encode(texts)
    assert np.diff(offsets).min() > 0
    assert all(map(np.array_equal, (token_ids, offsets), encoders[1].encode(texts)))


def test_resetting_full_word_cache_preserves_encoding(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    for seed in range(5):
        texts = pa.array([generate_text(seed, 40)], pa.binary())
        assert all(
            map(np.array_equal, *(encoder.encode(texts) for encoder in encoders))
        )


@pytest.mark.parametrize(
    ("name", "end_id", "by_word"), [(WORD_LEVEL, 2, True), (BYTE_LEVEL, 70_000, False)]
)
def test_round_trip_in_id_order(spark, tmp_path, name, end_id, by_word):
    rows = [(n, generate_text(n, n % 90)) for n in range(300)] + [
        *EDGE_CASE_ROWS,
        (-4, generate_text(1, 200_000)),
    ]
    random.Random(0).shuffle(rows)
    store_path = str(tmp_path / "the corpus's 100% store")
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_store(
        docs, store_path, tokenizer_file(name), end_id, by_word, StoreOptions(100_000)
    )

    stored_rows = read_token_store(spark, store_path).orderBy("start").collect()
    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    encode = Tokenizer.from_file(tokenizer_file(name)).encode
    assert normalize_rows(doc_tokens) == normalize_rows(
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    )
    sorted_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in doc_tokens])[:-1],
    ]


def test_reads_single_document_and_rejects_mismatched_dictionary(spark, tmp_path):
    rows = [(n, f"{generate_text(n % 3, 60)} {n}") for n in range(600)]
    store_path = str(tmp_path / "store")
    write_token_store(documents(spark, rows), store_path, tokenizer_file(WORD_LEVEL), 2)
    index = spark.read.parquet(f"{store_path}/index").toPandas()
    assert index["length"].sum() < index["n_tokens"].sum() / 2
    (tmp_path / "store" / "frames" / "000000-lost-attempt.tok").write_bytes(
        b"half a file"
    )
    (matched_row,) = read_token_store(spark, store_path, col("doc_id") == 77).collect()
    assert matched_row.doc_id == 77

    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, rows), store_path, tokenizer_file(WORD_LEVEL), 2
        )
    (tmp_path / "store" / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="not written with the dictionary"):
        read_token_store(spark, store_path).collect()


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    docs = documents(spark, [(1, "two words")])
    with pytest.raises(ValueError, match="word by word"):
        write_token_store(
            docs, str(tmp_path / "new"), tokenizer_file(BYTE_LEVEL), 2, by_word=True
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_too_small_for_dictionary_training(spark, tmp_path, rows):
    store_path = str(tmp_path / "store")
    write_token_store(
        documents(spark, rows), store_path, tokenizer_file(WORD_LEVEL), 2, by_word=True
    )
    assert (
        read_token_store(spark, store_path).collect()
        == [(1, 0, b"\2\0\0\0")][: len(rows)]
    )
