import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tillbook.llm import pfor
from tillbook.llm.token_files import TokenFile, read_tokens, write_tokens
from tillbook.llm.tokenizing import TextEncoder, WordEncoder


def get_vocabulary_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_vocabulary_path())


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(get_vocabulary_path(), max_words=300)


_VALUES = st.lists(
    st.integers(0, 9) | st.integers(0, 2**32 - 1), min_size=1, max_size=400
)


@given(_VALUES, st.integers(0, 100), st.data())
def test_packed_values_round_trip_for_any_range(values, percentile, data):
    packed = pfor.PackedValues(pfor.encode(np.array(values * 3, np.uint32), percentile))
    start, stop = sorted(data.draw(st.integers(0, 3 * len(values))) for _ in range(2))
    assert packed.read(0, 3 * len(values)).tolist() == values * 3
    assert packed.read(start, stop).tolist() == (values * 3)[start:stop]


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.random.default_rng(0).integers(0, 16, 2000 * pfor.BLOCK)
    values[5::64] = 2**31
    encoded = pfor.encode(values)
    packed = pfor.PackedValues(encoded)
    assert packed.n_exceptions == 4000 and 8 * len(encoded) / len(values) < 5.5
    assert np.array_equal(packed.read(0, len(values)), values)


_TEXT_FRAGMENTS = st.sampled_from(
    [*" \t\n.,;:!?'²1aZé́ \x1c", "'s", "the", "<|endoftext|>", "ΟΣ", "🌿"]
)


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(_TEXT_FRAGMENTS | st.text(max_size=3), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    token_ids, end_offsets = encoder.encode(
        pa.array([b"cut off.", *(text.encode() for text in texts)])[1:]
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        part.tolist() for part in np.split(token_ids, end_offsets[:-1])
    ] == expected and end_offsets[-1] == len(token_ids)


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = get_vocabulary_path("byte_bpe_50k.json")
    with pytest.raises(ValueError, match="TextEncoder"):
        WordEncoder(path)
    assert (
        TextEncoder(path).encode(pa.array([b"a  b"]))[0].tolist()
        == Tokenizer.from_file(path).encode("a  b").ids
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer, encoder):
    rng = random.Random(0)
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(rng, 30, "de")) for doc_id in rng.sample(range(400), 400)
    ]
    write_tokens(
        create_documents_df(spark, rows),
        str(tmp_path),
        encoder,
        end_id=2,
        file_ids=1000,
    )
    token_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert len(list(tmp_path.glob("blocks/*.pfor"))) > 20
    assert [row.doc_id for row in token_rows] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text, *_ in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_input_writes_no_token_files(spark, tmp_path, encoder):
    write_tokens(create_documents_df(spark, []), str(tmp_path), encoder, end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("blocks/*")
    )


def test_corrupt_missing_and_existing_files_raise_errors(spark, tmp_path, encoder):
    docs_df = create_documents_df(spark, [(1, "some words")])
    write_tokens(docs_df, str(tmp_path), encoder, end_id=2)
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), encoder, end_id=2)
    (file,) = tmp_path.glob("blocks/*.pfor")
    # Simulate corruption by flipping one bit.
    corrupted = bytearray(file.read_bytes())
    corrupted[40] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(corrupted)
    file.unlink()
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
