"""Tests for sequence packing: token ID parity with the tokenizers library, and document round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldshelf.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_segments
from coldshelf.llm.queries import TOKENIZER_FILE, packed_documents
from coldshelf.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    create_documents_df,
    fail_first_task_attempt,
    read_table_rows,
)
from tests.support import get_physical_plan, collect_tuples

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice 🍜"),
    (3, "twice 🍜"),
    (4, "a  <|endoftext|>'s\n\n b"),
    (5, "A long, long text. " * 3_000),
]


def get_tokenizer_path(file_name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encode():
    vocabulary = Vocabulary.from_file(get_tokenizer_path())
    assert vocabulary.ranks
    return vocabulary.encoder()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n", "'s", "<|endoftext|>", "\u00a0", "the"])
    ).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_fast_encoder_handles_very_long_whitespace_run(tokenizer, encode):
    text = " " * 1_100_000 + "end"
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_tokenizer_types_fall_back_to_tokenizers_library():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Other  Words, here"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Vocabulary.from_file(path).encoder()(text).tolist() == expected


def test_documents_round_trip_through_sequences_with_task_retries(spark, tokenizer):
    segments_df = pack_segments(
        fail_first_task_attempt(
            create_documents_df(spark, EDGE_CASE_ROWS).drop("a.b`c")
        ),
        get_tokenizer_path(),
        50,
        end_id=1,
    )
    sequences = (
        assemble_sequences(segments_df, 50, pad_id=0).orderBy("sequence_id").collect()
    )
    recovered = []
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        for offset, length, doc_id, start in sequence.boundaries:
            recovered += [] if start else [(doc_id, [])]
            assert recovered[-1][0] == doc_id and len(recovered[-1][1]) == start
            recovered[-1][1].extend(token_ids[offset : offset + length])
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert recovered == expected
    assert {sequence.tokens for sequence in sequences[:-1]} == {50}


@pytest.mark.parametrize(
    ("count", "ids"), [(3, [1, 1, 1, 300, 300, 300]), (4, [1, 1, 1, 1])]
)
def test_short_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, count, ids
):
    segments_df = pack_segments(
        create_documents_df(spark, [(n, "") for n in range(count)]),
        get_tokenizer_path(),
        6,
        end_id=1,
    )
    assert (
        np.frombuffer(
            assemble_sequences(segments_df, 6, pad_id=300).first().ids, TOKEN_ID_DTYPE
        ).tolist()
        == ids
    )


def test_sample_manifest_covers_documents_and_sequences_contiguously(
    spark, sample_dir, tokenizer
):
    manifest_df = packed_documents(spark, sample_dir)
    assert "hashpartitioning" not in get_physical_plan(manifest_df)
    doc_rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    token_ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in doc_rows
    }
    segments_df = manifest_df.select(
        "sequence_id", "offset", "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    packed_counts, total_tokens = defaultdict(int), 0
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
    ) in collect_tuples(segments_df):
        assert (sequence_id, offset) == divmod(
            total_tokens, 2_048
        ) and offset + length <= 2_048
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(token_ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(token_ids_by_doc[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
        total_tokens += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_empty_input(spark):
    assert pack_segments(
        create_documents_df(spark, []), get_tokenizer_path(), 8, end_id=1
    ).isEmpty()
