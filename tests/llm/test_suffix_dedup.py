"""Tests comparing repeated span removal with a brute-force sliding window, and hashed suffix sort with ``sorted``."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.llm import suffix_sort
from coldshelf.llm.queries import repeated_passages
from coldshelf.llm.suffix_dedup import remove_repeated_spans
from coldshelf.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import create_documents_df, generate_prose, read_table_rows
from tests.support import collect_tuples


def brute_force_window_dedup(rows, window):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        encoded = (text or "").encode()
        removal_mask = bytearray(len(encoded))
        for start in range(len(encoded) - window + 1):
            if encoded[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(encoded[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(encoded, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(encoded),
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def collect_results(result_df):
    rows = (
        (*row[:2], [tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.collect()
    )
    return sorted(rows, key=lambda row: (row[0] is None, row))


def generate_overlapping_texts(rng, window):
    """Generate texts from new prose, boilerplate, periodic patterns and roughly window-sized copied substrings."""
    boilerplate = generate_prose(rng, 9)[: 3 * window // 4]
    texts = [generate_prose(rng, 12)]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        parts = [
            generate_prose(rng, 1),
            boilerplate,
            source[start : start + window + rng.randint(-3, 3)],
            source[: rng.randint(0, 3 * window)],
            rng.choice(["a", "ab", "\0", "né "]) * rng.randint(0, window + 5),
        ]
        texts.append("".join(rng.sample(parts, rng.randint(2, 5))) or "x")
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("window", "pieces_per_task"), [(100, 100_000), (100, 5), (17, 40), (2, 100_000)]
)
def test_span_removal_matches_brute_force(spark, window, pieces_per_task):
    rows = generate_overlapping_texts(random.Random(window), window)
    assert collect_results(
        remove_repeated_spans(create_documents_df(spark, rows), window, pieces_per_task)
    ) == brute_force_window_dedup(rows, window)


def test_long_texts_are_fully_scanned(spark):
    long_text = generate_prose(random.Random(1), 4_000)
    rows = list(
        enumerate(
            [
                long_text + long_text[65_500:65_600],
                "x" * 150_000,
                long_text[-99:],
                long_text[7:] + ".",
                None,
                "",
            ]
        )
    )
    assert collect_results(
        remove_repeated_spans(create_documents_df(spark, rows))
    ) == brute_force_window_dedup(rows, 100)


def test_text_between_periodic_runs_is_matched_across_documents(spark):
    passages = [generate_prose(random.Random(seed), 5) for seed in range(3)]
    mixed_text = (
        "ab " * 21_800
        + passages[0]
        + generate_prose(random.Random(9), 1_000)
        + passages[1]
        + "xyz" * 30_000
        + passages[2]
    )
    rows = [(1, passages[0]), (2, mixed_text), (3, passages[1]), (4, passages[2])]
    assert collect_results(
        remove_repeated_spans(create_documents_df(spark, rows))
    ) == brute_force_window_dedup(rows, 100)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "-abcdef"),
        (7, "abcdefabcd"),
        (7, "abcdefabcd"),
        (8, "xxab"),
        (9, "cdxx"),
    ]
    assert collect_results(
        remove_repeated_spans(create_documents_df(spark, rows), 4)
    ) == [
        (7, 10, [(6, 10)], b"abcdef"),
        (7, 10, [(6, 10)], b"abcdef"),
        (8, 4, [], b"xxab"),
        (9, 4, [], b"cdxx"),
        (None, 7, [(1, 7)], b"-"),
    ]


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_window_dedup(
            read_table_rows(sample_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert collect_tuples(repeated_passages(spark, sample_dir)) == expected


def test_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()


def assert_sorted(entries, modulus):
    entries = sorted(entries, key=lambda entry: entry[0])
    symbols = np.array(
        [[*suffix, *[0] * (13 - len(suffix))] for _, suffix in entries], np.uint16
    )
    order, lcp_lengths = sort_suffixes(
        symbols, np.array([group for group, _ in entries]), modulus
    )
    assert order.tolist() == sorted(range(len(entries)), key=entries.__getitem__)
    for prev_row, row, actual_lcp in zip(
        order, order[1:], lcp_lengths[1:], strict=False
    ):
        expected_lcp = len(
            os.path.commonprefix(
                [symbols[prev_row, :-1].tolist(), symbols[row, :-1].tolist()]
            )
        )
        assert actual_lcp == (
            expected_lcp if entries[prev_row][0] == entries[row][0] else -1
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(st.integers(1, 2), max_size=12)),
        min_size=1,
        max_size=70,
    )
)
def test_suffix_order_and_lcp_lengths(entries):
    assert_sorted(entries, suffix_sort.MODULUS)


def test_hash_collisions_trigger_sort_retry(monkeypatch):
    sort_calls = []
    original_merge_sort = suffix_sort._merge_sort
    rng = random.Random(3)
    monkeypatch.setattr(
        suffix_sort,
        "_merge_sort",
        lambda *args: sort_calls.append(1) or original_merge_sort(*args),
    )
    for _ in range(20):
        assert_sorted(
            [(0, rng.choices(range(1, 4), k=12)) for _ in range(12)], modulus=53
        )
    assert len(sort_calls) > 20
