"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import itertools
import random
import re
from fractions import Fraction

import pytest

from coldshelf.llm import jaccard_join
from coldshelf.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import create_documents_df, generate_words
from tests.support import collect_tuples, values


def build_shingle_sets(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
    return shingles


def brute_force_jaccard_clusters(rows, width, threshold):
    shingles = build_shingle_sets(rows, width)
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in itertools.combinations(shingles, 2):
        if shingles[left_id] and len(
            shingles[left_id] & shingles[right_id]
        ) >= Fraction(threshold) * len(shingles[left_id] | shingles[right_id]):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    )


def generate_near_duplicates(rng):
    """Generate texts by applying small edits to earlier ones, so many pairs are close to the similarity threshold."""
    boilerplate = generate_words(rng, 25)
    texts = [
        generate_words(rng, rng.randint(1, 90)) + boilerplate * (n % 2)
        for n in range(25)
    ]
    for _ in range(400):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randint(0, 3)] = generate_words(
                rng, rng.randint(0, 3)
            )
        texts.append(words)
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_groups_match_brute_force(spark, width, threshold):
    rows = generate_near_duplicates(random.Random(width))
    groups_df = find_similar_groups(
        create_documents_df(spark, rows), width, float(threshold), tile_side=4
    )
    assert collect_tuples(groups_df) == brute_force_jaccard_clusters(
        rows, width, threshold
    )


def test_pairs_and_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(random.Random(7))
    shingles = build_shingle_sets(rows, 5)
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingles if shingles[other_id] == shingles[doc_id]
        )
        for doc_id in shingles
    }
    similarities = {
        (a, b): Fraction(
            len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]) or 1
        )
        for a in shingles
        for b in shingles
    }
    links = {
        (a, b): float(similarity)
        for (a, b), similarity in similarities.items()
        if a != b and similarity >= Fraction("0.8")
    }
    expected_pairs = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if canonical_ids[a] == a < b == canonical_ids[b]
    ]

    result = find_similar_pairs(create_documents_df(spark, rows), tile_side=4)
    assert len(expected_pairs) > 100
    assert collect_tuples(result.pairs) == sorted(expected_pairs)
    assert collect_tuples(result.link_counts()) == sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            canonical_ids[doc_id],
            sum((doc_id, other_id) in links for other_id in shingles),
        )
        for doc_id in shingles
    )


def test_link_counts_handle_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b c d"),
        (3, "a b c d"),
        *[(4, "A b c d")] * 2,
        (5, "a b c d e"),
        (6, "f"),
    ]
    result = find_similar_pairs(create_documents_df(spark, [*rows, (2, "")]), width=1)
    assert collect_tuples(result.pairs) == [(3, 5, 0.8)]
    assert collect_tuples(result.link_counts()) == [
        (None, 4, None, 0),
        (1, 0, None, 0),
        (2, 0, None, 0),
        (2, 0, None, 0),
        (3, 4, 3, 3),
        (4, 4, 3, 3),
        (4, 4, 3, 3),
        (5, 5, 5, 3),
        (6, 1, 6, 0),
    ]


def test_long_texts_near_threshold_match_brute_force(spark):
    rng = random.Random(4)
    texts = [generate_words(rng, 2_100)]
    for _ in range(60):
        words = list(rng.choice(texts))
        for pos in rng.sample(range(len(words)), rng.randint(46, 62)):
            words[pos : pos + 1] = generate_words(rng, rng.randint(0, 1))
        texts.append(words)
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_jaccard_clusters(rows, 5, "0.8")
    assert (
        collect_tuples(find_similar_groups(create_documents_df(spark, rows)))
        == expected
    )
    assert 3 < len({component for *_, component in expected}) < 58


def test_groups_handle_edge_cases_and_inclusive_threshold(spark):
    long_doc_words = generate_words(random.Random(1), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\x0b\r\n"),
        (4, "Two words"),
        (5, "two\x0cWORDS "),
        (6, "two\u00a0words"),
        (7, "É"),
        (8, "é"),
        (None, "two words"),
        (9, "twice"),
        (9, "twice"),
        (10, "a b c d e f g h i j k l"),
        (11, "a b c d e f g h i j k"),
        (12, "a b c d e f g h i j"),
        (13, " ".join(long_doc_words)),
        (14, " ".join(long_doc_words[:-900])),
        (15, " ".join(long_doc_words[:30_000] + long_doc_words[:29_999:-1])),
    ]
    actual = collect_tuples(
        find_similar_groups(create_documents_df(spark, rows), 3, 0.9)
    )
    assert actual[:-3] == [
        (None, 1, None),
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 1, 9),
        (9, 1, 9),
        (10, 10, 10),
        (11, 9, 10),
        (12, 8, 12),
    ]
    assert actual[-3:] == brute_force_jaccard_clusters(rows[-3:], 3, "0.9")
    assert [component for *_, component in actual[-3:]] == [13, 13, 15]


def test_large_near_duplicate_group_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    base_words = generate_words(random.Random(2), 200)
    rows = [
        (n, " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 :]]))
        for n in range(600)
    ]
    rows += [
        (600, "alone"),
        (600, "alone"),
        (601, None),
        (602, None),
        (None, rows[0][1]),
    ]
    candidate_counts = []
    original_distinct_pairs = jaccard_join._distinct_pairs

    def spy_distinct_pairs(*args):
        pairs_df = original_distinct_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_distinct_pairs", spy_distinct_pairs)
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [None, 0, 600, 601, 602]
    assert sum(candidate_counts) < 30 * len(rows)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
    assert find_similar_pairs(create_documents_df(spark, [])).link_counts().isEmpty()
