"""Tests for SimHash fingerprints, near-duplicate pairs and groups on synthetic texts."""

import random
from itertools import combinations

import pytest

from crawlframe.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows, broadcast_columns, make_df, collect_rows
from tests.llm.brute_force import DOCS_SCHEMA, generate_text, simhash_groups


def test_groups_match_brute_force(spark):
    source_words = generate_text(0, 1300).split()
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "ONE two",
        "É b c",
        "é b c",
        "a b c d",
        generate_text(1, 100_000),
    ]
    texts += [
        " ".join(source_words[start : start + 1200]) for start in range(0, 100, 2)
    ]
    docs = list(zip(random.Random(0).sample(range(-50, 50), len(texts)), texts))
    expected = simhash_groups(docs)
    assert any(
        (a ^ b).bit_count() > 2 and group_a == group_b
        for (_, a, group_a), (_, b, group_b) in combinations(expected, 2)
    )
    actual = collect_rows(find_near_duplicate_groups(make_df(spark, DOCS_SCHEMA, docs)))
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id, _ in actual
        ],
        expected,
    )


@pytest.mark.parametrize(
    "max_distance, bucket_limit", [(1, 1000), (2, 1000), (2, 40), (3, 1000), (5, 60)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, bucket_limit):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for c in centres
        for _ in range(250)
    }
    signed_fingerprints = sorted(
        fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints
    )
    expected = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        find_near_duplicate_pairs(
            make_df(spark, "fingerprint bigint", zip(signed_fingerprints)),
            max_distance,
            bucket_limit,
        ),
        expected,
    )


def test_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (None, first, "x"),
        (9, first.upper(), "x"),
        (4, second, "b"),
        (4, second, "a"),
        (4, second, "a"),
    ]
    rows += [
        (5, second, "x"),
        (None, third, "x"),
        (None, third, "x"),
        (2, None, "x"),
        (3, "", "x"),
    ]
    docs_df = make_df(spark, f"{DOCS_SCHEMA}, source string", rows)
    assert_same_rows(
        drop_near_duplicates(docs_df), [rows[1], rows[3], rows[6], rows[8]]
    )
    groups_df = find_near_duplicate_groups(docs_df).select(
        "component_id", "component_size"
    )
    assert_same_rows(
        groups_df, [(9, 2)] * 2 + [(4, 4)] * 4 + [(None, 2)] * 2 + [(2, 2)] * 2
    )


def test_index_is_not_broadcast_despite_small_size_estimate(spark):
    pairs_df = find_near_duplicate_pairs(spark.range(4).toDF("fingerprint"))
    assert sorted(map(tuple, pairs_df.collect())) == list(combinations(range(4), 2))
    assert not broadcast_columns(pairs_df)


def test_labels_and_groups_are_not_broadcast(spark, steps):
    source_words = generate_text(0, 1300).split()
    docs = list(
        enumerate(
            " ".join(source_words[start : start + 1200]) for start in range(0, 40, 2)
        )
    )
    expected = simhash_groups(docs)
    group_ids = {group_id for *_, group_id in expected}
    assert len(group_ids) < len({fingerprint for _, fingerprint, _ in expected})
    groups_df = find_near_duplicate_groups(make_df(spark, DOCS_SCHEMA, docs))
    deduplicated_df = drop_near_duplicates(make_df(spark, DOCS_SCHEMA, docs * 2))
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        [(doc_id, group_id) for doc_id, _, group_id in expected],
    )
    assert_same_rows(deduplicated_df.select("doc_id"), zip(group_ids))
    assert steps and not any(
        map(broadcast_columns, [*steps, groups_df, deduplicated_df])
    )


def test_oversized_buckets_are_not_broadcast(spark, steps):
    pairs_df = find_near_duplicate_pairs(
        spark.range(8).toDF("fingerprint"), bucket_limit=4
    )
    assert_same_rows(
        pairs_df,
        [(a, b) for a, b in combinations(range(8), 2) if (a ^ b).bit_count() <= 2],
    )
    assert len(steps) > 1 and not any(map(broadcast_columns, [*steps, pairs_df]))
