"""Test SimHash grouping against a brute-force pairwise comparison. All texts are synthetic."""

import itertools
import re

import pytest
import xxhash

from tests.llm.helpers import generate_text, reference_components, read_rows, table
from touchline.llm import queries
from touchline.llm.simhash import drop_near_duplicates, near_duplicate_groups


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), 42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_groups(rows, max_distance=3):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = reference_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min_id)
        for doc_id, min_id in components.items()
    )


def test_sample_groups_match_reference(spark, medium_dir):
    expected = reference_groups(read_rows(medium_dir, "documents", "doc_id", "text"))
    assert sorted(queries.simhash_groups(spark, medium_dir).collect()) == expected


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 24), (1, 1024)])
def test_oversized_buckets_and_edge_case_texts_match_reference(
    spark, distance, bucket_size
):
    texts = [f"{generate_text(0, 60)} {generate_text(n, n % 4)}" for n in range(150)]
    texts += [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "ONE two",
        "É x y",
        "é x y",
        "a\xa0b c",
    ]
    rows = list(
        enumerate(
            [*texts, generate_text(1, 40_000), generate_text(1, 40_001)], start=-5
        )
    )
    groups = near_duplicate_groups(
        table(spark, rows), 3, distance, bucket_size
    ).collect()
    actual = [
        (g.document.doc_id, f"{g.fingerprint % 2**64:016x}", g.first.doc_id)
        for g in groups
    ]
    assert sorted(actual) == reference_groups(rows, distance)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    rows = [(7, a), (3, a.upper()), (3, a.upper()), (None, a), (None, b), (3, c)]
    documents_df = table(spark, [*rows, (9, None), (8, "")])
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = [(3, a.upper()), (None, b), (3, c), (8, "")]
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        expected, key=str
    )
