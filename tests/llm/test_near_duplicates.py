import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fundtrail.llm import near_duplicates, queries, shingles
from fundtrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    make_docs_df,
    lower_ascii,
    random_text,
    read_table_rows,
    with_clashing_columns,
    split_words,
)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    chain_words = random_text(2, 400).split()
    long_text = random_text(3, 150_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "TWO\n words",
        "été été 夏 🙂 a\x00b",
        "same " * 7,
        long_text,
        f"{long_text} and more",
        # Groups near the threshold, a transitive chain with disjoint endpoints, and texts that only share a passage.
        *(
            apply_random_edits(random_text(1, 60), seed, seed % 4)
            for seed in range(150)
        ),
        *(
            apply_random_edits(random_text(5, 130), seed, 2 + seed % 2)
            for seed in range(80)
        ),
        *(
            " ".join(chain_words[start : start + 62 + start % 7])
            for start in range(0, 330, 3)
        ),
        *(f"{random_text(4, 60)} {random_text(100 + seed, 9)}" for seed in range(40)),
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    return list(zip(ids, texts))


def brute_force_near_duplicates(
    docs: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets, inverted_index, groups = {}, defaultdict(list), {}
    for doc_id, text in docs:
        words = split_words(lower_ascii(text))
        doc_shingles = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        group = {doc_id}
        for other_id, n_shared in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                group |= groups[other_id]
        shingle_sets[doc_id] = doc_shingles
        groups |= dict.fromkeys(group, group)
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize(("size", "percent", "block_size"), [(3, 85, 512), (5, 80, 4)])
def test_edge_cases_match_brute_force(spark, size, percent, block_size):
    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, make_edge_case_corpus()),
        SimilarityConfig(size, percent),
        block_size,
    )
    assert_same_rows(
        groups_df, brute_force_near_duplicates(make_edge_case_corpus(), size, percent)
    )


def test_prunes_bucket_skewed_by_shared_passage_without_losing_matches(
    spark, monkeypatch
):
    docs = [
        (i, f"{random_text(1, 100)} {random_text(i // 2 if i < 8 else i, 30)}")
        for i in range(4, 400)
    ]
    docs = [(doc_id, f"{text} end{doc_id}") for doc_id, text in docs]
    original_cells = near_duplicates._cells
    bucket_sizes = []

    def cells_spy(members, sketches):
        bucket_sizes.append(members.groupBy().max("n_open").first()[0] or 0)
        return original_cells(members, sketches)

    monkeypatch.setattr(near_duplicates, "_cells", cells_spy)
    assert_same_rows(
        find_near_duplicate_groups(make_docs_df(spark, docs), block_size=2),
        brute_force_near_duplicates(docs, 5, 80),
    )
    assert max(bucket_sizes) < near_duplicates.SKEW_THRESHOLD_BLOCKS


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(22)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:end]) for end in (22, 19, 18)
    )
    (linked,) = shingles.are_linked(
        SimilarityConfig(3, 85),
        pa.array([full_text, full_text, ""]),
        pa.array([at_threshold, below_threshold, ""]),
    )
    assert linked.tolist() == [True, False, False]


def test_half_key_collisions_match_assumed_binomial_distribution():
    config = SimilarityConfig(1, 80)
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 90))
        for pair in range(3000)
        for start in (0, 10)
    ]
    keys = np.array(shingles.sketch(config, pa.array(texts))[2].to_pylist())
    collision_counts = (keys[::2] == keys[1::2]).reshape(-1, config.n_half_keys).sum(1)
    collision_prob = 0.8**shingles.HASHES_PER_HALF_KEY
    assert collision_counts.mean() == pytest.approx(
        config.n_half_keys * collision_prob, rel=0.02
    )
    assert collision_counts.var() == pytest.approx(
        config.n_half_keys * collision_prob * (1 - collision_prob), rel=0.1
    )
    assert collision_counts.min() > 0


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, None),
        (None, "a b"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    docs_df = with_clashing_columns(
        make_docs_df(spark, rows), "dropped", "kept", "component_id", "digest"
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    expected = [
        (1, "a b"),
        (3, "c"),
        (None, "a b"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    assert_same_rows([row[:2] for row in deduplicated_rows], expected)
    assert_columns_untouched(
        deduplicated_rows, "dropped", "kept", "component_id", "digest"
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = brute_force_near_duplicates(read_table_rows(sample_folder), 3, 85)
    assert_same_rows(queries.near_duplicate_components(spark, sample_folder), expected)
