"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set

from ordertrail.llm.chosen_path import ChosenPath
from ordertrail.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ordertrail.llm.shingles import find_candidate_pairs, sketch_texts
from ordertrail.sources.scratch import ScratchFolder
from tests.comparison import assert_same_multiset, collect_column, to_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_deduplicate(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_index)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    groups = np.arange(len(rows))
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            groups[groups == groups[right]] = groups[left]
    min_id_by_group = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    return [
        (
            doc_id,
            len(shingle_set),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_bitmap_filter_keeps_all_similar_pairs_with_few_false_positives():
    texts = [
        apply_random_edits(generate_text(1, 110 + seed), seed, seed % 4)
        for seed in range(60)
    ]
    sizes, _, _, parities = sketch_texts(pa.array(texts), 4, 8, 0)
    assert sizes == sorted(sizes) and len(set(map(len, parities))) > 1
    pairs = find_candidate_pairs(
        np.array(sizes), parities, np.arange(60), Fraction(4, 5)
    )
    shingle_sets = [shingles(text, 4) for text in texts]
    jaccard = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(60), 2)
    }
    candidates = set(map(tuple, pairs.tolist()))
    assert candidates >= {
        pair for pair, similarity in jaccard.items() if similarity >= Fraction(4, 5)
    }
    assert min(jaccard[pair] for pair in candidates) > 0.75


def test_higher_target_recall_requires_more_trees():
    assert (
        1 < ChosenPath(target_recall=0.9).trees < ChosenPath(target_recall=0.99).trees
    )
    assert ChosenPath(threshold=1).trees == 1
    with pytest.raises(ValueError):
        ChosenPath(target_recall=1)


def test_groups_match_brute_force(spark):
    base_words = generate_text(2, 400).split()
    texts = [
        *(
            apply_random_edits(generate_text(7, 120), seed, seed % 5)
            for seed in range(150)
        ),
        *(" ".join(base_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text(3, 60)} {generate_text(100 + seed, 14)}"
            for seed in range(60)
        ),
        # Pairs whose Jaccard similarity is exactly 0.8, and pairs just below it.
        *(
            generate_text(200 + seed, n_words)
            for seed in range(30)
            for n_words in (83, 103)
        ),
        *(
            generate_text(300 + seed, n_words)
            for seed in range(30)
            for n_words in (83, 104)
        ),
        *["ONE", "one", "Two\twords", "two words ", "É", "é", "", None],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), (None, "one"), *make_edge_case_rows()]
    groups = group_near_duplicates(documents(spark, rows), ChosenPath(4, leaf_size=16))
    assert_same_multiset(
        to_tuples(groups.drop("key", "leader").toArrow()),
        brute_force_deduplicate(rows, 4),
    )


def test_oversized_node_splits_into_bounded_cells_covering_all_cross_group_pairs(spark):
    join = ChosenPath(leaf_size=20, max_steps=1)
    members = spark.range(600).selectExpr(
        "0L AS node", "id AS set_id", "least(id, 50) AS group"
    )
    with ScratchFolder(spark, "test") as scratch:
        assignments = join.closing_cells(members, members, scratch)
        cells = collect_column(
            assignments.groupBy("cell").agg(collect_set("set_id").alias("ids")), "ids"
        )
    compared_pairs = {pair for cell in cells for pair in combinations(sorted(cell), 2)}
    assert compared_pairs >= {
        (left, right) for left in range(50) for right in range(left + 1, 600)
    }
    assert max(map(len, cells)) <= 3 * join.leaf_size


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(1, 200)
    expected = [
        (2, text),
        (5, None),
        (6, None),
        (7, "twice"),
        (7, "same id"),
        (None, "no id"),
    ]
    docs = documents(
        spark,
        [(3, apply_random_edits(text, 1, 1)), (None, text), *expected, *expected[3:]],
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_multiset(to_tuples(result.select("doc_id", "text").toArrow()), expected)


def test_large_group_is_compared_with_non_members_across_leaves_in_one_grid(spark):
    join = ChosenPath(leaf_size=20, max_steps=1)
    all_memberships = spark.range(30 * 600).selectExpr(
        "id DIV 600 AS node", "id % 600 AS set_id", "least(id % 600, 50) AS group"
    )
    members = all_memberships.filter("pmod(hash(node, set_id), 3) > 0")
    with ScratchFolder(spark, "test") as scratch:
        assignments = join.closing_cells(members, members, scratch)
        cells = collect_column(
            assignments.groupBy("cell").agg(collect_set("set_id").alias("ids")), "ids"
        )
    pair_counts = Counter(
        pair for cell in cells for pair in combinations(sorted(cell), 2)
    )
    assert pair_counts.keys() >= set(combinations(range(50), 2))
    # Each non-member/member pair occurs in one cell, or in all four cells of a shared grid column.
    assert {
        pair_counts[non_member, member]
        for non_member in range(50)
        for member in range(50, 600)
    } == {1, 4}
    assert max(map(len, cells)) <= 3 * join.leaf_size
