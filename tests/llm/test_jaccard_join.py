"""Test LSH forest links and duplicate clusters against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.test_scale import get_physical_plan
from ticketgrid.llm import crowds, jaccard_join, tables
from ticketgrid.llm.components import connected_components
from ticketgrid.llm.jaccard_join import JaccardJoin, JoinOptions
from ticketgrid.llm.lsh_forest import LshForest


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force_classes(texts: list[str | None]) -> list[tuple[int, int, int]]:
    shingle_sets, cluster_ids, link_counts = (
        list(map(shingles, texts)),
        list(range(len(texts))),
        [0] * len(texts),
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = (
                [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
                if low < high
                else cluster_ids
            )
    return list(zip(range(len(texts)), cluster_ids, link_counts))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build near and exact duplicates, a chain of edits, texts sharing a passage and singletons."""
    rng = random.Random(3)
    near_duplicates = [
        apply_random_edits(generate_text(1, 150), rng.randint(1, 3), rng)
        for _ in range(120)
    ]
    edit_chain = [generate_text(2, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    overlapping = [
        f"{generate_text(3, 80)} {generate_text(100 + n, 5 + n)}" for n in range(40)
    ]
    # A Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is below it.
    boundary_cases = ["a b c d e f g h i j k l m", "A b c d e f g h i j k l n"]
    boundary_cases += ["1 2 3 4 5 6 7 8 9 10 11 x", "1 2 3 4 5 6 7 8 9 10 11 y"]
    singletons = [generate_text(seed, 60) for seed in range(200, 260)]
    corpus = [
        *near_duplicates,
        *[near_duplicates[0]] * 100,
        *edit_chain,
        *overlapping,
        *boundary_cases,
        *singletons,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(corpus)
    return corpus


def test_clusters_and_link_counts_match_brute_force(spark, texts):
    texts = [*texts, generate_long_text(), generate_long_text() + " and more"]
    assert_same_rows(
        JaccardJoin.run(documents(spark, texts)).classes(), brute_force_classes(texts)
    )


def test_small_blocks_do_not_drop_or_duplicate_links(spark, texts):
    join = JaccardJoin.run(documents(spark, texts), JoinOptions(block_texts=16))
    assert_same_rows(join.classes(), brute_force_classes(texts))


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the DataFrame of node-to-tile assignments from each pass."""
    captured = []
    original_visits = jaccard_join._visits
    monkeypatch.setattr(
        jaccard_join,
        "_visits",
        lambda *args: captured.append(original_visits(*args)) or captured[-1],
    )
    return captured


def test_dense_cluster_is_linked_without_all_pairs_comparison(spark, tiles):
    template = generate_text(1, 100)
    near_duplicates = [f"{template} visitor{number}" for number in range(3_000)]
    texts = [
        *near_duplicates,
        f"{template} {generate_text(2, 20)}",
        f"{template} {generate_text(3, 30)}",
    ]
    join = JaccardJoin.run(documents(spark, texts), JoinOptions(block_texts=50))
    expected = [(doc_id, 0, 3_000) for doc_id in range(3_001)]
    assert_same_rows(join.classes(), [*expected, (3_001, 3_001, 0)])
    assert tiles[0].count() < 2 * len(texts)


def test_texts_sharing_only_a_passage_stay_unlinked_without_all_pairs_comparison(
    spark, tiles
):
    passage = generate_text(1, 100)
    unique_words = [[f"own{n}.{i}" for i in range(14 + n % 30)] for n in range(3_000)]
    texts = [" ".join([passage, *words]) for words in unique_words]
    texts += [f"{texts[0]} more", f"{texts[29]} more"]
    join = JaccardJoin.run(documents(spark, texts), JoinOptions(block_texts=20))
    linked = [(0, 0, 1), (3_000, 0, 1), (29, 29, 1), (3_001, 29, 1)]
    singletons = [
        (doc_id, doc_id, 0) for doc_id in range(3_000) if doc_id not in (0, 29)
    ]
    assert_same_rows(join.classes(), [*linked, *singletons])
    # An all-pairs comparison would replicate each text to 150 tiles.
    assert tiles[0].count() < 10 * len(texts)


def test_pairs_pruned_by_ring_match_exact_jaccard(spark):
    rng, rows = random.Random(7), []
    for node in range(400):
        # The first three families have overlapping centres; the fourth has no common centre.
        family = node % 4
        centre = (
            range(3 * family, 3 * family + 60) if family < 3 else range(node, node + 12)
        )
        sampled_shingles = rng.sample(centre, len(centre) - rng.randrange(4))
        extra_shingles = {rng.randrange(60, 9_000) for _ in range(rng.randrange(30))}
        rows.append((node, family, 100, list(extra_shingles.union(sampled_shingles))))
    nodes_df = table(
        spark, rows, "node bigint, family bigint, size bigint, shingles array<bigint>"
    )
    ring_by_node = dict(crowds.assign_rings(nodes_df, 0.8).collect())
    assert set(ring_by_node.values()) == {
        crowds.CORE,
        crowds.MIDDLE,
        crowds.FRINGE,
        crowds.APART,
    }

    outcomes = set()
    for (a, family_a, _, left), (b, family_b, _, right) in combinations(rows, 2):
        is_linked = 5 * len(set(left) & set(right)) >= 4 * len({*left, *right})
        outcomes.add((family_a, ring_by_node[a], family_b, ring_by_node[b], is_linked))
    pairs = table(spark, outcomes, "f int, r int, g int, s int, linked boolean")
    left_struct = F.expr("(f AS family, r AS ring)")
    right_struct = F.expr("(g AS family, s AS ring)")
    pruned_pairs = pairs.filter(
        ~crowds.needs_comparison(left_struct, right_struct)
    ).collect()
    assert {pair.linked for pair in pruned_pairs} == {True, False}
    assert all(
        pair.linked == (pair.r == pair.s == crowds.CORE) for pair in pruned_pairs
    )


def test_shingle_in_centre_of_another_family_is_not_treated_as_unique(spark):
    centre_a = list(range(50))
    centre_b = list(range(50, 100))
    shingle_sets = [centre_a, centre_a, centre_a, centre_b, centre_b, centre_a]
    rows = [
        (node, node // 3, 3, node_shingles)
        for node, node_shingles in enumerate(shingle_sets)
    ]
    nodes_df = table(
        spark, rows, "node bigint, family bigint, size bigint, shingles array<bigint>"
    )
    expected = [*[(node, crowds.CORE) for node in range(5)], (5, crowds.MIDDLE)]
    assert_same_rows(crowds.assign_rings(nodes_df, 0.8), expected)


def test_prefix_is_shortened_until_predicted_and_observed_recall_meet_target(
    spark, texts
):
    assert [JoinOptions(threshold=t).prefixes()[0] for t in (0.9, 0.8, 0.5)] == [
        8,
        7,
        2,
    ]
    with pytest.raises(ValueError, match="too few trees"):
        JoinOptions(forest=LshForest(trees=2)).prefixes()

    class OverestimatedRecallForest(LshForest):
        def recall(self, similarity: float, prefix: int) -> float:
            return 1.0

    options = JoinOptions(
        target_recall=0.93, forest=OverestimatedRecallForest(trees=4, depth=6)
    )
    join = JaccardJoin.run(documents(spark, texts), options)
    assert join.prefix < 6 and join.observed_recall >= 0.93


def test_keeps_one_full_row_per_cluster_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [(7, text), (7, text), (9, text + " more"), (None, text), (9, other_text)]
    rows += [(None, "unnamed"), (3, None), (4, ""), (5, "tie"), (5, "TIE")]
    docs = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    join = JaccardJoin.run(docs)
    assert join.survivors().dtypes == docs.dtypes
    expected = [(7, text), (9, other_text), (None, "unnamed"), (3, None), (5, "tie")]
    assert_same_rows(join.survivors().selectExpr("doc_id", "lower(text)"), expected)
    linked = [
        (7, 7, 3),
        (7, 7, 3),
        (9, 7, 3),
        (None, 7, 3),
        (3, 3, 1),
        (4, 3, 1),
        *[(5, 5, 1)] * 2,
    ]
    assert_same_rows(join.classes(), [*linked, (9, 9, 0), (None, None, 0)])


def test_reuses_shuffle_and_splits_skewed_partitions_when_broadcast_is_disabled(
    spark, configure, monkeypatch
):
    texts = [generate_text(seed if seed % 3 else 0, 20) for seed in range(6_000)]
    docs = documents(spark, texts).selectExpr(
        "*", "sha2(string(doc_id), 512) AS filler"
    )
    join = JaccardJoin.run(docs.repartition(8).checkpoint())
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    plan = get_physical_plan(join.survivors(), run=True)
    assert plan.count("skew=true") == 2 and "ReusedExchange [row" in plan
    assert join.survivors().count() == 4_001


def test_empty_input_produces_no_clusters(spark):
    join = JaccardJoin.run(documents(spark, []))
    assert join.classes().collect() == join.survivors().collect() == []


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 150)],
        (300, 300),
    ]
    expected = [(n, 0) for n in range(1, 30)] + [
        (n, 100) for n in [*range(101, 150), 200]
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "a bigint, b bigint")), expected
    )
