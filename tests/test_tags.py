"""Test tag vocabulary learning, multi-hot encoding and co-occurrence counts."""

import pytest

from tests.builders import append_parquet_file, create_df, tickets
from tests.compare import assert_same_rows
from ticketgrid.operators import tags
from ticketgrid.queries.analysis import multi_hot_tags
from ticketgrid.schemas import TAG_VOCABULARY

TAG_LISTS = [["b", "b", "a"], ["a", None, "B"], ["c"], []]


def tickets_with_tags(tag_lists: list[list]):
    return tickets(*[{"type_array": tag_list} for tag_list in tag_lists])


def test_vocabulary_is_ordered_by_occurrences_then_code_point():
    expected = [("a", 0, 2, 2), ("b", 1, 2, 1), ("B", 2, 1, 1), ("c", 3, 1, 1)]
    assert_same_rows(tags.learn_vocabulary(tickets_with_tags(TAG_LISTS)), expected)


def test_large_vocabulary_is_indexed_and_joined_across_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tag_names = [f"tag{i:04d}" for i in range(tags.MAX_INLINE_TAGS + 50)]
    tag_lists = [tag_names[::-1], [tag_names[-1], None, tag_names[-1]], []]
    expected_order = [tag_names[-1], *tag_names[:-1]]
    vocabulary_df = tags.learn_vocabulary(tickets_with_tags(tag_lists))
    assert_same_rows(
        vocabulary_df.select("tag_index", "tag"), enumerate(expected_order)
    )
    encoded_df = tags.multi_hot_encode(
        tickets_with_tags(tag_lists), vocabulary_df
    ).select("type_array", "type_vector")
    assert_same_rows(
        encoded_df,
        [
            (tag_list, [int(tag in tag_list) for tag in expected_order])
            for tag_list in tag_lists
        ],
    )


def test_encoding_with_saved_vocabulary_ignores_unknown_tags(spark, tmp_path):
    append_parquet_file(
        tickets_with_tags(TAG_LISTS), tmp_path / "staged_tickets.parquet"
    )
    vocabulary_path = append_parquet_file(
        create_df(TAG_VOCABULARY.ddl, [("a", 1), ("b", 0)]), tmp_path / "vocabulary"
    )
    encoded_df = multi_hot_tags(spark, str(tmp_path), vocabulary_path).select(
        "type_array", "type_vector"
    )
    assert_same_rows(encoded_df, zip(TAG_LISTS, [[1, 1], [0, 1], [0, 0], [0, 0]]))


def test_cooccurrences_count_each_ticket_once():
    expected = [("a", "b", 2, 3, 2 / 3), ("B", "a", 1, 3, 1 / 3)]
    assert_same_rows(
        tags.count_cooccurrences(tickets_with_tags([*TAG_LISTS, ["a", "b"]])), expected
    )


@pytest.mark.parametrize("size", [62, 63, 64])
def test_encoding_handles_index_gaps_and_duplicates_at_any_vocabulary_size(size):
    tag_names = [f"tag{i}" for i in range(size)]
    entries = [(tag, 3 * i + 1) for i, tag in enumerate(tag_names)] + [
        (tag_names[0], 999),
        (None, 0),
    ]
    encoded_df = tags.multi_hot_encode(
        tickets_with_tags([[tag_names[-1], tag_names[0]]]),
        create_df(TAG_VOCABULARY.ddl, entries),
    )
    assert encoded_df.first().type_vector == [1, *[0] * (size - 2), 1]
