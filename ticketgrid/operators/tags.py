"""Validation, vocabulary learning and encoding for complaint tags."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.tags import distinct_tags
from ticketgrid.operators.relational import lookup_join, with_row_index

# A list of tags, or a table with a ``tag`` column.
Vocabulary = Sequence[str] | DataFrame

# Vocabulary tables up to this size are inlined in the plan as literals. Larger ones are joined.
MAX_INLINE_TAGS = 1_000

# Encoding stores a ticket's tags in a 64-bit mask, so it falls back to a join at a lower threshold.
_MASK_BITS = 63


def collect_if_small(
    vocabulary: Vocabulary, limit: int = MAX_INLINE_TAGS
) -> Vocabulary:
    """Collect a small vocabulary table into a list, ordered by ``tag_index`` if present.

    Lists and tables that exceed `limit` are returned unchanged.
    """
    if not isinstance(vocabulary, DataFrame):
        return vocabulary
    sort_column = "tag_index" if "tag_index" in vocabulary.columns else "tag"
    rows = vocabulary.select(sort_column, "tag").dropna().take(limit + 1)
    if len(rows) > limit:
        return vocabulary
    return list(dict.fromkeys(tag for _, tag in sorted(rows)))


def with_unknown_tags(tickets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``unknown_tags``: the tags in ``type_array`` with no exact match in the vocabulary."""
    vocabulary = collect_if_small(vocabulary)
    if not isinstance(vocabulary, DataFrame):
        unknown_tags = F.filter("type_array", lambda tag: ~tag.isin(*vocabulary))
        return tickets.withColumn("unknown_tags", unknown_tags)
    unmatched_tags = _explode_distinct_tag_arrays(tickets).join(
        vocabulary.select("tag"), "tag", "left_anti"
    )
    unknown_by_array = unmatched_tags.groupBy("type_array").agg(
        F.collect_list("tag").alias("unknown_tags")
    )
    joined = lookup_join(tickets, unknown_by_array, ["type_array"], "left")
    return joined.withColumn("unknown_tags", F.coalesce("unknown_tags", F.array()))


def learn_vocabulary(tickets: DataFrame) -> DataFrame:
    """Return each tag's counts and ``tag_index``, by descending frequency and then code point."""
    occurrences = tickets.select(
        "type_array", F.posexplode("type_array").alias("at", "tag")
    )
    is_first_in_row = F.array_position("type_array", F.col("tag")) == F.col("at") + 1
    counts = (
        occurrences.filter(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_if(is_first_in_row).alias("n_tickets"),
        )
    )
    ranked = with_row_index(counts.orderBy(F.desc("n_occurrences"), "tag"), "tag_index")
    return ranked.select(
        "tag", F.col("tag_index").cast("int"), "n_occurrences", "n_tickets"
    )


def multi_hot_encode(tickets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``type_vector``, a multi-hot vector over a learned vocabulary. Unknown tags are ignored.

    ``tag_index`` only orders the tags, so a pruned vocabulary leaves no gaps in the vector.
    """
    resolved_vocabulary = collect_if_small(vocabulary, _MASK_BITS)
    if not isinstance(resolved_vocabulary, DataFrame):
        tags = F.lit(resolved_vocabulary).cast("array<string>")

        def set_tag_bit(mask: Column, tag: Column) -> Column:
            # Positions are 1-based, so all unknown tags map to bit 0, which is never read.
            position = F.coalesce(F.array_position(tags, tag).cast("int"), F.lit(0))
            return mask.bitwiseOR(F.call_function("shiftleft", F.expr("1L"), position))

        encoded = tickets.withColumn(
            "_held", F.aggregate("type_array", F.expr("0L"), set_tag_bit)
        )
        vector = F.array(
            *[
                F.expr(f"int(bit_get(_held, {i + 1}))")
                for i in range(len(resolved_vocabulary))
            ]
        )
    else:
        unique_tags = (
            vocabulary.groupBy("tag")
            .agg(F.min("tag_index").alias("tag_index"))
            .dropna()
        )
        tag_positions = with_row_index(unique_tags.orderBy("tag_index", "tag"), "place")
        matched_tags = _explode_distinct_tag_arrays(tickets).join(tag_positions, "tag")
        positions_by_array = matched_tags.groupBy("type_array").agg(
            F.collect_list("place").alias("_held")
        )
        encoded = lookup_join(tickets, positions_by_array, ["type_array"], "left")
        vector = F.transform(
            F.sequence(F.lit(0), F.lit(tag_positions.count() - 1)),
            lambda index: F.when(F.array_contains("_held", index), 1).otherwise(0),
        )
    return encoded.withColumn("type_vector", vector.cast("array<int>")).drop("_held")


def explode_tags(tickets: DataFrame) -> DataFrame:
    """Explode each ticket into one row per distinct non-null ``tag``."""
    return tickets.withColumn("tag", F.explode(distinct_tags(F.col("type_array"))))


def count_cooccurrences(tickets: DataFrame) -> DataFrame:
    """Count the tickets with both tags and with either tag, for each co-occurring tag pair.

    Tickets are first aggregated by distinct tag set, so pairs are generated once per set and
    only between tags on the same ticket.
    """
    tag_set = F.array_sort(distinct_tags(F.col("type_array")))
    tag_set_counts = tickets.groupBy(tag_set.alias("tags")).agg(F.count("*").alias("n"))
    exploded = tag_set_counts.select("*", F.posexplode("tags").alias("at", "tag_a"))
    subsequent_tags = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = (
        exploded.select("tag_a", F.explode(subsequent_tags).alias("tag_b"), "n")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n").alias("n_both"))
    )
    totals = exploded.groupBy("tag_a").agg(F.sum("n"))
    pairs = lookup_join(pairs, totals.toDF("tag_a", "n_a"), ["tag_a"], "inner")
    pairs = lookup_join(pairs, totals.toDF("tag_b", "n_b"), ["tag_b"], "inner")
    pair_counts = pairs.selectExpr(
        "tag_a", "tag_b", "n_both", "n_a + n_b - n_both AS n_either"
    )
    return pair_counts.withColumn("overlap", F.col("n_both") / F.col("n_either"))


def _explode_distinct_tag_arrays(tickets: DataFrame) -> DataFrame:
    return (
        tickets.select("type_array")
        .distinct()
        .withColumn("tag", F.explode("type_array"))
    )
