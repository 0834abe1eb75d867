"""Test physical plans for scan pruning, shuffles and skew handling."""

import contextlib
import io
import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import list_data_files, append_parquet_file, holidays, raw_tickets
from tests.compare import assert_same_rows
from ticketgrid.config import KEEP_ALL_TICKETS_OPTIONS, Period
from ticketgrid.models import volume
from ticketgrid.operators import cleaning, context, enrichment, feeds, relational
from ticketgrid.operators.cells import count_tickets_by_cell
from ticketgrid.queries import inputs
from ticketgrid.queries.inputs import load
from ticketgrid.schemas import AIR_RESPONSES, STAGED_TICKETS, TICKETS
from ticketgrid.sources.tables import read_table

ROW_COUNT = 60_000


def get_physical_plan(df: DataFrame, *, run: bool = False) -> str:
    """Return the physical plan. If `run` is set, execute the query to get the final AQE plan."""
    if run:
        df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


@pytest.fixture
def data_dir(data_root, configure) -> str:
    configure("spark.sql.maxMetadataStringLength", "2000")
    return str(data_root / "sf0.001")


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Disable auto-broadcast and return data where a third of the rows share a cell and date."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    coord_expr = "double(if(id % 3 = 0, 0, id))"
    return spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        *[
            f"{coord_expr} AS {axis}"
            for axis in ["lat", "long", "rounded_lat", "rounded_lon"]
        ],
        *[f"string(id) AS {name}" for name in ["subdistrict", "district", "province"]],
        *[f"sqrt(id) AS {measure}" for measure in ["pm2_5", "precipitation_mm"]],
        *["id AS append_seq", "2024 AS year", "2 AS week", "DATE '2024-01-10' AS date"],
        "array('tag') AS type_array",
    )


def test_cleaning_avoids_shuffle_and_prunes_free_text_columns(spark, data_dir):
    plan = get_physical_plan(cleaning.clean(load(spark, data_dir, TICKETS)))
    assert not re.search("Exchange|remark|photo|Python", plan)
    assert "Not(EqualTo(type,{}))" in plan


@pytest.mark.parametrize("pattern", ["", "/*.parquet"])
def test_spread_read_scales_partition_count_with_input_size(
    spark, tmp_path, monkeypatch, pattern
):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    raw_df = raw_tickets(*[{}] * 50 * num_partitions)
    (file,) = list_data_files(append_parquet_file(raw_df, tmp_path))
    bytes_per_task = file.stat().st_size // num_partitions
    monkeypatch.setattr(
        "ticketgrid.sources.tables.SPREAD_BYTES_PER_TASK", bytes_per_task
    )
    repartitioned_df = read_table(spark, f"{tmp_path}{pattern}", TICKETS, spread=True)
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 50
    )
    assert_same_rows(repartitioned_df, raw_df)


def test_enrichment_has_only_equi_joins_and_scans_each_table_once(spark, data_dir):
    plan = get_physical_plan(inputs.features(spark, data_dir))
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|SortAggregate|Python", plan
    )
    assert plan.count("FileScan") == 4


def test_model_scoring_has_only_equi_joins(spark, data_dir, tmp_path):
    tables = load(spark, data_dir, STAGED_TICKETS), *inputs.context(data_dir).read(
        spark
    )
    panel_df = enrichment.build_cell_day_panel(*tables).checkpoint()
    volume.train(panel_df, str(tmp_path))
    assert not re.search(
        "NestedLoop|Cartesian",
        get_physical_plan(volume.predict(panel_df, str(tmp_path))),
    )


def test_backfill_pushes_down_date_filter_to_all_large_scans(spark, data_dir):
    tables = load(spark, data_dir, STAGED_TICKETS), *inputs.context(data_dir).read(
        spark
    )
    day = tables[0].first().date
    plan = get_physical_plan(enrichment.enrich_period(*tables, Period(day, day)))
    assert plan.count(f"LessThanOrEqual(date,{day})") == 3


def test_response_body_and_timestamps_are_parsed_once(spark, data_dir):
    plan = get_physical_plan(
        feeds.build_daily_air_series(load(spark, data_dir, AIR_RESPONSES))
    )
    assert plan.count("StructField(hourly") == plan.count("RLIKE") == 1
    assert "SortAggregate" not in plan


def test_request_join_switches_from_broadcast_to_shuffle_above_limit(
    spark, data_dir, configure
):
    configure("spark.sql.files.maxPartitionBytes", "200")
    requests_df = feeds.AIR.requests(
        count_tickets_by_cell(load(spark, data_dir, STAGED_TICKETS))
    )
    service = inputs.recorded(spark, data_dir, feeds.AIR)
    broadcast_df = service.answer(feeds.AIR.name, requests_df)
    shuffled_df = replace(service, broadcast_limit=1).answer(
        feeds.AIR.name, requests_df
    )
    assert "hashpartitioning" not in get_physical_plan(broadcast_df, run=True)
    assert re.search(
        r"ShuffledHashJoin \[.*response_id.*BuildLeft",
        get_physical_plan(shuffled_df, run=True),
    )
    assert broadcast_df.count() == requests_df.count()
    assert_same_rows(broadcast_df.select(shuffled_df.columns), shuffled_df)


@pytest.mark.parametrize(
    "options", [enrichment.DEFAULT_ENRICHMENT, KEEP_ALL_TICKETS_OPTIONS]
)
def test_enrichment_splits_skewed_partition(skewed, options):
    features_df = enrichment.enrich(skewed, holidays(), skewed, skewed, options)
    assert "skew=true" in get_physical_plan(features_df, run=True)


@pytest.mark.parametrize("broadcast_limit", [0, ROW_COUNT])
def test_late_data_merge_splits_skewed_partition_at_any_broadcast_limit(
    skewed, broadcast_limit
):
    tables = (skewed, holidays(), skewed, skewed)
    is_late = F.col("append_seq") < 3
    features_df = enrichment.enrich_affected(
        *tables, is_late, broadcast_limit=broadcast_limit
    )
    assert "skew=true" in get_physical_plan(features_df, run=True)
    assert features_df.count() == ROW_COUNT // 3 + 2


def test_rain_lookback_join_splits_skewed_partition(skewed):
    assert "skew=true" in get_physical_plan(
        context.join_rain_lookback(skewed, skewed), run=True
    )


def test_lookup_join_splits_skewed_partition_unlike_plain_join(skewed):
    facts_df = skewed.withColumn("key", F.col("lat").cast("string"))
    totals_df = facts_df.groupBy("key").count()
    assert "skew=true" not in get_physical_plan(
        facts_df.join(totals_df, "key", "left"), run=True
    )
    assert "skew=true" in get_physical_plan(
        relational.lookup_join(facts_df, totals_df, ["key"], "left"), run=True
    )


def test_fan_out_join_distributes_hot_key_across_tasks(skewed):
    series_df = (
        skewed.select("lat").distinct().withColumn("day", F.explode(F.lit([1, 2, 3])))
    )
    joined_df = relational.fan_out_join(
        skewed[["lat", "append_seq"]], series_df, ["lat"], "append_seq"
    )
    with_task_df = joined_df.withColumn("task", F.spark_partition_id()).checkpoint()
    assert (
        with_task_df.count()
        == with_task_df.drop("task").distinct().count()
        == 3 * ROW_COUNT
    )
    assert (
        with_task_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < 0.05 * 3 * ROW_COUNT
    )


@pytest.mark.parametrize("slice_size, shuffles", [(64, 2), (ROW_COUNT, 0)])
def test_fan_out_join_shuffles_each_side_at_most_once(skewed, slice_size, shuffles):
    facts_df = skewed[["lat", "append_seq"]]
    series_df = skewed[["lat", "pm2_5"]].filter("append_seq < 9")
    joined_df = relational.fan_out_join(
        facts_df, series_df, ["lat"], "append_seq", slice_size
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == shuffles
