"""Scalability tests: skewed keys, long graph chains, query plans and checkpoint directories."""

import random
import statistics
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from reliefgrid.operators import ordering, reshape
from reliefgrid.operators.components import with_component_id
from reliefgrid.operators.lookup import Lookup, two_sided_skew_join
from reliefgrid.operators.reports import build_sorted_report
from reliefgrid.plans import lake_audits
from reliefgrid.plans.consolidate import build_dated_facts
from reliefgrid.plans.sheet_families import cluster_similar_sheets
from reliefgrid.queries import dashboards, sheets
from reliefgrid.queries.inputs import HostedSheets, lake_from_tables
from reliefgrid.schemas import FIVE_W, OPCEN
from reliefgrid.sources.files import add_file_identifiers, list_files
from reliefgrid.sources.scans import scan_sheets, scan_workbooks
from reliefgrid.sources.tables import Tables
from reliefgrid.workspace import (
    lazy_persistent,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    run_concurrently,
)
from tests.brute_force.expected import cluster_sheets
from tests.brute_force.steps import connected_components
from tests.support import (
    assert_same_rows,
    configured,
    get_executed_plan,
    shuffled_bytes,
    written_plans,
)


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_grid(rows_df, cells_expr: str):
    """Build a grid from ``source_id`` and ``row_no`` columns and a SQL expression for the cells."""
    return rows_df.selectExpr(
        "*", "'log' AS file_name", "9 AS header_row", f"{cells_expr} AS cells"
    )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    keys_df = spark.range(100).toDF("key")
    lookup = Lookup.build(
        keys_df.withColumn("text", F.repeat(F.lit("x"), 10_000)), "key"
    )
    assert lookup.size_in_bytes > 1_000_000
    assert "BroadcastHashJoin" in get_executed_plan(lookup.join(keys_df))
    with configured(spark, {"spark.reliefgrid.broadcastLimitBytes": "1000000"}):
        assert "Broadcast" not in get_executed_plan(lookup.join(keys_df))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    left_df = spark.range(0, 900, 1, 9).selectExpr(
        "nullif(greatest(id % 60, 20), 21) AS key", "id"
    )
    right_df = spark.range(80).selectExpr("nullif(id % 40, 30) AS other", "id AS value")
    expected_df = left_df.join(
        right_df, F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    assert_same_rows(
        Lookup.build(right_df.toDF("key", "value"), "key").join(left_df, how),
        expected_df,
    )


@pytest.mark.parametrize("partitions, content", [(64, "0"), (1, "id")])
def test_lookup_join_spreads_hot_key_across_tasks(
    spark, as_on_a_cluster, partitions, content
):
    key_expr = "if(id % 10 = 0, id, 0) AS key"
    skewed_df = spark.range(0, 6400, 1, partitions).selectExpr(
        key_expr, f"{content} AS content"
    )
    lookup = Lookup.build(
        spark.range(6400).selectExpr("id AS key", "id AS value"), "key"
    )
    assert largest_task_share(lookup.join(skewed_df, "inner")) < 0.3


def test_two_sided_skew_join_spreads_hot_key_across_tasks(spark, as_on_a_cluster):
    skewed_df = spark.range(400).selectExpr("greatest(id, 300) AS key", "id")
    pairs_df = two_sided_skew_join(skewed_df, skewed_df.toDF("key", "other"), ["key"])
    assert pairs_df.count() == pairs_df.distinct().count() == 301**2 + 99
    assert largest_task_share(pairs_df) < 0.3


def test_single_large_sheet_is_spread_across_tasks(spark, as_on_a_cluster):
    rows_df = spark.range(9, 300_010).selectExpr("1L AS source_id", "id AS row_no")
    facts_df = reshape.extract_facts(
        materialize(make_grid(rows_df, "array(if(row_no = 9, 'Rice', '2'))"))
    )
    assert facts_df.count() == 300_000
    assert largest_task_share(facts_df) < 0.3


def test_rank_lag_and_median_are_correct_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(1)
    group_sizes = {"hot": 2000, "even": 10, "odd": 7, "one": 1, None: 4}
    values_by_group = {
        group: [float(rng.randrange(900)) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    records = [
        (group, value) for group, values in values_by_group.items() for value in values
    ]
    df = spark.createDataFrame(
        [(*record, i) for i, record in enumerate(records)],
        "g string, v double, id long",
    )

    expected_medians = {
        (g, len(values), statistics.median(values))
        for g, values in values_by_group.items()
    }
    assert set(ordering.exact_medians(df, ["g"], "v").collect()) == expected_medians
    ranked_df = ordering.with_rank(df, [F.desc("id")], "rank")
    assert all(row.rank == len(records) - row.id for row in ranked_df.collect())
    assert largest_task_share(ranked_df.filter("rank > 0")) < 0.6
    lagged_rows = ordering.with_previous_value(df, ["g"], ["id"], "id").collect()
    assert len(lagged_rows) == len(records) - len(group_sizes)
    assert all(row.previous_id == row.id - 1 for row in lagged_rows)


def test_connected_components_of_long_chain_star_and_random_graph(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 4000), 3000)
    random_edges = {(rng.randrange(200), rng.randrange(200)) for _ in range(130)}
    edges = [
        *zip(chain, chain[1:]),
        *[(5999, leaf) for leaf in range(4000, 5999)],
        *random_edges,
    ]
    random_components = connected_components(
        range(200), lambda a, b: (a, b) in random_edges or (b, a) in random_edges
    )
    expected = {node: min(random_components.get(node, [node])) for node in range(1000)}
    expected |= dict.fromkeys(chain, 1000) | dict.fromkeys(range(4000, 6000), 4000)
    actual_df = with_component_id(
        spark.range(6000), "id", spark.createDataFrame(edges, "a long, b long")
    )
    assert dict(actual_df.collect()) == expected


@pytest.mark.parametrize("pool", [40, 150])
def test_clustering_matches_brute_force_on_randomly_overlapping_sheets(spark, pool):
    rng = random.Random(pool)
    weights = [1 / (line + 1) ** 0.5 for line in range(pool)]
    lines_by_sheet = {
        n: set(rng.choices(range(pool), weights, k=rng.randint(1, 7)))
        for n in range(pool // 2)
    }
    rows = [
        (source_id, 10 + line)
        for source_id, lines in lines_by_sheet.items()
        for line in lines
    ]
    rows_df = spark.createDataFrame(rows, "source_id long, row_no long")
    assert_same_rows(
        cluster_similar_sheets(make_grid(rows_df, "array_repeat(string(row_no), 5)")),
        cluster_sheets(lines_by_sheet),
    )


def test_large_family_is_clustered_without_pairwise_comparison(spark):
    """All 60,000 sheets share one row and half share four more, giving over a billion pairs."""
    rows_df = spark.range(360_000).selectExpr(
        "id div 6 AS source_id", "10 + id % 6 AS row_no"
    )
    prefix_expr = "if(row_no = 10 OR row_no < 15 AND source_id < 30000, -1, source_id)"
    families_df = cluster_similar_sheets(
        make_grid(rows_df, f"array_repeat(concat({prefix_expr}, ':', row_no), 5)")
    )
    assert dict(families_df.groupBy("family_size").count().collect()) == {
        1: 30_000,
        30_000: 30_000,
    }


def test_large_low_overlap_families_stay_separate_without_pairwise_comparison(spark):
    """Three families have 30,000 identical sheets each; any two share two of their five rows."""
    rows_df = spark.range(450_000).selectExpr(
        "id div 5 AS source_id", "10 + id % 5 AS row_no"
    )
    cell_expr = (
        "substr('abcdx' || 'abefy' || 'cdefz', source_id % 3 * 5 + row_no - 9, 1)"
    )
    families_df = cluster_similar_sheets(
        make_grid(rows_df, f"array_repeat({cell_expr}, 5)")
    )
    sizes_df = families_df.select("family_id", "family_size").distinct()
    assert dict(sizes_df.collect()) == dict.fromkeys(range(3), 30_000)


def test_large_near_duplicate_families_stay_separate_without_pairwise_comparison(spark):
    """Two families of 20,000 share two of their seven rows, and no three sheets are identical."""
    rows_df = spark.range(280_000).selectExpr(
        "id div 7 AS source_id", "10 + id % 7 AS row_no"
    )
    family_expr = "source_id % 2"
    pair_expr = "source_id % 20000"
    prefix_expr = f"CASE WHEN row_no < 12 THEN -1 WHEN row_no < 16 THEN {family_expr} ELSE {pair_expr} END"
    families_df = cluster_similar_sheets(
        make_grid(rows_df, f"array_repeat(concat({prefix_expr}, ':', row_no), 5)")
    )
    sizes_df = families_df.select("family_id", "family_size").distinct()
    assert dict(sizes_df.collect()) == dict.fromkeys(range(2), 20_000)


def test_exact_duplicates_across_files_do_not_multiply_near_duplicate_pairs(spark):
    lake_df = spark.range(100_000).selectExpr(
        "string(id % 2) AS record_hash",
        "timestampadd(DAY, id % 2, timestamp_ntz '2025-01-01') AS start_date",
        "string(id) AS source_filename",
        *[f"'x' AS {name}" for name in ("mun_code", "barangay", "materials_service")],
        "1d AS item_count",
    )
    assert lake_audits.find_near_duplicates(lake_df).collect() == [("0", "1", 1, False)]


def test_sorted_report_shuffles_narrow_facts_before_joining(spark, sample_folder):
    run = HostedSheets(spark, sample_folder).consolidated(FIVE_W)
    plan = get_executed_plan(
        build_sorted_report(run.facts, run.items, run.places, FIVE_W, run.settings)
    )
    after_shuffle, before_shuffle = plan.split(" Exchange ")
    assert before_shuffle.startswith("rangepartitioning(source_id")
    assert "Join" in after_shuffle and "Join" not in before_shuffle


def test_both_reports_of_a_run_share_one_shuffle(spark, sample_folder, tmp_path):
    def publish_and_measure_shuffle(run, name: str) -> tuple[bytes, int]:
        with shuffled_bytes(spark) as shuffle_sizes:
            part_files = sorted(
                Path(run.publish(f"{tmp_path}/{name}").report_path).glob("part-*")
            )
        return b"".join(
            part.read_bytes().partition(b"\n")[2] for part in part_files
        ), sum(shuffle_sizes)

    baseline_run = HostedSheets(spark, sample_folder).consolidated(FIVE_W)
    presorted_run = baseline_run.sorted_once()
    for runs in [
        (baseline_run, presorted_run),
        (baseline_run.as_daily_report(), presorted_run.as_daily_report()),
    ]:
        names = [
            f"{runs[0].report_format.name}-{variant}" for variant in ("alone", "shared")
        ]
        (expected, baseline_shuffle), (actual, presorted_shuffle) = map(
            publish_and_measure_shuffle, runs, names
        )
        assert actual == expected and presorted_shuffle < baseline_shuffle / 5


def test_join_by_rank_avoids_shuffle(spark):
    left_df = (
        spark.range(1, 60_001).filter("id % 7 > 0").selectExpr("-id AS a", "id AS rank")
    )
    right_df = spark.range(5, 60_005).filter("id % 11 > 0").selectExpr("id AS rank")
    right_df = right_df.withColumn("b", F.expr("if(rank % 3 = 0, null, rank)"))
    joined_df = ordering.join_by_rank(left_df, right_df, "rank")
    assert "Exchange" not in get_executed_plan(
        joined_df
    ) and not spark.catalog.listTables(pattern="reliefgrid*")
    assert joined_df.columns == ["rank", "a", "b"]
    assert_same_rows(joined_df, left_df.join(right_df, "rank"))


def test_sort_partition_count_scales_with_report_size(spark, sample_folder, tmp_path):
    run = HostedSheets(spark, sample_folder).consolidated(OPCEN)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    with mock.patch(
        "reliefgrid.operators.reports.FACTS_PER_RANGE", run.fact_count // num_partitions
    ):
        path = run.publish(str(tmp_path)).report_path
    assert len(list(Path(path).glob("part-*"))) >= num_partitions


def test_fact_extraction_avoids_shuffle_and_python_udfs(spark, sample_folder):
    rows_df = Tables(spark, sample_folder)["sheet_rows"]
    multi_file_df = materialize(
        rows_df.repartition(spark.sparkContext.defaultParallelism)
    )
    plan = get_executed_plan(build_dated_facts([scan_sheets(multi_file_df)]))
    assert "Python" not in plan and " Exchange" not in plan and "Sort" not in plan


def test_workbook_scan_shuffles_only_file_paths(spark, tmp_path):
    with written_plans() as plans:
        facts_df = build_dated_facts(
            [scan_workbooks(add_file_identifiers(list_files(spark, str(tmp_path))))]
        )
    (decode_plan,) = plans
    assert "hashpartitioning(path" in decode_plan and "file_bytes" not in decode_plan
    plan = get_executed_plan(facts_df)
    assert (
        "Exchange" not in plan and "Join" not in plan and plan.count("levenshtein") == 1
    )


def test_unpivoting_stays_in_the_jvm_and_classifies_headers_once(spark, sample_folder):
    with written_plans() as plans:
        plans.append(get_executed_plan(sheets.unpivot_activities(spark, sample_folder)))
    assert "Python" not in "".join(plans)
    assert "".join(plans).count("levenshtein") == 1
    assert "EqualTo(sheet_name,Chapter Relief), GreaterThan(row_no,9)" in plans[-1]


def test_dashboard_prunes_unused_columns(spark, sample_folder):
    assert "remarks" not in get_executed_plan(
        dashboards.people_reached(spark, sample_folder)
    )


def test_month_filter_prunes_lake_partitions(spark, odd_folder):
    lake = lake_from_tables(Tables(spark, odd_folder))
    plan = get_executed_plan(
        lake.read("activity_month").filter("activity_month = '2024-11'")
    )
    assert "2024-11" in plan.partition("PartitionFilters")[2].partition("]")[0]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(materialize(spark.range(5)).inputFiles()[0].removeprefix("file://"))

    outer_file = create_scratch_file()
    get_persistent_file = lazy_persistent(create_scratch_file)
    with scratch_scope():
        scoped_file, _ = run_concurrently(
            spark, create_scratch_file, get_persistent_file
        )
        assert scoped_file.exists()
    assert (
        outer_file.exists()
        and get_persistent_file().exists()
        and not scoped_file.exists()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
