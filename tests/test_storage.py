import math
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, desc, expr, lit, raise_error

from termgrid.catalog import all_queries
from termgrid.plans.headlines.associations import term_centrality
from termgrid.plans.places.changes import geo_changes_upsert, matches_refresh
from termgrid.storage.files import Location
from termgrid.storage.key_ranges import numeric_sort_key, target_rows_per_file
from termgrid.storage.keyed_table import BASE_DELIVERY, Content, KeyedTable
from termgrid.storage.line_ledger import merge_new_lines
from termgrid.storage.places import StoredPlaces
from termgrid.storage.scratch import (
    Workspace,
    get_checkpoint_root,
    materialize,
    materialize_counted,
    scratch_scope,
)
from termgrid.storage.sinks import write_text_single
from tests.made_up_tables import make_edge_case_rows, write_tables
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    make_df,
    stop_at_commit,
    collect_tuples,
    unreadable,
)

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


def get_input_files(df):
    return {Path(urlparse(file).path) for file in df.inputFiles()}


def count_parquet_rows(files):
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_upsert_replaces_or_deletes_all_rows_for_key(spark, table):
    assert collect_tuples(table.read()) == []
    table.append(
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), ("c", 4)], SCHEMA), BASE_DELIVERY
    )
    table.upsert(
        make_df(spark, [("a", 5), ("b", None), ("d", 6)], SCHEMA),
        "second",
        col("value").isNull(),
    )
    table.append(make_df(spark, [("b", 7)], SCHEMA), "third")
    assert sorted(collect_tuples(table.read())) == [
        ("a", 5),
        ("b", 7),
        ("c", 4),
        ("d", 6),
    ]
    assert table.read_base().count() == 4


def test_replace_overwrites_selected_keys_or_whole_table(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA), "first")
    table.replace(
        make_df(spark, [("a", 4), ("a", 5)], SCHEMA),
        "second",
        keys=make_df(spark, ["a", "b"], "key string"),
    )
    assert sorted(collect_tuples(table.read())) == [("a", 4), ("a", 5), ("c", 3)]
    table.replace(make_df(spark, [("d", 6)], SCHEMA), "third")
    assert collect_tuples(table.read()) == [("d", 6)]


def test_interrupted_merge_leaves_table_unchanged_and_retry_is_idempotent(spark, table):
    df = make_df(spark, [("a", 1)], SCHEMA)
    agg_exprs = [expr("sum(value) AS value")]
    table.merge(df, "first", agg_exprs)
    with stop_at_commit(1, table.path):
        table.merge(df, "second", agg_exprs)
    assert collect_tuples(table.read()) == [("a", 1)]
    assert len(table.unused_files()) == 1
    for delivery in ("second", "second", "first"):
        table.merge(df, delivery, agg_exprs)
    assert collect_tuples(table.read()) == [("a", 2)]


def test_repeated_upserts_compact_into_one_segment(spark, table):
    for batch_id in range(4):
        table.upsert(
            make_df(spark, [("a", batch_id), (f"k{batch_id}", batch_id)], SCHEMA),
            batch_id,
        )
    assert sorted(collect_tuples(table.read())) == [
        ("a", 3),
        ("k0", 0),
        ("k1", 1),
        ("k2", 2),
        ("k3", 3),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    reopened = KeyedTable(spark, table.path, SCHEMA, ["key"])
    assert [reopened.has(batch_id) for batch_id in (0, 3, 4)] == [True, True, False]


def test_merging_contiguous_keys_has_low_read_write_and_space_amplification(
    spark, tmp_path
):
    def merge_key_range(start, end, delivery):
        df = spark.range(start, end).selectExpr("concat('B', id) AS key", "1L AS value")
        table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], numeric_sort_key("key")
        )
        files_before = get_input_files(table.read())
        candidate_files = get_input_files(table.read_around(df))
        with unreadable(files_before - candidate_files):
            table.merge(df, delivery, [expr("sum(value) AS value")])
        return (
            table,
            count_parquet_rows(candidate_files),
            count_parquet_rows(get_input_files(table.read()) - files_before),
        )

    num_rows = 200_000
    merge_key_range(0, num_rows, "all")
    for i in range(10):
        table, rows_read, rows_rewritten = merge_key_range(
            19_000 * i, 19_000 * i + 200, f"part {i}"
        )
        assert rows_read == rows_rewritten < 0.1 * num_rows
        assert (
            count_parquet_rows(tmp_path.glob("segments/**/*.parquet")) < 1.1 * num_rows
        )
    assert table.unused_files() == [] and len(get_input_files(table.read())) < 50
    assert collect_tuples(table.read().selectExpr("count(*)", "sum(value)")) == [
        (num_rows, num_rows + 2000)
    ]


def test_file_count_grows_with_table_and_hot_key_spans_multiple_files(spark, table):
    file_counts = []
    for batch_id, (start, end) in enumerate([(0, 3000), (3000, 90_000)]):
        table.append(
            spark.range(start, end).selectExpr(
                "if(id % 3 = 0, '5x', string(id)) key", "id value"
            ),
            batch_id,
        )
        file_counts.append(len(get_input_files(table.read())))
    assert file_counts[1] > 4 * file_counts[0]
    assert max(
        count_parquet_rows([file]) for file in get_input_files(table.read())
    ) <= target_rows_per_file(90_000)

    files_before = get_input_files(table.read())
    hot_key_df = make_df(spark, [("5x", -1)], SCHEMA)
    table.append(hot_key_df, 2)
    assert (
        len(files_before - get_input_files(table.read())) == 1
        and table.lookup(hot_key_df).count() == 30_001
    )
    table.upsert(hot_key_df, 3)
    assert (
        collect_tuples(table.lookup(hot_key_df)) == [("5x", -1)]
        and table.read().count() == 60_000 + 1
    )


def test_random_upserts_across_small_files_match_reference_dict(
    spark, table, tiny_tasks
):
    rng, expected = random.Random(0), {}
    keys = [
        "",
        "é",
        "\U0001f370",
        "\uffff",
        "x" * 100 + "a",
        "x" * 100 + "b",
        *map(str, range(300)),
    ]
    for batch_id, size in enumerate([200, 5, 8, 60, 3]):
        changes = {
            key: rng.choice([None, batch_id, batch_id])
            for key in rng.sample(keys, size) + rng.sample(keys[:6], 3)
        }
        table.upsert(
            make_df(spark, changes.items(), SCHEMA), batch_id, col("value").isNull()
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert len(get_input_files(table.read())) > 8
    assert_same_rows(
        collect_tuples(
            table.lookup(make_df(spark, [(key,) for key in keys], "key string"))
        ),
        expected.items(),
    )


def test_spatial_lookup_skips_files_far_from_query_points(spark, tmp_path):
    places = spark.range(90_000).selectExpr(
        "'B' AS side",
        "id AS line_id",
        "'B1' AS rec_id",
        "id % 300 * 90d - 9000 AS x",
        "id div 300 * 90d - 9000 AS y",
    )
    store = StoredPlaces(spark, str(tmp_path), radius=100)
    store.add(places.withColumn("terms", array(lit("tea"))), "all")
    centers = [(0.0, 0.0), (12_345.0, -6000.0)]

    def is_distant(file):
        points = pq.ParquetFile(file).read(["x", "y"])
        return all(
            math.dist(point, center) > 1000
            for point in collect_tuples(points)
            for center in centers
        )

    distant_files = list(filter(is_distant, get_input_files(store.table.read())))
    assert count_parquet_rows(distant_files) > 45_000
    with unreadable(distant_files):
        candidates = set(
            collect_tuples(
                store.around(make_df(spark, centers, "x double, y double"), "B")
            )
        )
    expected = {
        point
        for point in collect_tuples(places.select("x", "y"))
        for center in centers
        if math.dist(point, center) <= 100
    }
    assert expected and expected <= candidates


@pytest.mark.parametrize(
    "is_old", ["line_id < 9000", "line_id % 1000 != 7", "line_id % 1000 = 7", "false"]
)
def test_merges_only_new_lines_without_hashing_or_shuffling_text(
    spark, table, capsys, is_old
):
    lines = spark.range(-70, 10_000).selectExpr(
        "id AS line_id", "TIMESTAMP_NTZ '2024-01-01' AS at", "string(id) line"
    )
    lines, merged_batches = materialize(lines), []

    def merge(new_lines, delivery):
        merged_batches.append(new_lines)
        table.append(
            new_lines.selectExpr("'lines' AS key", "count(*) AS value"), delivery
        )

    merge_new_lines(table, lines.filter(is_old), "at", merge)
    merge_new_lines(
        table, lines.withColumn("line", raise_error("a text was read")), "at", merge
    )
    new_ids_df = merged_batches[1].select("line_id")
    assert sorted(collect_tuples(new_ids_df)) == sorted(
        collect_tuples(lines.filter(f"NOT ({is_old})").select("line_id"))
    )
    new_ids_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(line_id," in plan


def test_line_ids_can_restart_each_day(spark, table):
    def merge(new_lines, delivery):
        table.append(
            new_lines.selectExpr("string(at) AS key", "line_id AS value"), delivery
        )

    for day in ("2024-01-01", "2024-01-02", "2024-01-01"):
        merge_new_lines(
            table,
            spark.range(3).selectExpr("id AS line_id", f"TIMESTAMP_NTZ '{day}' AS at"),
            "at",
            merge,
        )
    assert table.read().count() == 6


def test_data_files_contain_only_live_rows(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA), 0)
    table.upsert(make_df(spark, [("a", None), ("b", 0)], SCHEMA), 1, col("value") == 0)
    assert_same_rows(
        collect_tuples(spark.read.parquet(*table.read().inputFiles())),
        [("a", None), ("c", 3)],
    )


def test_deleted_key_stays_deleted_after_later_rewrites(spark, table):
    table.append(make_df(spark, [("a", 1), ("b", 1)], SCHEMA), BASE_DELIVERY)
    for batch_id, row in enumerate(
        [("c", 1), ("d", 1), ("a", None), ("b", 2), ("e", 1), ("f", 1)]
    ):
        table.upsert(make_df(spark, [row], SCHEMA), batch_id, col("value").isNull())
    assert sorted(collect_tuples(table.read())) == [
        ("b", 2),
        ("c", 1),
        ("d", 1),
        ("e", 1),
        ("f", 1),
    ]
    assert sorted(collect_tuples(table.read_base())) == [("a", 1), ("b", 1)]


def test_delivery_is_identified_by_content_and_conflicting_name_is_rejected(
    spark, table
):
    df = make_df(spark, [("a", 1), ("b", None)], SCHEMA)
    table.append(df, Content.of(df, "monday"))
    assert table.has(Content.of(df.orderBy(desc("key")), "monday"))
    with pytest.raises(ValueError, match="other rows under the delivery name"):
        table.append(df, Content.of(df.fillna(2), "monday"))


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    target = Location(spark, str(tmp_path / "note"))
    target.publish_text("één")
    with pytest.raises(FileExistsError):
        target.publish_text("two")
    assert target.read_text() == "één"


def test_single_file_is_written_by_executors_not_driver(spark, tmp_path):
    def get_thread_bytes_written():
        fs_stats = (
            spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )
        return sum(stats.getThreadStatistics().getBytesWritten() for stats in fs_stats)

    bytes_before = get_thread_bytes_written()
    write_text_single(
        spark.range(200_000).selectExpr("id", "string(id) AS line"),
        str(tmp_path / "out"),
        ["id"],
        12,
    )
    bytes_written = get_thread_bytes_written() - bytes_before
    assert (tmp_path / "out/part-00000.txt").read_text().splitlines() == [
        str(i) for i in range(200_000)
    ]
    assert bytes_written < 1000


# Synthetic lines of widely varying length, containing characters that a text reader would alter.
@pytest.mark.parametrize(
    "lines", [[], [""], [f"\ufeff{i}\ré\t{'x' * i}\r" for i in range(300)]]
)
def test_single_file_preserves_bytes_and_order_across_splits(spark, tmp_path, lines):
    df = make_df(spark, list(enumerate(lines))[::-1], "number int, line string")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("mapreduce.input.fileinputformat.split.maxsize", "257")
    try:
        write_text_single(df, str(tmp_path / "out"), ["number"], 12)
    finally:
        hadoop_conf.unset("mapreduce.input.fileinputformat.split.maxsize")
    assert (tmp_path / "out/part-00000.txt").read_bytes() == "".join(
        f"{line}\n" for line in lines
    ).encode()
    assert Location(spark, str(tmp_path / "out")).children() == [
        "_SUCCESS",
        "part-00000.txt",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, count = materialize_counted(spark.range(5))
    assert count == 5
    assert all(
        urlparse(get_checkpoint_root(spark)).path in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = materialize(outer_df).inputFiles()
    assert not any(Location(spark, file).exists() for file in inner_files)
    assert materialize(outer_df).count() == 3


def test_workspace_deletes_only_its_own_unreferenced_tables(spark):
    outer_df = materialize(spark.range(3))
    with Workspace() as workspace:
        referenced_df = materialize(outer_df)
        unreferenced_df = materialize(outer_df)
        workspace.keep_only(referenced_df.filter("id > 0"), None)
    assert [
        Location(spark, df.inputFiles()[0]).exists()
        for df in (outer_df, referenced_df, unreferenced_df)
    ] == [True, True, False]


def test_iterative_job_does_not_accumulate_intermediate_tables(spark, awkward_dir):
    table_counts = []
    for iterations in (1, 4):
        with scratch_scope(spark):
            file = term_centrality(
                spark, awkward_dir, iterations=iterations
            ).inputFiles()[0]
            table_counts.append(
                len(list(Path(urlparse(file).path).parents[1].iterdir()))
            )
    assert table_counts[0] == table_counts[1]


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


@pytest.mark.parametrize(
    ("name", "tables", "accepted"),
    [
        ("headlines_load", ["headline_lines"], "headlines"),
        ("bids_load", ["bid_lines"], "bids"),
        ("geo_records_load", ["geo_a_lines", "geo_b_lines"], "places"),
    ],
)
def test_load_quarantines_rejected_lines_unchanged(
    spark, awkward_dir, tmp_path, name, tables, accepted
):
    all_queries()[name](spark, awkward_dir, str(tmp_path))
    lines = [
        (row[0], row[-1]) for table in tables for row in make_edge_case_rows()[table]
    ]
    rejected = collect_tuples(
        spark.read.parquet(str(tmp_path / "rejected")).select("line_id", "line")
    )
    assert rejected and set(rejected) <= set(lines)
    assert spark.read.parquet(str(tmp_path / accepted)).count() + len(rejected) == len(
        lines
    )


@pytest.mark.parametrize("job", [geo_changes_upsert, matches_refresh])
def test_late_arriving_change_does_not_overwrite_newer_change(
    spark, awkward_dir, side_by_side, job
):
    def check(tmp_path, job):
        rows = make_edge_case_rows()
        for part in range(2):
            input_dir = write_tables(
                tmp_path / f"in{part}",
                rows | {"geo_b_changes": rows["geo_b_changes"][part::2]},
            )
            result = job(
                spark, input_dir, str(tmp_path / "out"), delivery=f"part {part}"
            )
        assert_matches_plain_sql(result.toArrow(), awkward_dir, job.__name__)

    side_by_side(check)
