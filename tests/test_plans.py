"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from termgrid.operators.spatial_join import spatial_text_join
from termgrid.operators.topics import compute_topic_terms
from termgrid.plans.auctions.summaries import top_auctions_per_item_type
from termgrid.plans.places import reports
from termgrid.sources.headlines import all_headlines
from termgrid.sources.places import read_directories
from termgrid.storage import sinks
from tests.support import read_part_files


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def final_plan(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return re.sub(r"(?ms)^\+- == Initial Plan ==.*", "", capsys.readouterr().out)

    return explain


def test_single_row_group_table_is_parsed_in_parallel(spark, data_root):
    num_partitions = (
        all_headlines(spark, str(data_root / "sf0.1"))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert num_partitions >= spark.sparkContext.defaultParallelism / 2


def test_topic_report_aggregates_headlines_once(spark, folder, final_plan):
    plan = final_plan(
        compute_topic_terms(all_headlines(spark, folder), ["year"], 1, 5, 5)
    )
    assert "ReusedExchange" in plan
    assert "TakeOrderedAndProject" in plan
    assert not re.search(r"Filter .*regexp_extract_all", plan)


def test_spatial_text_join_is_jvm_equi_join_with_cheapest_predicate_first(
    spark, folder, final_plan, any_task_size
):
    plan = final_plan(spatial_text_join(*read_directories(spark, folder), 100, 0.5))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    conditions = [
        line
        for line in plan.splitlines()
        if "Join" in line and "array_intersect" in line
    ]
    assert conditions
    for line in conditions:
        assert (
            line.index("SQRT") < line.index("bit_count") < line.index("array_intersect")
        )


def test_top_k_per_group_limits_before_shuffle_and_prunes_columns(
    spark, folder, final_plan
):
    plan = final_plan(top_auctions_per_item_type(spark, folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert "ReadSchema: struct<aucid:string,itemtype:string>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(aucid\)", plan)


@pytest.mark.parametrize(
    "job", [reports.spatial_text_join_report, reports.spatial_text_join_sorted_files]
)
def test_join_reports_sort_once_and_in_parallel(
    spark, data_root, tmp_path, monkeypatch, job
):
    writes, write_lines = [], sinks.write_lines

    def spy_write_lines(lines, path):
        write_lines(lines, path)
        writes.append(
            (
                lines._jdf.queryExecution().analyzed().toString(),
                spark.read.text(path).inputFiles(),
            )
        )

    monkeypatch.setattr(sinks, "write_lines", spy_write_lines)
    monkeypatch.setattr(reports, "write_lines", spy_write_lines)
    pairs = job(spark, str(data_root / "sf0.01"), str(tmp_path / "out"))
    [(plan, files)] = writes
    assert (
        len(files) > 1
        and len(re.findall("Repartition", plan))
        == len(re.findall(r"Sort \[", plan))
        == 1
    )
    lines = b"".join(read_part_files(tmp_path / "out")).decode().splitlines()
    id_pairs = [
        tuple(map(int, re.match(r"\(.(\d+),.(\d+)", line).groups())) for line in lines
    ]
    assert id_pairs == sorted(id_pairs) and len(id_pairs) == pairs.count()
