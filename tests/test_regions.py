from collections import defaultdict

from termgrid.plans.places.regions import geo_region_store, read_region
from tests.support import assert_same_rows, collect_tuples


def test_nearby_records_share_one_region_and_region_reads_prune_files(
    spark, awkward_dir, tmp_path, tiny_tasks
):
    store_path = str(tmp_path / "store")
    geo_region_store(spark, awkward_dir, store_path, capacity=6)
    records_df = spark.read.parquet(f"{store_path}/records")
    stored_rows = records_df.drop("shard").collect()
    regions_by_record = defaultdict(set)
    for row in stored_rows:
        regions_by_record[row.side, row.line_id, row.x // 100, row.y // 100].add(
            row[2:5]
        )
    for left in (record for record in regions_by_record if record[0] == "A"):
        for right in (record for record in regions_by_record if record[0] == "B"):
            if abs(left[2] - right[2]) <= 1 and abs(left[3] - right[3]) <= 1:
                assert len(regions_by_record[left] & regions_by_record[right]) == 1

    regions = spark.read.parquet(f"{store_path}/regions").collect()
    for region in regions:
        region_rows = [row for row in stored_rows if row[2:5] == region[:3]]
        in_bounds = [
            row
            for row in region_rows
            if region.x0 <= row.x < region.x1 and region.y0 <= row.y < region.y1
        ]
        assert in_bounds == [row for row in region_rows if row.role == "home"] and (
            len(in_bounds) <= 6 or region.level == 0
        )
        assert (len(in_bounds), len(region_rows) - len(in_bounds)) == (
            region.a_records + region.b_records,
            region.margin_records,
        )
    region_df = read_region(spark, store_path, *region[:3])
    assert_same_rows(collect_tuples(region_df), region_rows)
    assert len(region_df.inputFiles()) < len(records_df.inputFiles()) / 3
    assert collect_tuples(read_region(spark, store_path, 99, 0, 0)) == []
