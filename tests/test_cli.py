"""Tests for the CLI commands, using synthetic input."""

import pyarrow.parquet as pq
import pytest

from termgrid.cli import main
from tests.made_up_tables import make_edge_case_rows
from tests.support import (
    assert_same_rows,
    run_plain_sql,
    read_part_files,
    collect_tuples,
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on input files with the given contents and returns the output folder."""

    def run_command(command, contents, *options):
        input_paths = [tmp_path / f"in {i}" for i in range(len(contents))]
        for path, text in zip(input_paths, contents):
            path.write_bytes(text.encode())
        main([command, *map(str, input_paths), str(tmp_path / "out"), *options])
        return tmp_path / "out"

    return run_command


def test_topics(run):
    output = run("topics", ["2020,a b\n2020,a b c\n2021,a c"], "1", "2", "1")
    assert read_part_files(output) == [b"2020:2\nb\t2\n2021:1\nc\t1\n"]


def test_join(run):
    output = run(
        "join", ["A1#(0,0)#a b\nbroken", "B2#(3,4)#a"], "5", "0.5", "--skip-invalid"
    )
    assert read_part_files(output) == [b"(A1,B2):5.000000,0.500000\n"]


def test_auctions(run):
    bids = [("100", "lamp")] * 3 + [("20", "desk")] * 3 + [("9", "lamp")]
    bid_log = "".join(
        f"{aucid},1,1,b,1,1,1,{item_type},7\n" for aucid, item_type in bids
    )
    output = run("auctions", [bid_log + "cut,short\n"], "-k", "2")
    expected = [
        ("item_types", "all", None, 2),
        ("bids_per_item_type", "lamp", None, 4),
        ("bids_per_item_type", "desk", None, 3),
        ("greatest_auction_id", "9", None, 1),
        ("top_auctions", "100", 1, 3),
        ("top_auctions", "20", 2, 3),
    ]
    assert_same_rows(collect_tuples(pq.read_table(output / "summary")), expected)
    assert pq.read_table(output / "rejected")["line"].to_pylist() == ["cut,short"]


def test_check_places(run):
    violations = pq.read_table(
        run("check-places", ["A1#(0,0)#a\nA1#(1,1)#b", "B#(0,0)#a"])
    )
    expected = [("A", "repeated_id", "A1#(1,1)#b"), ("B", "bad_id", "B#(0,0)#a")]
    assert_same_rows(
        collect_tuples(violations.select(["side", "reason", "line"])), expected
    )


def test_query_accepts_parameters(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "top_auctions_per_item_type",
            awkward_dir,
            str(tmp_path / "out"),
            "k=2",
        ]
    )
    assert set(pq.read_table(tmp_path / "out")["rank"].to_pylist()) == {1, 2}


def test_list_describes_each_query(capsys):
    main(["list"])
    assert (
        "term_doc_frequency: The number of headlines that hold each word."
        in capsys.readouterr().out
    )


def test_invalid_argument_exits_with_short_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("join", ["", ""], "0", "0.5")
    assert (
        capsys.readouterr().err
        == "termgrid: the distance threshold must be finite and above 0, got 0.0\n"
    )


def test_text_and_table_inputs_produce_same_report(run, awkward_dir):
    rows = make_edge_case_rows()
    contents = [
        "".join(f"{row[-1] or ''}\r\n" for row in rows[table])
        for table in ("geo_a_lines", "geo_b_lines")
    ]
    expected = run_plain_sql(
        awkward_dir,
        "spatial_text_join_sorted_files",
        "SELECT line FROM result ORDER BY line_no",
    )
    output = run("join", contents, "100", "0.5", "--skip-invalid", "--many-files")
    assert (
        b"".join(read_part_files(output)).decode().split("\n")[:-1]
        == expected["line"].to_pylist()
    )
