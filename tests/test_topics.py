import pytest

from termgrid.operators.terms import (
    compute_doc_frequency,
    keep_terms,
    leading_terms,
    remove_terms,
    select_stopwords,
    select_topics,
)
from termgrid.operators.topics import collect_ranked, compute_topic_terms
from termgrid.plans.headlines.reports import run_topic_report, topic_report_lines
from termgrid.sources.headlines import read_headlines
from tests.support import read_part_files, collect_tuples

# Synthetic test data.
HEADLINES = """20190104,The storm hits the port
20190311,storm closes  the harbour, again
20190720,port strike ends the storm
20200215,the port reopens
20200601,strike vote at the port
20200930,
no delimiter here
20210102,the quiet year
"""


@pytest.fixture
def headline_file(tmp_path):
    path = tmp_path / "headlines.txt"
    path.write_text(HEADLINES, newline="\r\n")
    return str(path)


@pytest.fixture
def headlines(spark, headline_file):
    return read_headlines(spark, headline_file)


def test_report_is_single_sorted_file_with_totals_computed_before_top_k(
    spark, headline_file, tmp_path
):
    run_topic_report(spark, headline_file, str(tmp_path / "out"), 1, 4, 2)
    assert read_part_files(tmp_path / "out") == [
        b"2019:4\nstorm\t3\nport\t2\n2020:2\nport\t2\nstrike\t1\n"
    ]


def test_does_not_overwrite_existing_output_dir(spark, headline_file, tmp_path):
    with pytest.raises(FileExistsError):
        run_topic_report(spark, headline_file, str(tmp_path), 1, 4, 2)
    assert [path.name for path in tmp_path.iterdir()] == ["headlines.txt"]


@pytest.mark.parametrize("sizes", [(-1, 4, 2), (1, -1, 2), (1, 4, -1)])
def test_rejects_negative_sizes(spark, headline_file, tmp_path, sizes):
    with pytest.raises(ValueError, match="must not be negative"):
        run_topic_report(spark, headline_file, str(tmp_path / "out"), *sizes)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("sizes", [(1, 0, 2), (1, 4, 0), (99, 4, 2)])
def test_result_is_empty_when_no_topics_are_selected(headlines, sizes):
    assert compute_topic_terms(headlines, ["year"], *sizes).isEmpty()


def test_recomputing_frequencies_without_stopwords_gives_same_topics(headlines):
    frequencies = compute_doc_frequency(headlines)
    stopwords = select_stopwords(frequencies, 1)
    expected = [("port", 4), ("storm", 3), ("strike", 2), ("again", 1)]
    for topics in (
        select_topics(frequencies, 1, 4),
        leading_terms(compute_doc_frequency(headlines, exclude=stopwords), 4),
        leading_terms(compute_doc_frequency(remove_terms(headlines, stopwords)), 4),
    ):
        assert collect_tuples(topics.orderBy("rank").drop("rank")) == expected


def test_filtering_terms_preserves_records_with_no_remaining_terms(
    headlines, any_task_size
):
    topics = select_topics(compute_doc_frequency(headlines), 1, 3)
    topic_terms = [
        row.terms for row in keep_terms(headlines, topics).orderBy("line_id").collect()
    ]
    assert topic_terms == [
        ["port", "storm"],
        ["storm"],
        ["port", "storm", "strike"],
        ["port"],
        ["port", "strike"],
        [],
        [],
    ]
    non_topic_counts = [
        len(row.terms)
        for row in remove_terms(headlines, topics).orderBy("line_id").collect()
    ]
    assert non_topic_counts == [2, 4, 2, 2, 3, 0, 3]


def test_nested_report_is_in_rank_order(headlines):
    nested = (
        collect_ranked(compute_topic_terms(headlines, ["year"], 1, 4, 3), ["year"])
        .filter("year = '2019'")
        .first()
    )
    assert [tuple(entry) for entry in nested.topics] == [
        (1, "storm", 3),
        (2, "port", 2),
        (3, "again", 1),
    ]


def test_returned_report_lines_match_output_file(spark, awkward_dir, tmp_path):
    rows = (
        topic_report_lines(spark, awkward_dir, str(tmp_path / "out"))
        .orderBy("line_no")
        .collect()
    )
    assert read_part_files(tmp_path / "out") == [
        "".join(f"{row.line}\n" for row in rows).encode()
    ]
