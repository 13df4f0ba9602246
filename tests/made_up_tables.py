"""Small edge-case datasets for the standard tables. All test data here, including malformed lines, is synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termgrid.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
EDGE_CASE_WORDS = [
    "it's",
    "a,b",
    "back\\slash",
    "Éclair",
    "ｗｉｄｅ",
    "\U0001f370",
    "ﬁn",
    "${x}",
    "%s",
    "NULL",
    '"q"',
]
WORD_SEPARATORS = [" "] * 12 + ["  ", "\t", " ", "　", "\x1c", " ", "\r"]

MALFORMED_HEADLINES = [
    None,
    "",
    "no comma here",
    "day,title",
    ",",
    "20200230,bad day",
    "18991231,too early",
    "2020,short date",
    " 20200101,padded date",
    "20200101,",
    "20200102, \t",
    "202001011,nine digits",
    "２０２００１０１,wide digits",
    "20200103,İstanbul ΟΔΟΣ",
    "19000101,first day",
    "99991230,last year",
    "20170610,",
]
MALFORMED_PLACES = [
    None,
    "",
    " \t",
    "A1#(1,2)",
    "A1#(1,2)#a#b",
    "#(1,2)#a",
    "A#(1,2)#a",
    "A1x#(1,2)#a",
    "A 1#(1,2)#a",
    "A1234567890123456789#(1,2)#a",
    "A1#(,)#a",
    "A1#(1)#a",
    "A1#(1,2,3)#a",
    "A1#(NaN,2)#a",
    "A1#(1,inf)#a",
    "A1#(1e999,2)#a",
    "A1#(1.1e12,2)#a",
    "A1#(1d,2)#a",
    "A1#(0x10,2)#a",
    "A1# (1,2)#a",
    "A1#(1_0,2)#a",
]
EDGE_CASE_PLACES = [
    "  a007#( +1.e1 , -.5 )#w1 w2 \r",
    "A7#10,-0.5#w1 w2",
    "A7#((10,0)))#w2 w1 w1",
    "\U0001f3701#(-0,0)#",
    "91#(0,0)#",
    "A999999999999999999#(1e12,-1e12)#w1 w3",
    "A8#(999999999940,-999999999920)#w1 w3",
]
EDGE_CASE_FIELDS = [
    None,
    "",
    "n/a",
    "0",
    "-0",
    "-3",
    " 5",
    "1e3",
    "5.",
    "1234567890",
    "999999999.999999",
    "0.1234567",
    '"x',
]


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every standard table, including skewed keys, duplicates, ties, nulls and IDs beyond 32 bits."""
    rng = random.Random(seed)

    def make_text(vocab_size: int, max_words: int) -> str:
        words = [
            f"w{int(vocab_size ** rng.random())}"
            for _ in range(rng.randint(1, max_words))
        ]
        words += rng.sample(EDGE_CASE_WORDS, rng.random() < 0.2)
        return "".join(word + rng.choice(WORD_SEPARATORS) for word in words)

    def shuffle_and_assign_ids(rows: list[tuple]) -> list[tuple]:
        ids = rng.sample(range(-50, 2 * len(rows)), len(rows) - 2) + [
            2**63 - 1,
            2**53 + 1,
        ]
        return [(row_id, *row) for row_id, row in zip(ids, rng.sample(rows, len(rows)))]

    def make_place_line(id_prefix: str) -> str:
        max_offset = rng.choice([0, 4, 15, 15, 400])
        x, y = (20 * rng.randint(-max_offset, max_offset) for _ in "xy")
        return f"{id_prefix}{rng.randint(1, 90)}#({x},{y})#{make_text(40, 5)}"

    def make_place_rows(id_prefix: str) -> list[tuple]:
        lines = (
            [make_place_line(id_prefix) for _ in range(150)]
            + [f"{id_prefix}3#(0,0)#w1 w2 w5"] * 25
            + MALFORMED_PLACES
            + EDGE_CASE_PLACES
        )
        return shuffle_and_assign_ids([(line,) for line in lines])

    def make_bid() -> tuple:
        auction_id = rng.choice([7, rng.randint(1, 60), rng.randint(1, 60)])
        bidder = rng.choice(
            [
                "robot",
                f"b{auction_id // 5}",
                f"c{auction_id // 5}",
                f"d{rng.randint(1, 60)}",
            ]
        )
        duration_days = rng.choice(["3", "7", "7.0", "2.5"])
        bid_time = rng.choice(
            [f"{rng.uniform(0, 7):.6f}", "0.7", "2.1", "6.9995", duration_days]
        )
        fields = [
            str(auction_id),
            str(rng.randint(1, 30)),
            bid_time,
            bidder,
            "1",
            "5",
            "25",
            f"type{auction_id % 7}",
            duration_days,
        ]
        return tuple(
            rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.04 else field
            for field in fields
        )

    def make_timestamp(step_minutes: int) -> datetime:
        return datetime(2024, 3, 10) + timedelta(
            minutes=step_minutes * rng.randint(0, 60)
        )

    headlines = [(datetime(2024, 1, 1), line) for line in MALFORMED_HEADLINES]
    for _ in range(170):
        day = date(
            rng.choice([2019, 2020, 2022, 2023]),
            rng.randint(1, 12),
            rng.randint(20, 28),
        )
        title = make_text(200, 8)
        for _ in range(rng.choice([1, 1, 1, 2, 7])):
            day += timedelta(rng.randint(0, 4))
            received_at = datetime(day.year, day.month, day.day, 23) + timedelta(
                rng.choice([0, 7, 8, 900])
            )
            headlines.append(
                (
                    received_at,
                    f"{day:%Y%m%d},{rng.choice([title, title.upper(), title + make_text(200, 1)])}",
                )
            )
    headlines += [headlines[-1]] * 40

    operations = ["upsert"] * 5 + ["delete"] * 3 + ["UPSERT", None]
    change_lines = (
        [make_place_line("B") for _ in range(110)]
        + MALFORMED_PLACES[:5]
        + EDGE_CASE_PLACES
    )
    changes = shuffle_and_assign_ids(
        [(make_timestamp(600), rng.choice(operations), line) for line in change_lines]
    )
    bids = [make_bid() for _ in range(700)]
    bid_lines = [",".join(field or "" for field in make_bid()) for _ in range(250)]
    bid_lines += rng.choices(bid_lines[:15], k=60) + [
        None,
        "",
        "1,2,3",
        ",,,,,,,,",
        ",,,,,,,,,",
        "1;2;3;4;5;6;7;8;9",
    ]
    documents = [
        (
            make_text(90, 60) + "\n" + make_text(90, 9),
            "en",
            rng.choice(["a", "b", "", None]),
        )
        for _ in range(40)
    ]
    return {
        "headline_lines": shuffle_and_assign_ids(headlines),
        "geo_a_lines": make_place_rows("A"),
        "geo_b_lines": make_place_rows("B"),
        "geo_b_changes": changes + changes[:15],
        "bids": bids + bids[:40] + [(None,) * 9, ("",) * 9],
        "bid_lines": shuffle_and_assign_ids(
            [(make_timestamp(10), line) for line in bid_lines]
        ),
        "documents": shuffle_and_assign_ids([*documents, (None, None, "c")]),
    }


def write_part(
    data_dir: Path, table: str, rows: Sequence[tuple], part: int = 0
) -> None:
    """Write one Parquet part file to a standard table."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        table_dir / f"{part}.parquet",
    )


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all standard tables to `data_dir` and return its path. Tables with no rows provided are written empty."""
    for table in SCHEMAS:
        write_part(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)
