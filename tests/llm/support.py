"""Synthetic test documents and pure-Python reference implementations shared by the operator tests."""

import re
import struct
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from termgrid.llm.tokens import Vocabulary
from tests.support import make_df

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "block bucket content count fingerprint ids kept length position rank row salt score serial shard size start"
).split()

# Synthetic edge cases: null and blank texts, a null ID, a duplicate row, a duplicate ID, special
# characters, a very long text and a very long word.
EDGE_CASE_DOCS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (None, "a text without any id"),
    (-2, "the same row twice"),
    (-2, "the same row twice"),
    (-1, "one id"),
    (-1, "two texts"),
    (2**62, "İ ΣΑΣ É é no break \x00 \x1f 😀 漢字 <|endoftext|> it's"),
    (2**40, " ".join(f"w{i * i % 9973}" for i in range(30_000))),
    (2**41, "x" * 5000),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys([*CLASHING_NAMES, "dotted.name"], lit("extra")))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with internal column names."""
    return with_clashing_columns(make_df(spark, rows, schema).repartition(3))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_token_ids(
    vocabulary: Vocabulary, texts: Iterable[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def pack_token_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_token_ids(token_ids))
