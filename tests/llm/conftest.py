import pyarrow.parquet as pq
import pytest

from termgrid.llm.queries import EOS_TOKEN_ID, VOCABULARY_FILE
from termgrid.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY_FILE, EOS_TOKEN_ID)
