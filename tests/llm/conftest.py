import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from caseloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from caseloom.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import Row


@pytest.fixture(scope="session")
def sample_rows(sample_export) -> list[Row]:
    table = pq.read_table(f"{sample_export}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
