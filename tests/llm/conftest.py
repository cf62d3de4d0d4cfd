import pytest
from tokenizers import Tokenizer

from kerbflow.llm.corpus import read_documents
from kerbflow.llm.queries import TOKENIZER_FILENAME, default_encoder
from kerbflow.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import to_records
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(params=["odd", "empty"])
def odd_rows(request) -> list[dict]:
    """Edge-case rows (nulls, empty and very long texts, ties, duplicates), or an empty input."""
    return EDGE_CASE_ROWS if request.param == "odd" else []


@pytest.fixture(scope="session")
def documents(spark, city_data) -> list[dict]:
    return to_records(read_documents(spark, city_data))


@pytest.fixture
def encoder():
    return default_encoder()


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a full text to token IDs using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
