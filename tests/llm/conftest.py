import pyarrow.parquet as pq
import pytest

from usagelake.llm.queries import SCORED_PIECES_FILE
from usagelake.llm.vocabularies import UnigramVocabulary, resolve_tokenizer_path
from usagelake.sources.inputs import input_location


@pytest.fixture(scope="session")
def sample_texts(medium_inputs) -> dict[int, str]:
    table = pq.read_table(input_location(medium_inputs, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary(resolve_tokenizer_path(SCORED_PIECES_FILE))
