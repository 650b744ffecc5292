import pytest

from tests.llm.corpora import Document, read_rows


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[Document]:
    return read_rows(sample_dir, "documents", "doc_id", "text")
