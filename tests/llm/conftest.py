import pytest

from tests.llm.corpus import make_edge_case_rows, read_rows, write_documents


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Path to the edge-case rows combined with the small standard corpus, whose ids are offset to avoid collisions."""
    standard_rows = [(1000 + doc_id, text) for doc_id, text in read_rows(small_dir)]
    return write_documents(
        tmp_path_factory.mktemp("odd-corpus"), [*make_edge_case_rows(), *standard_rows]
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty-corpus"), [])
