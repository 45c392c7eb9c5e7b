import os
from collections.abc import Iterator

import pytest

from quotemill.llm.documents import CORPUS_SETTINGS
from tests.llm.corpus import build_edge_case_corpus, write_tables


@pytest.fixture(scope="package", autouse=True)
def corpus_settings(spark) -> Iterator[None]:
    """Unset the corpus operators' session config on teardown so it cannot leak into other tests."""
    yield
    for name in CORPUS_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("corpus"), *build_edge_case_corpus())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("no-corpus"), [], [], [])


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
