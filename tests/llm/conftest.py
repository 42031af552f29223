from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import ODD_TEXTS, stored, write_documents
from tests.support import data_folder


@pytest.fixture(scope="session")
def mixed_texts() -> list[str | None]:
    """Return the texts of the smallest stored corpus, followed by the edge-case texts."""
    return [row["text"] for row in stored("sf0.001", "documents")] + ODD_TEXTS


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory, mixed_texts) -> str:
    tables = {
        name: pq.read_table(f"{data_folder('sf0.001')}/{name}.parquet")
        for name in ("labels", "benchmark")
    }
    return write_documents(tmp_path_factory.mktemp("mixed"), mixed_texts, **tables)
