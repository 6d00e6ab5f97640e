from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Write the sample corpus, followed by edge-case documents with a null language and source."""
    folder = tmp_path_factory.mktemp("corpus")
    documents = pq.read_table(Path(sample_dir, "documents.parquet"))
    edge_cases = [
        {"doc_id": 10**6 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    combined = pa.concat_tables(
        [documents, pa.Table.from_pylist(edge_cases, documents.schema)]
    )
    pq.write_table(combined, folder / "documents.parquet")
    pq.write_table(
        pq.read_table(Path(sample_dir, "labels.parquet")), folder / "labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus_dir(sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), folder / name
        )
    return str(folder)
