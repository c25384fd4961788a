import pytest

from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows


@pytest.fixture(scope="session")
def odd_data(spark, medium_data, tmp_path_factory):
    """Create a data directory with the sample documents, edge-case rows and the sample benchmark."""
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id + 1000, text)
        for doc_id, text in read_sample_rows(medium_data, "documents", "doc_id", "text")
    ]
    documents(spark, rows + make_edge_case_rows()).write.parquet(
        str(data_dir / "documents.parquet")
    )
    (data_dir / "benchmark.parquet").symlink_to(f"{medium_data}/benchmark.parquet")
    return str(data_dir)
