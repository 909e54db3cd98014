"""Data directory fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import edge_case_documents, generate_prose, write_tables


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, sample_dir, tmp_path_factory) -> str:
    """Return a directory of sample, edge-case or empty tables."""
    if request.param == "sample":
        return sample_dir
    folder = tmp_path_factory.mktemp(request.param)
    if request.param == "empty":
        return write_tables(folder)
    return write_tables(
        folder,
        documents=edge_case_documents(),
        benchmark=[
            (10, generate_prose(1, 12)),
            (9, generate_prose(1, 12)),
            (9, "École"),
            (None, "ONE"),
            (3, None),
            (4, "?!"),
            (5, ""),
        ],
        labels=[
            (6, 1),
            (6, 1),
            (7, 1),
            (7, 0),
            (None, 1),
            (4, None),
            (9, 1),
            (10, 0),
            (2, 0),
            (-8, 1),
            (77, 1),
        ],
    )
