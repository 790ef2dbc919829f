import pytest

DOCS = "doc_id bigint, text string, class_id string, n_lines string"


@pytest.fixture
def documents(spark):
    """Makes a table of (doc_id, text) rows with further columns whose names the operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)
