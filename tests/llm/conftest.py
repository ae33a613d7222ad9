import pytest


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def create_documents(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    return create_documents
