import pytest


@pytest.fixture
def texts(spark):
    """A table of made-up texts with odd rows: null, empty, repeated and long ones, and clashing column names."""
    def build(*rows, start=0):
        data = [(start + i, text, "x", "y") for i, text in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, fingerprint string, size string")
    return build
