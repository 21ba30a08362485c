import pytest
from pyspark.sql import types as T


@pytest.fixture()
def documents(spark):
    """A table of made-up documents from (id, text) pairs, with an extra column that clashes with output names."""

    def make(rows):
        schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("score", T.StringType())])
        return spark.createDataFrame([(i, t, "x") for i, t in rows], schema)

    return make
