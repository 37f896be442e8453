import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType


@pytest.fixture(scope="session")
def texts(spark):
    """Build a table of (doc_id, text) rows with a column whose names operators also use inside."""
    def build(rows, id_col="doc_id", text_col="text"):
        schema = StructType([StructField(id_col, LongType()), StructField(text_col, StringType()),
                             StructField("key", StringType()), StructField("fp", StringType())])
        return spark.createDataFrame([(i, t, "k", None) for i, t in rows], schema)
    return build
