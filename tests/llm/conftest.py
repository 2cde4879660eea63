import pytest
from pyspark.sql import SparkSession

from tastegrid.llm.queries import END_ID, TOKENIZER
from tastegrid.llm.tokenizing import Encoder, tokenizer_path


@pytest.fixture(scope="session")
def encoder(spark: SparkSession) -> Encoder:
    return Encoder(spark, tokenizer_path(TOKENIZER), END_ID)
