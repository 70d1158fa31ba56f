import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, gone int"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return session


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented texts with nulls, blanks, repeated rows, one long word and extra columns."""
    prose = "the quick brown fox jumps over the lazy dog and then it sleeps in the warm sun all day long"
    texts = [prose, prose, prose.upper(), None, "", " \n\t ", "!!! ???", "é", "one two", "x" * 5000,
             " ".join(f"word{i}" for i in range(3000)), "a b " * 200, f"{prose}\n{prose}\nlast line"]
    rows = [(i, t, ("en", None, "de")[i % 3], ("web", None)[i % 2], None, "clash", 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], DOCUMENT)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
