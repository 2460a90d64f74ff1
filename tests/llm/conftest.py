import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

#: Made-up documents: equal texts up to blanks, a null and an empty text, a repeated row, a null doc_id,
#: and extra columns whose names operators use inside.
ROWS = [
    (1, "One two three four five six seven.", "b", 1),
    (2, "One  two three\tfour five six seven.", "a", 2),
    (3, None, None, 3),
    (4, "", "a", 4),
    (5, "word " * 5000, "a", 5),
    (6, "Alone here, é and 中文.", "b", 6),
    (6, "Alone here, é and 中文.", "b", 6),
    (None, "One two three four five six seven.", "b", 7),
    (8, "x", "b", 8),
]
SCHEMA = "doc_id bigint, text string, source string, key bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def real_docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
