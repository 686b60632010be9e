import os
import sys

import pytest

# Python workers import the library by path, wherever the tests are started from.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
os.environ.setdefault("PYSPARK_PYTHON", sys.executable)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made up for tests: NULLs in every column, empty and long texts, ties, repeated rows, and names that operators also use."""
    rows = [
        (1, None, "en", 0.5, "x"), (2, "", None, None, None), (3, "...", "en", 1.0, "y"), (None, "no id here at all", "en", 0.0, "z"),
        (4, "one two three four five six seven", "en", 0.1, "a"), (5, "one two three four five six seven", "en", 0.1, "a"),
        (6, "word " * 60_000, "en", 0.2, "b"), (7, "Ünï cödé — 日本語 👍🏽\n\n  tabs\tand   blanks ", None, 0.2, "b"),
        (8, "same row", "en", 0.3, "c"), (8, "same row", "en", 0.3, "c"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, piece string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
