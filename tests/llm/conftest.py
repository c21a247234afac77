import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    """Made-up words in an order that depends on the seed."""
    return [WORDS[(seed * 7919 + i * i * 31 + i * seed) % 400] for i in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: copies, near copies, a shared passage, NULL, empty, one word and an extra column."""
    shared = prose(99, 50)
    near = prose(1, 200)
    near[100] = "changed"
    texts = [
        " ".join(prose(1, 200)), " ".join(near), " ".join(prose(1, 200)), None, "", "word", "Word", " \t\n",
        " ".join(prose(2, 80) + shared + prose(3, 40)), " ".join(prose(4, 30) + shared), " ".join(prose(5, 60)),
        "one two three four five six " * 20, "It's  <|endoftext|> 12 café \U0001f600 " + "x" * 300,
    ]
    rows = [(i, t, "n", i) for i, t in enumerate(texts)] + [(None, "no id here at all today", None, 1), (5, "word", "n", 5)]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string, row string, key int")
