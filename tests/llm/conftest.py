"""Small document tables with odd rows; all texts are made up for the tests."""

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ru", "ten", "sol", "ver", "dan", "é", "qui"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """NULL, empty, blank, very short, very long, repeated and unbroken texts."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", " \t\n ", "One", "one", base, base, " ".join(near), base.upper(), prose(2, 20_000), "x" * 30_000,
        "line a\nline b\n\n LINE A \n", "don't 'quote' 12½ 漢字 😀 it's!\r\n", prose(3, 200), prose(4, 90) + "\n" + prose(5, 60),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 5 == 0 else "en", i, "x") for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_lines int, `set` string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
