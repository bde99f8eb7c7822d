"""Small tables that the tests build, with rows that are null, empty, long, tied and repeated."""

from __future__ import annotations

import random

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega".split()


def passage(seed: int, n: int) -> list[str]:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(300)) for _ in range(n)]


def prose(seed: int, n: int, sep: str = " ") -> str:
    return sep.join(passage(seed, n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Ids and texts made up for the tests."""
    shared, base = passage(1, 70), passage(2, 200)
    edited = list(base)
    edited[100] = "changed"
    rows = [
        None, "", " \t\n", "one", "Two Words", "two words", prose(3, 120), prose(3, 120), prose(3, 120).upper(),
        " ".join(base), " ".join(edited), " ".join(passage(4, 40) + shared + passage(5, 30)),
        " ".join(passage(6, 10) + shared), " ".join(shared[:49] + passage(7, 60)), " ".join(shared[10:60]),
        prose(8, 6000, "\n"), "x" * 5000, "same " * 300, "naïve  café — 中文 😀\r\n\r\nit's we've 'll  12345 <|endoftext|>", "a\n\na\nb\n a\nb",
        "#*$%&|<> " * 20 + prose(9, 80),
    ]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names clash with those that operators add."""
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c"][i % 4], -1, "keep me") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_tokens int, size string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
