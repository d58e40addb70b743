"""Small tables with odd rows, built for the tests; every text is invented."""

import random

import pytest

VOWELS, OTHERS = "aeiou", "bdfglmnprstv"


def prose(seed: int, n: int, words: int = 400) -> list[str]:
    """n invented words out of a vocabulary of the given size."""
    rng = random.Random(seed)
    known = ["".join(rng.choice(OTHERS) + rng.choice(VOWELS) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return [rng.choice(known) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, repeated lines, long texts, ties, a null source and clashing extra columns."""
    rows = [
        (1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n\x0b", None, None), (4, "one", "en", "b"), (5, "a b c a b c a b c", "en", "b"),
        (6, "x " * 200, "de", None), (7, "line one\nline two\nline one\n\n \n", "fr", "é"), (8, "#*$%&|<> ok joined too", "fr", "Z"),
        (9, " ".join(prose(1, 30_000)), "en", "a"), (10, " ".join(prose(2, 300)), "en", "a"), (11, " ".join(prose(2, 300)), "en", "b"),
        (12, " ".join(prose(3, 80)), "en", "b"), (13, "日本語 текст 🙂 ▁ ", None, "c"),
    ]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, bucket string, a int").repartition(3)
