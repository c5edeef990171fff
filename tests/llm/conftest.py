"""Small tables for the corpus jobs; all texts are made up for the tests."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd rows."""
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(1, 7))) for _ in range(600)]

    def prose(n: int) -> str:
        return "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))

    out: list[str | None] = [prose(draw.randint(1, 150)) for _ in range(60)]
    passage = prose(40)
    out += [out[3], out[3], out[7] + " tail", prose(20) + passage + prose(30), passage, prose(5) + passage]
    changed = out[9].split(" ")
    changed[len(changed) // 2] = "changed"
    out += [" ".join(changed), None, "", " \n\t ", "one", "One", "a b", "aa " * 400, "ab" * 300, "x" * 49, "x" * 50]
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
