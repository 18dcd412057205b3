import numpy as np
import pytest

# Made-up texts with odd white space, repeated lines and runs, accents, other alphabets and long words.
PARTS = ["the", "river", "House", "house", "houses", "été", "naïve", "naive", "x" * 300, "日本語", "#", "%", "a1", "walk on", "\n", "\n\n", "\t", " ", "  ", "÷", "Straße"]


@pytest.fixture(scope="session")
def odd_rows():
    random = np.random.default_rng(5)
    texts = ["".join(x + " " * (random.random() < 0.9) for x in random.choice(PARTS, random.integers(1, 120))) for _ in range(150)]
    texts += [" ".join(f"w{i % 9}" for i in range(60)), "same line here\n" * 12, "word " * 7, "word " * 9, "x" * 2000, "", None, " \n\t ", "é", "#"]
    rows = [(i, t, ["a", "b", None, "junk"][i % 4] if i % 5 else "a") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[1]]
