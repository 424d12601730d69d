import random
import re

import pytest

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: copies, shared passages, nulls, empty and odd texts, repeated rows, an extra column."""
    rng = random.Random(5)
    vocabulary = ["a", "the", "Über", "naïve", "x1", "語", "end.", "ORE", "of", "lo,", "<|endoftext|>", "don't", "12"]
    words = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = words(45)
    texts = [words(rng.choice([0, 1, 2, 3, 19, 20, 21, 60, 300])) for _ in range(40)]
    texts += [f"{words(9)}\n{passage} {words(30)}" for _ in range(12)]
    texts += [texts[-1], texts[-1], passage, f"{passage}  {passage}", "same " * 70, None, "", "   \t\n ", "two  spaces \n\n and more\x1c .", "w" * 5000]
    rows = [(i * 3, t, "x", f"s{i % 3}", len(t or ""), i) for i, t in enumerate(texts)]
    rows.append(rows[44])
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, part int").repartition(3)
