"""The quality model on texts made up for the test: sentences against repeated or shouted words."""

import random

import numpy as np

from varweave.llm import quality
from varweave.llm.quality import dual_coordinate_descent, fit_quality


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeiounrstl") for _ in range(rng.randint(2, 7)))

    def text(good: int) -> str:
        words = [word() for _ in range(rng.randint(20, 200))]
        if good:
            return " ".join(words).capitalize() + "."
        return " ".join(w for w in words for _ in range(6)) if rng.random() < 0.5 else "!! ".join(words).upper()

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    train = spark.createDataFrame([*rows[:250], (900, None, 1), (901, "", 0), (902, "x", None), (903, "x", 7)], "doc_id long, text string, label int")
    model = fit_quality(train, train.select("doc_id", "label"))
    test = spark.createDataFrame([*[(i, t) for i, t, _ in rows[250:]], (1000, None), (1001, ""), (1002, "ok " * 90000)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in model.score(test).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] == scores[1001]
    assert np.mean([(scores[i] >= 0.5) == label for i, _, label in rows[250:]]) > 0.97
    assert model.score(test.limit(0)).count() == 0


def test_without_both_classes_every_score_is_a_half(spark):
    one = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, label int")
    model = fit_quality(one, one)
    assert model.score(spark.createDataFrame([("b",)], "text string")).first().score == 0.5


def test_descent_reaches_the_optimum():
    rng = np.random.default_rng(0)
    x, signs = rng.normal(size=(60, 3)), rng.choice([-1.0, 1.0], 60)
    w = dual_coordinate_descent([np.arange(3)] * 60, list(x), signs, np.ones(60), 3, passes=2000)
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (x @ w)).sum()
    assert all(loss(w) <= loss(w + d) + 1e-3 for d in rng.normal(scale=0.05, size=(300, 3)))


def test_copies_of_a_text_leave_room_for_others(spark, monkeypatch):
    fitted = []
    fit = quality.dual_coordinate_descent
    monkeypatch.setattr(quality, "dual_coordinate_descent", lambda rows, *rest: fitted.extend(rows) or fit(rows, *rest))
    texts = [(f"{word} {i} {'abcdefghijkl'[i] * 3}", label) for label, word in enumerate(("bad", "good")) for i in range(12)]
    rows = [(i, *r) for i, r in enumerate((texts + texts[:1] * 12) * 20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    quality.fit_quality(table, table, max_fit_rows=100)
    assert len(fitted) == len({r.tobytes() for r in fitted}) == 24


def test_log_count_ratios_count_every_labelled_text(spark):
    texts = [("ab", 1), ("ab", 1), ("b", 0), (None, 0), ("", 1)]
    ratios = quality.log_count_ratios(spark.createDataFrame(texts, "text string, label int").repartition(3))
    share = lambda text, label: sum(x in (t or "") for t, k in texts if k == label) + 1
    for x in ("a", "b", "ab"):
        (at,) = set(quality.features(np.frombuffer(x.encode(), np.uint8), np.zeros(1, np.uint64))) - {f for y in x if y != x for f in quality.features(np.frombuffer(y.encode(), np.uint8), np.zeros(1, np.uint64))}
        assert np.isclose(ratios[at], np.log(share(x, 1) / 5) - np.log(share(x, 0) / 4))
