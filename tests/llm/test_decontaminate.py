"""Planted benchmark passages, whole, partial and edited, against clean texts.  All texts are made up for the test."""

import random

import numpy as np

from varweave.llm.decontaminate import drop_leaking, edits_within, find_leaks


def test_planted_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([9, 20, 45, 45, 200])]
    long = items[4][1]

    def edit(text: str, every: int) -> str:
        return "".join("" if i % every == 5 else c for i, c in enumerate(text))

    leaking = {(0, 0): items[0][1], (1, 1): f"{words(50)}\n{items[1][1].upper()}!", (2, 2): f"{words(900)} {items[2][1].replace(' ', ' -- ')} {words(9)}", (3, 4): words(30) + long[300:520] + words(40), (4, 3): edit(items[3][1], 40) + words(5)}
    docs = [(i, t, "x") for (i, _), t in leaking.items()] + [(100 + i, words(300), "x") for i in range(30)] + [(200, None, "x"), (201, "", None), (202, "?!", "x"), (203, edit(items[3][1], 6), "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, edits string")
    benchmark = spark.createDataFrame([*items, (9, None), (10, ""), (11, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(table, benchmark).collect()}
    assert set(found) == set(leaking)
    assert found[4, 3] > 0 and found[2, 2] == 0
    left = drop_leaking(table, benchmark)
    assert left.columns == table.columns
    assert {r.doc_id for r in left.collect()} == {d[0] for d in docs} - {i for i, _ in leaking}
    assert find_leaks(table, benchmark.limit(0)).count() == find_leaks(table.limit(0), benchmark).count() == 0


def test_banded_alignment_is_the_edit_distance():
    rng = random.Random(4)

    def distance(a: str, b: str) -> int:
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    for _ in range(200):
        b = "".join(rng.choice("ab") for _ in range(40))
        a = list(b[5:33])
        for _ in range(rng.randint(0, 4)):
            k = rng.randrange(len(a))
            a[k : k + 1] = rng.choice([[], ["a"], ["b", a[k]]])
        a = "".join(a)[:30]
        found = edits_within(np.frombuffer(a.encode(), np.uint8), np.frombuffer(b.encode(), np.uint8), 5)
        assert found is not None and found >= distance(a, b)
        assert found <= 4


def test_quotes_from_any_place_and_replaced_words_are_found(spark):
    rng = random.Random(6)
    words = lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [(0, words(90)[:400]), (1, words(20)[:81]), (2, words(12)[:45]), (3, words(12)[:61])]
    other_word = lambda text, at: text[:at] + "zzzzzzz" + text[at + 7 :]
    edited = lambda text, *places: "".join("z" if i in places else c for i, c in enumerate(text))
    quotes = [(0, items[0][1][80:230]), (0, items[0][1][33:133]), (0, other_word(items[0][1][211:330], 50)), (1, other_word(items[1][1], 37)), (2, edited(items[2][1], 15, 30)), (3, edited(items[3][1], 15, 30, 45))]
    docs = spark.createDataFrame([(i, f"{words(40)} {t} {words(40)}") for i, (_, t) in enumerate(quotes)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found.keys() == {(i, item) for i, (item, _) in enumerate(quotes)}
    assert [found[i, item] for i, (item, _) in enumerate(quotes)] == [0, 0, 7, 7, 2, 3]
