"""Rating predictions for every reader, against a plain version and against each reader's mean."""

import math
from collections import defaultdict

import pytest

from quarry.operators.offsets import ITEM_PRIOR, USER_PRIOR, fit_offsets, predict_offsets
from quarry.plans import recommenders
from quarry.plans.ratings import rating_matrix


def test_offsets_equal_a_plain_version(spark):
    cells = [(1, "a", 9), (1, "b", 7), (2, "a", 10), (3, "b", 2), (3, "c", 1), (3, "a", 5)]
    users, items = fit_offsets(spark.createDataFrame(cells, "user_id long, isbn string, rating int"),
                               lambda name, table: table, steps=2)
    mean = sum(r for *_, r in cells) / len(cells)
    own, book = defaultdict(float), defaultdict(float)
    for _ in range(2):
        for at, other, target, prior in ((1, own, book, ITEM_PRIOR), (0, book, own, USER_PRIOR)):
            for key in {c[at] for c in cells}:
                left = [c[2] - mean - other[c[1 - at]] for c in cells if c[at] == key]
                target[key] = sum(left) / (len(left) + prior)
    assert {r.user_id: r.user_offset for r in users.collect()} == pytest.approx(dict(own))
    assert {r.isbn: r.item_offset for r in items.collect()} == pytest.approx(dict(book))
    wanted = spark.createDataFrame([(2, "b"), (2, "unknown")], "user_id long, isbn string")
    found = {r.isbn: r.prediction for r in predict_offsets(users, items, wanted).collect()}
    assert found == pytest.approx({"b": mean + own[2] + book["b"], "unknown": mean + own[2]})


def test_predictions_for_every_reader(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cells = defaultdict(dict)
    for r in rating_matrix(spark, folder).collect():
        cells[r.user_id][r.isbn] = r.rating
    rows = recommenders.every_reader_rating_predictions(spark, folder).collect()
    assert {r.user_id for r in rows} == {u for u, rated in cells.items() if len(rated) > 1} and len(rows) >= 1000
    ours = means = 0
    for r in rows:
        others = [v for isbn, v in cells[r.user_id].items() if isbn != r.isbn]
        assert r.rating == cells[r.user_id][r.isbn] and len(others) == len(cells[r.user_id]) - 1
        ours += (r.prediction - r.rating) ** 2
        means += (sum(others) / len(others) - r.rating) ** 2
    assert math.sqrt(ours) <= 0.9 * math.sqrt(means)
