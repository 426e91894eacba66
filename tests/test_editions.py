"""Editions of books against a comparison of all pairs. All books are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.editions import link_editions, one_typing_error

SCHEMA = "isbn string, book_title string, book_author string, year_of_publication int"


def _one_error(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) <= 1 or (len(apart) == 2 and apart[1] == apart[0] + 1
                                   and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def _match(a, b):
    if not (a[0] and a[1] and b[0] and b[1]) or a[1] != b[1] or len(a[0]) != len(b[0]):
        return False
    apart = [(x, y) for x, y in zip(a[0], b[0]) if x != y]
    return not apart or (len(apart) == 1 and all(len(w) >= 5 and w.isalpha() for w in apart[0]) and _one_error(*apart[0]))


def test_one_typing_error(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 7))) for _ in range(120)]
    pairs = spark.createDataFrame([(a, b) for a in words for b in words], "a string, b string")
    for r in pairs.select("a", "b", one_typing_error(F.col("a"), F.col("b")).alias("near")).distinct().collect():
        assert r.near == _one_error(r.a, r.b), r


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    base = ["The Silent Harbour", "Silent Harbour", "Part 1 of Winter", "Part 2 of Winter", "Garden", "Gardens &amp; Paths",
            "Gardens & Paths (2nd ed.)", "Über Städte", "An Atlas of Rivers 1901", "(notes)", "Rover", "River", "Night"]
    books = []
    for i in range(260):
        title = rng.choice(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(title))
            title = rng.choice([title[:at] + title[at + 1:], title[:at] + "x" + title[at:], title[:at] + "e" + title[at + 1:],
                                title[:at] + title[at:at + 2][::-1] + title[at + 2:]])
        books.append((f"{i:04d}", title, rng.choice(["Ann Lee", "ann  LEE", "Lee Ann", None, "B. Roe"]), i))
    books += [("0900", None, "Ann Lee", 1), ("0901", "Night", "...", 1), ("0902", "word " * 3_000 + "harbour", "Ann Lee", 1),
              ("0903", "word " * 3_000 + "harbuor", "Ann Lee", 1)]
    keys = [(_words(re.sub(r"\([^)]*\)", " ", (t or "").replace("&amp;", "&"))), _words(a)) for _, t, a, _ in books]
    group = list(range(len(books)))
    for i, a in enumerate(keys):
        for j in range(i):
            if group[i] != group[j] and _match(a, keys[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.isbn: (r.work_isbn, r.n_editions) for r in link_editions(spark.createDataFrame(books, SCHEMA)).collect()}
    assert found == {b[0]: (books[g][0], group.count(g)) for b, g in zip(books, group)}


def test_parts_stay_apart_and_misspelt_titles_meet(spark):
    books = [("1", "Part 1", "A", 1), ("2", "Part 2", "A", 2), ("3", "Long Journey", "A", 3), ("4", "Long Jounrey", "A", 4),
             ("5", "Long Journey", "B", 3)]
    found = {r.isbn: r.work_isbn for r in link_editions(spark.createDataFrame(books, SCHEMA)).collect()}
    assert found == {"1": "1", "2": "2", "3": "3", "4": "3", "5": "5"}
