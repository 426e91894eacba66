"""The interactions of filters against applying them one by one. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from quarry.llm.filter_audit import filter_interaction_report

DOCS = "doc_id long, text string, source string, mask string, part int"
LABELS = "doc_id long, quality int, toxic int, text string"


def _failures(docs):
    """The failed filters of each row, by the plain reading of every condition."""
    out = []
    for i, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [j for j, other, *_ in docs if (other or "") == text and j is not None and (i is None or j < i)]
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": bool(smaller)}
        out.append({name for name, fails in failed.items() if fails})
    return out


def _expected(docs, labels):
    marks = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    failures = _failures(docs)
    rows = {}
    for part in {d[2] or "" for d in docs}:
        members = [(d[0], f) for d, f in zip(docs, failures) if (d[2] or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                totals[name] += len(removed)
                fails = sum(name in f for _, f in members)
                steps.append(("".join(order), step, name, len(left), len(removed), fails - len(removed),
                              sum(f == {name} for _, f in members), sum(marks.get(i, (0, 0))[0] for i, _ in removed),
                              sum(marks.get(i, (0, 0))[1] for i, _ in removed)))
        rows |= {(part, order, step): (*counts, totals[name]) for order, step, name, *counts in steps}
    return rows


def test_report_equals_filtering_step_by_step(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "#", "A B", "é " * 300, " ".join(f"w{i}" for i in range(250)),
             " ".join(f"w{i}" for i in range(250)) + " |", " ".join(f"W{i}" for i in range(250)), "x " * 20_000 + "$"]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""]), "m", 1) for i in range(120)]
    docs += [docs[7], docs[7], (None, "only here", "a", "m", 1), (None, texts[6], "a", "m", 1)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None]), "t") for i in range(0, 130, 2)]
    found = filter_interaction_report(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _expected(docs, labels)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_interaction_report(*empty).collect() == []
