"""Corpus operators against plain Python versions of what they compute. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language_model, lines, neighbours, pieces, quality, simhash, substrings, toxicity
from quarry.llm import urlfilter
from quarry.llm.components import connected_components
from quarry.llm.textarrays import NOT_SPACE, find_words, text_slices

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, document string, id string"


def _texts():
    """Documents with copies, near copies, shared passages, odd white space, and null, empty and long texts."""
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "and", "é", "日本", "x1"] + [f"w{i}" for i in range(300)]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = make(30)
    texts = [None, "", "  \n\t ", "one", "one", "two words", "Ünï \x0b 😀 ▁", make(20_000)]
    texts += [make(rng.randrange(5, 80)) + "\n" + make(12) for _ in range(25)]
    texts += [texts[10], texts[10] + " more", texts[12].replace("w", "v", 1), make(9) + " " + passage,
              passage + "\n" + make(20), passage.upper(), "the " * 40]
    return list(enumerate(texts)), passage


@pytest.fixture(scope="module")
def docs(spark):
    rows, _ = _texts()
    # Columns named like the operators' own must not disturb them; one row is repeated.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows] + [(9, rows[9][1], "x", "y")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_contamination_report(spark, docs, empty):
    rows, passage = _texts()
    items = [(1, passage), (2, "TWO words"), (3, None), (4, ""), (30, rows[14][1]), (5, "the " * 12), (1, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in decontaminate.contamination_report(docs, benchmark).collect()}
    small_blocks = docs.select("doc_id", F.col("text")).transform(
        lambda d: decontaminate.verbatim_matches(d, benchmark, "m", block_bytes=100))
    blocks = {r.doc_id: r.n for r in small_blocks.select("doc_id", decontaminate.matched_words(F.col("m.matches")).alias("n")).collect()}
    for doc_id, text in rows:
        words, hit, hits = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for item, t in items:
            wanted = LETTERS.findall((t or "").translate(LOWER))
            n = min(10, len(wanted))
            windows = {tuple(wanted[k:k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    hits.add(str(item))
        digest = hashlib.sha256(",".join(sorted(hits)).encode()).hexdigest()
        assert found[doc_id] == (len(words), len(hit), len(hits), digest, bool(hit))
        assert blocks[doc_id] == len(hit)
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, f in found.items() if not f[-1]}
    assert decontaminate.contamination_report(empty, benchmark).count() == 0
    assert not decontaminate.contamination_report(docs, benchmark.limit(0)).where("contaminated").count()


def test_near_duplicates(docs, empty):
    rows, _ = _texts()
    prints = {}
    for doc_id, text in rows:
        words = WORDS.findall((text or "").translate(LOWER))
        runs = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = simhash.near_duplicate_report(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash.remove_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_report(empty).count() == 0


def test_near_duplicates_under_repeated_ids(spark):
    # Made-up texts: two rows share the id 2, of which only one repeats document 1.
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "something else entirely"), (3, "something else entirely"), (None, "a b c d e f")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in [*rows, rows[2]]], "doc_id long, text string, fingerprint string, listed_id string")
    kept = simhash.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, rows[0][1]), (1, rows[0][1]), (2, rows[2][1])]


def test_repeated_passages(docs, empty):
    rows, _ = _texts()
    first, split = {}, {i: WORDS.findall(t or "") for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for r in substrings.repeated_passage_report(docs).collect():
        words = split[r.doc_id]
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.doc_id for j in range(13)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert substrings.repeated_passage_report(empty).count() == 0


def test_repeated_lines(spark, empty):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"{long}\nonly here\n\n"), (2, f"new text\n{long.upper()}!"), (3, long.replace("w7 ", "v7 ")), (4, None),
            (5, ""), (6, "only there"), (1, f"{long}\nonly here\n\n"), (7, "same\nother one\nsame")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    found = {r.doc_id: r.removed_lines for r in lines.repeated_line_report(docs).collect()}
    assert found == {1: [], 2: [1], 3: [0], 4: [], 5: [], 6: [], 7: [2]}
    kept = lines.remove_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted(
        [(1, rows[0][1])] * 2 + [(2, "new text"), (4, ""), (5, ""), (6, "only there"), (7, "same\nother one")])
    assert lines.remove_repeated_lines(empty).count() == 0


def test_similar_lines_are_found_whatever_the_place_of_the_edits(spark):
    # Made-up lines: each pair is one line and a copy with as many edits as the similarity allows.
    rng = random.Random(5)
    rows, wanted = [], {}
    for k in range(300):
        n = rng.choice([5, 9, 10, 14, 20, 33, 60, 150])
        words = [f"w{rng.randrange(3000)}" for _ in range(n)]
        copy = list(words)
        for j, at in enumerate(rng.sample(range(n), max(1, int(n * rng.choice([0.05, 0.1, 0.2]))))):
            copy[at] = f"new{k}x{j}"
        if k % 3 == 0 and n > 5:
            copy = words[int(n * 0.2):]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
        wanted |= {2 * k: [], 2 * k + 1: [0]}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in lines.repeated_line_report(docs).collect()} == wanted


def _plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_within_edits():
    rng = np.random.default_rng(4)
    for _ in range(2_000):
        a, b = (rng.integers(0, 4, rng.integers(0, 12)).astype(np.uint64) for _ in range(2))
        edits = _plain_edits(a.tolist(), b.tolist())
        assert [lines.within_edits(a, b, most) for most in range(13)] == [edits <= most for most in range(13)]


@pytest.mark.parametrize("similarity", [0.8, 0.5])
def test_line_groups_equal_a_comparison_of_all_pairs(spark, similarity):
    # Made-up lines: copies of copies with edits around the limit, from few words, so that many lines share some.
    rng = random.Random(6)
    rows = []
    for _ in range(420):
        words = list(rng.choice(rows)) if rows and rng.random() < 0.7 else []
        words = words or [f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.randrange(1, 30))]
        for _ in range(rng.randrange(0, 1 + max(1, round(0.3 * len(words))))):
            at = rng.randrange(len(words) + 1)
            words[at:at + rng.randrange(2)] = [f"w{rng.randrange(400)}"] * rng.randrange(2)
        rows.append(words or ["one"])
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j in range(i):
            b = rows[j]
            if group[i] != group[j] and _plain_edits(a, b) <= (1 - similarity) * max(len(a), len(b)) + 1e-9:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id for r in lines.repeated_lines(docs, similarity).join(
        docs.select("doc_id", lines.document_key("doc_id", "text").alias("document")), "document").collect()}
    assert found == {i for i, g in enumerate(group) if g != i}


def test_large_clusters_are_cut_into_parts_that_hold_every_pair(monkeypatch):
    monkeypatch.setattr(lines, "_CLUSTER_LINES", 10)
    parts = lines._overlapping(np.arange(37))
    assert max(map(len, parts)) <= 10
    assert {(a, b) for p in parts for a in p for b in p} == {(a, b) for a in range(37) for b in range(37)}


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


@pytest.fixture(scope="module")
def piece_model():
    return pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_restore_every_text(docs, piece_model):
    spark = docs.sparkSession
    ids = pieces.encode_column(spark, piece_model, F.col("text"))
    back = docs.select("text", ids.alias("ids")).withColumn("back", pieces.decode_column(spark, piece_model, F.col("ids")))
    assert back.where("back != coalesce(text, '')").count() == 0
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    both = pieces.encode_and_decode(docs, path)
    assert both.where("decoded != coalesce(text, '')").count() == 0
    assert both.select("text", "pieces").exceptAll(back.select("text", "ids")).count() == 0


def test_pieces_have_the_best_score(piece_model):
    model = piece_model
    texts = ["Hello  world", "über 😀", "a" * 30, "x\ny ▁", "unbelievable"]
    text, offsets = next(text_slices(pa.array(texts)))
    ids, sizes = pieces.Encoder(model).encode(text, offsets)
    scores = {p: model.scores[i] for i, p in enumerate(model.pieces) if model.usable[i]}
    at = 0
    for t, n in zip(texts, sizes):
        chars = [b"\xff"] + [b"\xff" if c == " " else c.encode() for c in t]
        best = [0.0] + [-math.inf] * len(chars)
        for end in range(1, len(chars) + 1):
            for start in range(end):
                piece = b"".join(chars[start:end])
                absent = model.absent_score if end - start == 1 else -math.inf
                best[end] = max(best[end], best[start] + scores.get(piece, absent))
        own, spelled = 0.0, b""
        for i in ids[at:at + n]:
            if model.usable[i]:
                own += model.scores[i]
            else:
                spelled += model.pieces[i]
        assert own + model.absent_score * len(spelled.decode()) == pytest.approx(best[-1])
        at += n


def test_url_verdicts(spark):
    urls = ["http://www.example.com/en/1?q", "https://Example.com/en/", "http://a.net/es/x#y", "http://a.net/es", "x", None, "",
            "http://notexample.com/en/1", "ftp://com/", "http://b.org/\n", "http://www.example.com", "http://..com//en/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    found = urlfilter.judge_urls(pages, urlfilter.page_rules(spark))
    con = duckdb.connect()
    con.register("pages", pages.toArrow())
    assert sorted(map(tuple, found.collect()), key=str) == sorted(con.execute(urlfilter.PAGE_VERDICTS_SQL).fetchall(), key=str)
    assert {r.verdict for r in urlfilter.judge_urls(pages, urlfilter.page_rules(spark).limit(0)).collect()} == {"allow"}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[20:40] = vectors[20]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    wanted = {(q, int(v)) for q in range(0, 600, 10) for v in
              np.lexsort([np.arange(600), -np.round(np.where(np.arange(600) == q, -9, unit @ unit[q]), 12)])[:5]}
    assert len(found) == 300
    assert len({(r.query_id, r.vec_id) for r in found} & wanted) >= 0.9 * len(wanted)
    assert all(r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id]) for r in found)
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 30] == [20, 21, 22, 23, 24]


def test_word_frequency_scores(docs, empty):
    rows, _ = _texts()
    tokens = {i: WORDS.findall((t or "").translate(LOWER)) + [None] for i, t in rows}
    out = language_model.language_model_scores(docs).collect()
    seen = Counter(w for r in out if not r.held_out for w in tokens[r.doc_id])
    total = sum(seen.values())
    for r in out:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words))
        assert math.isfinite(r.score) and r.score < 0
    assert language_model.language_model_scores(empty).count() == 0


def test_queries_are_not_copied_for_every_shard(spark, capsys):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0)
    capsys.readouterr()
    found.explain()
    searched = capsys.readouterr().out.split("MapInArrow")[1].splitlines()
    assert any("CartesianProduct" in line for line in searched[:4])


def test_every_repeated_word_has_a_class_by_its_neighbours(spark):
    # Made-up words of two kinds that take turns and all end alike.
    rng = random.Random(2)
    kinds = [[f"{kind}{i}xx" for i in range(700)] for kind in "ab"]
    texts = [(i, " ".join(rng.choice(kinds[k % 2]) for k in range(40))) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = language_model.train_class_model(docs, language_model.word_counts(docs))
    used = []
    for words in kinds:
        text, offsets = next(text_slices(pa.array([" ".join(words)])))
        hashes, group, _ = language_model._tokens(find_words(text, offsets, NOT_SPACE))
        n, types = model.look_up(hashes[:-1], group[:-1])
        used.append(Counter(model.classes[types[n > 0]].tolist()))
    shared = sum(min(used[0][c], used[1][c]) for c in used[0])
    assert used[0].total() + used[1].total() > 1300 and shared < 15


def _held_out_accuracy(scored, labels, column):
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(column).isNotNull()).collect()
    return sum(r.predicted == r[column] for r in rows) / len(rows)


def test_classifiers_on_held_out_documents(spark, data_root, empty):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    assert _held_out_accuracy(quality.quality_scores(docs, labels), labels, "quality") > 0.95
    assert _held_out_accuracy(toxicity.toxicity_scores(docs, labels), labels, "toxic") > 0.95
    for scores in (quality.quality_scores, toxicity.toxicity_scores):
        assert scores(empty, labels).count() == 0
        assert scores(docs.limit(50), labels.limit(0)).where("score BETWEEN 0 AND 1").count() == 50


def test_class_model_predicts_held_out_text_better_than_word_frequencies(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = language_model.language_model_scores(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
