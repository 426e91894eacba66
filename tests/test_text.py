"""Text operators: worked cases and a brute-force check of cleaning and tokens."""

import math

import pytest
import regex
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.functions.stemmer import stem
from quarry.operators import text as ops
from quarry.plans import essays
from quarry.plans.essays import EssayJob, load_profile_export
from quarry.session import run_dir
from quarry.sources.tables import SCHEMAS

DOCS = "profile_id bigint, text string, label string"

# Known stems of the English (Porter2) stemmer.
STEMS = {
    "dancing": "danc", "family": "famili", "always": "alway", "guys": "guy", "says": "say",
    "consigned": "consign", "consignment": "consign", "generously": "generous", "knightly": "knight",
    "caresses": "caress", "ponies": "poni", "ties": "tie", "cats": "cat", "agreed": "agre",
    "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing", "troubled": "troubl",
    "sized": "size", "hopping": "hop", "falling": "fall", "filing": "file", "happy": "happi",
    "sky": "sky", "relational": "relat", "conditional": "condit", "rational": "ration",
    "communication": "communic", "news": "news", "cried": "cri", "gas": "gas", "gaps": "gap",
    "hopeful": "hope", "goodness": "good", "electrical": "electr", "national": "nation",
    "abundance": "abund", "easily": "easili", "controlling": "control", "youth": "youth",
    "beautiful": "beauti", "going": "go", "a": "a", "is": "is", "café": "café",
}


@pytest.mark.parametrize("word,expected", sorted(STEMS.items()))
def test_stemmer(word, expected):
    assert stem(word) == expected


def test_markup_strip(spark):
    df = spark.createDataFrame([(1, "<p>x<br />y&amp;z&#39;</p>", "f"),
                                (2, 'a <a class="ilink" href="/x">link</a>\nB</i >', "m")], DOCS)
    got = {r.profile_id: r.text for r in ops.strip_markup(df).collect()}
    assert got[1] == "<p>x y z&#39; "
    assert got[2] == "a  link  B "


def test_blank_and_tokens(spark):
    df = spark.createDataFrame([(1, "Love love i've well-known 42 3rd", "f"), (2, "", "m"),
                                (3, "I'm the_best; and… it’s ÉTÉ", "f")], DOCS)
    toks = {r.profile_id: r.tokens for r in ops.tokenize(ops.blank_words(df)).collect()}
    assert toks[1] == ["love", "ve", "well-known", "3rd"]
    assert toks[2] == []
    # "I'm" is not blanked (case) but is a stop word once lower-cased; "the" in
    # "the_best" is not a whole word; "it" before a curly apostrophe is.
    assert toks[3] == ["best", "s", "été"]


def test_signs_that_look_like_digits_end_a_token(spark):
    df = spark.createDataFrame([(1, "room½size 5m² x3", "f")], DOCS)
    assert ops.tokenize(df).first().tokens == ["room", "size", "5m", "x3"]


def _python_tokens(text):
    stops = set(ops.ENGLISH_STOP_WORDS)
    blanked = regex.sub(ops.blank_pattern(), " ", text)
    found = regex.findall(ops.TOKEN_PATTERN, blanked)
    return [t for t in (w.lower() for w in found if regex.search(r"\p{L}", w)) if t not in stops]


def test_tokens_match_python_regex(spark, folder):
    job = essays.EssayJob(spark, folder, write=False)
    spark_tokens = {r.profile_id: r.tokens for r in job.tokens.collect()}
    for r in job.stripped.collect():
        assert spark_tokens[r.profile_id] == _python_tokens(r.text), r.profile_id


def test_corpus_and_markup_match_sql(spark, folder):
    assert_same(essays.essay_corpus(spark, folder), folder, essays.ESSAY_CORPUS_SQL)
    assert_same(essays.essay_markup_strip(spark, folder), folder, essays.ESSAY_MARKUP_STRIP_SQL)
    assert_same(essays.profiles_raw_load(spark, folder), folder, essays.PROFILES_RAW_LOAD_SQL)
    assert_same(essays.essay_repeated_folds(spark, folder), folder, essays.ESSAY_REPEATED_FOLDS_SQL)


def test_tfidf_worked_case(spark):
    counts = spark.createDataFrame([(1, "cat", 2), (1, "dog", 1), (2, "dog", 1), (2, "fish", 1), (3, "cat", 1)],
                                   "profile_id bigint, term string, n bigint")
    vocab = ops.vocabulary(counts, 4, 0.5, 0.5)
    assert sorted((r.term, r.df, r["index"]) for r in vocab.collect()) == [("cat", 2, 0), ("dog", 2, 1)]
    w = {(r.profile_id, r.term): r.weight for r in ops.tfidf(counts, vocab).collect()}
    assert w == pytest.approx({(1, "cat"): 0.150515, (1, "dog"): 0.075257, (2, "dog"): 0.150515,
                               (3, "cat"): 0.150515}, abs=1e-6)
    drop = spark.createDataFrame([("dog",)], "term string")
    w2 = {(r.profile_id, r.term): r.weight for r in ops.tfidf(counts, vocab, drop).collect()}
    assert w2 == pytest.approx({(1, "cat"): 0.200687, (3, "cat"): 0.150515}, abs=1e-6)
    docs = spark.createDataFrame([(i, "", "f") for i in range(1, 5)], DOCS)
    vecs = {r.profile_id: r.features for r in ops.feature_vectors(ops.tfidf(counts, vocab), vocab, docs, 2).collect()}
    assert vecs[4] == [0.0, 0.0] and vecs[2][0] == 0.0 and vecs[1] == pytest.approx([0.150515, 0.075257], abs=1e-6)


def test_term_counts_against_python(spark, small):
    job = essays.EssayJob(spark, small, write=False)
    expected = {}
    for r in job.tokens.collect():
        for t in r.tokens:
            s = stem(t)
            if not regex.fullmatch(r"[a-z]", s):
                expected[(r.profile_id, s)] = expected.get((r.profile_id, s), 0) + 1
    got = {(r.profile_id, r.term): r.n for r in job.counts.collect()}
    assert got == expected
    n = job.n_docs
    df = {}
    for (_, term), _cnt in expected.items():
        df[term] = df.get(term, 0) + 1
    vocab = {r.term: r.idf for r in job.vocabulary.collect()}
    for term, idf in vocab.items():
        assert idf == pytest.approx(math.log10(n / df[term]))
    stats = {r.stage: r for r in essays.essay_matrix_stats(spark, small).collect()}
    assert stats["raw"].n_cells == len(expected) and stats["raw"].n_docs == n
    # Vocabulary, weights and vectors recomputed from the Python counts.
    tf = {}
    for (_, term), cnt in expected.items():
        tf[term] = tf.get(term, 0) + cnt
    kept = sorted(t for t in df if df[t] >= 0.2 * n and tf[t] >= 0.2 * n)
    assert sorted(vocab) == kept
    totals = {}
    for (doc, term), cnt in expected.items():
        if term in vocab:
            totals[doc] = totals.get(doc, 0) + cnt
    weights = {(doc, term): cnt / (totals[doc] + 1) * math.log10(n / df[term])
               for (doc, term), cnt in expected.items() if term in vocab}
    got_w = {(r.profile_id, r.term): r.weight for r in job.weights.collect()}
    assert got_w.keys() == weights.keys()
    for key, w in weights.items():
        assert got_w[key] == pytest.approx(w, rel=1e-9, abs=1e-12)
    index = {t: i for i, t in enumerate(kept)}
    for r in job.features.collect():
        dense = [0.0] * len(kept)
        for (doc, term), w in weights.items():
            if doc == r.profile_id:
                dense[index[term]] = w
        assert r.features == pytest.approx(dense, rel=1e-9, abs=1e-12)


def test_term_shares_by_label(spark):
    docs = spark.createDataFrame([(1, "f"), (2, "f"), (3, "m"), (4, "m"), (5, None)], "profile_id bigint, label string")
    counts = spark.createDataFrame([(1, "tea", 9), (2, "tea", 1), (3, "tea", 1), (1, "sea", 1), (3, "sea", 2),
                                    (5, "sea", 1), (3, "bike", 1), (4, "rare", 1)], "profile_id bigint, term string, n bigint")
    vocab = spark.createDataFrame([("tea",), ("sea",), ("bike",)], "term string")
    got = ops.term_shares(counts, vocab, docs, ("f", "m")).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("bike", 0.0, 0.5, -0.5, "m", 1), ("tea", 1.0, 0.5, 0.5, "f", 2),
                                       ("sea", 0.5, 0.5, 0.0, "both", 3)]
    assert ops.term_shares(counts, vocab, docs.where("label = 'f'"), ("f", "m")).count() == 0


def test_profile_export_keeps_text_and_sets_misfits_aside(spark, tmp_path):
    # Made up for the test: texts with every sign that a reader might take for structure, and two broken records.
    names = [c.split()[0] for c in SCHEMAS["profiles"].split(", ")]
    text = ' a,"b"\r\nc\\ NA \n'
    row = {"profile_id": "1", "age": "30", "essay0": '"' + text.replace('"', '""') + '"', "essay1": "null", "sex": '"f"'}
    lines = [",".join(names), ",".join(row.get(n, "") for n in names), ",".join(["x"] + [""] * (len(names) - 1)), "3,4"]
    (tmp_path / "export.csv").write_bytes(("\n".join(lines) + "\n").encode())
    out = f"{run_dir(spark, 'test-export')}/load"
    [got] = load_profile_export(spark, str(tmp_path / "export.csv"), out).collect()
    assert (got.profile_id, got.age, got.height, got.essay0, got.essay1, got.essay2) == (1, 30, None, text, "null", "")
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_feature_vectors_tokenize_the_essays_once(spark, small, capsys):
    vectors = essays.essay_feature_vectors(spark, small)
    capsys.readouterr()
    vectors.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out


def test_a_task_counts_the_tokens_of_few_documents(spark, monkeypatch):
    monkeypatch.setattr(essays, "DOCS_PER_PARTITION", 5)
    rest = [f"CAST(NULL AS string) AS essay{i}" for i in range(1, 10)]
    profiles = spark.range(0, 60, 1, 1).selectExpr("id AS profile_id", "'f' AS sex", "'Tea tea coffee' AS essay0", *rest)
    counts = EssayJob(spark, "", write=False, profiles=profiles).token_counts
    placed = counts.withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.profile_id, r.token, r.n) for r in placed) == sorted(
        row for i in range(60) for row in ((i, "coffee", 1), (i, "tea", 2)))
    documents = {}
    for row in placed:
        documents.setdefault(row.part, set()).add(row.profile_id)
    assert len(documents) > 8 and sum(map(len, documents.values())) == 60


def test_a_task_sums_up_the_terms_of_few_documents(spark, monkeypatch):
    monkeypatch.setattr(essays, "DOCS_PER_PARTITION", 5)
    rest = [f"CAST(NULL AS string) AS essay{i}" for i in range(1, 10)]
    profiles = spark.range(0, 60, 1, 1).selectExpr("id AS profile_id", "'f' AS sex", "'cat cats dog' AS essay0", *rest)
    counts = EssayJob(spark, "", write=False, profiles=profiles).counts
    placed = counts.withColumn("part", F.spark_partition_id()).collect()
    assert sorted((r.profile_id, r.term, r.n) for r in placed) == sorted(
        row for i in range(60) for row in ((i, "cat", 2), (i, "dog", 1)))
    documents = {}
    for row in placed:
        documents.setdefault(row.part, set()).add(row.profile_id)
    assert len(documents) > 8 and sum(map(len, documents.values())) == 60


def test_terms_are_dropped_from_the_vocabulary_not_from_the_counts(spark, capsys):
    counts = spark.createDataFrame([(1, "cat", 2), (1, "dog", 1)], "profile_id bigint, term string, n bigint")
    vocab = spark.createDataFrame([("cat", 0.5), ("dog", 0.5)], "term string, idf double")
    weights = ops.tfidf(counts, vocab, spark.createDataFrame([("dog",)], "term string"))
    assert [tuple(r) for r in weights.collect()] == [(1, "cat", 2, pytest.approx(1 / 3))]
    capsys.readouterr()
    weights.explain(True)
    lines = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for at in [i for i, line in enumerate(lines) if "Join LeftAnti" in line]:
        end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
        assert "profile_id" not in "".join(lines[at:end])
