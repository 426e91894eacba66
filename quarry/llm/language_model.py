"""Perplexity by a class-based word model (Brown et al., 1992).

The model first guesses the class of the next word from the class of the word
before, then the word from its class. Exchange clustering finds the classes:
each word moves to the class where it makes the corpus most likely, until few
words move. The most frequent words start it on one machine, with all others in
groups that share their last two bytes. Sweeps over the whole corpus then move
every word seen at least ``LEAST`` times on its own, until it stays in its class.
At the end the most frequent words choose once more, now that all others have
classes. Rarer and unseen words have the class of their group, so every word has
a class.

Word counts cover the whole training part and stay distributed. Words seen at
least ``LEAST`` times are sent to the tasks, about 20 bytes each; counts of rarer
words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import held_out, stored
from quarry.llm.textarrays import NOT_SPACE, Words, word_slices

LEAST = 10  # occurrences from which a word has a class of its own choice
SINGLE = 768  # words that start and end the clustering, one after the other
GROUPS = 256  # groups of other words
BUCKET = 20_000  # words that one task moves at a time
END = np.uint64(0)  # the token after the last word; no word has this hash


def _tokens(part: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, group and text of each token: the words of each text, then one end."""
    n_docs, n = len(part.first) - 1, len(part.starts)
    place = np.arange(n) + part.documents()
    hashes, group = np.full(n + n_docs, END), np.zeros(n + n_docs, np.int64)
    hashes[place] = part.hashes()
    last = part.ends - 1
    before = np.where(last > part.starts, part.text[np.maximum(last - 1, 0)], 0).astype(np.int64)
    group[place] = (before * 31 + part.text[last]) % GROUPS
    return hashes, group, np.repeat(np.arange(n_docs), np.diff(part.first) + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, word_group, n)`` over all texts, words as 64-bit hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, groups, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in word_slices(batch["text"], NOT_SPACE):
                hashes, group, _ = _tokens(part)
                word, example, n = np.unique(hashes, return_index=True, return_counts=True)
                words.append(word)
                groups.append(group[example])
                counts.append(n)
            word, example, which = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "word": word.view(np.int64), "word_group": np.concatenate(groups)[example],
                "n": np.bincount(which, np.concatenate(counts), len(word)).astype(np.int64)})

    return (docs.select("text").mapInArrow(count, "word long, word_group long, n long")
            .groupBy("word").agg(F.first("word_group").alias("word_group"), F.sum("n").alias("n")))


@dataclass
class ClassModel:
    """Counts of the words seen often enough (sorted hashes), the type of each, and the class of each type."""

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray
    classes: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def look_up(self, hashes: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0 if too rare) and type of each token; the groups' types follow those of the words."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.types[at], len(self.words) + groups)


def exchange_clusters(pairs: np.ndarray, n_classes: int = 64, sweeps: int = 12,
                      start: np.ndarray | None = None, free: int | None = None) -> np.ndarray:
    """A class for each type that makes the type bigrams ``pairs[before, after]`` likely.

    Types begin in the classes ``start``, if given; only the first ``free`` types may leave theirs.
    """
    n = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    classes = np.empty(n, np.int64)
    classes[order] = np.arange(n) % n_classes
    if start is not None:
        classes = start.copy()
    order = order[order < (n if free is None else free)]
    member = np.eye(n_classes)[classes]
    after, before = pairs @ member, pairs.T @ member
    joint = member.T @ after
    plogp = lambda x: x * np.log(np.maximum(x, 1))
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, own = classes[w], pairs[w, w]
            to, since = after[w].copy(), before[w].copy()
            to[old] -= own
            since[old] -= own
            if not to.sum() + since.sum() + own:
                continue
            joint[old] -= to
            joint[:, old] -= since
            joint[old, old] -= own
            rows, columns = joint.sum(1), joint.sum(0)
            gain = (plogp(joint + to) - plogp(joint)).sum(1) + (plogp(joint.T + since) - plogp(joint.T)).sum(1)
            corner = joint.diagonal()
            gain += plogp(corner + to + since + own) - plogp(corner + to) - plogp(corner + since) + plogp(corner)
            gain -= plogp(rows + to.sum() + own) - plogp(rows) + plogp(columns + since.sum() + own) - plogp(columns)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            joint[new] += to
            joint[:, new] += since
            joint[new, new] += own
            if new != old:
                moved += 1
                classes[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if moved < n / 200:
            break
    return classes


def _typed_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """The types of all tokens, in order, as packed arrays of whole texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch["text"], NOT_SPACE):
                hashes, group, _ = _tokens(part)
                kinds = shared.value.look_up(hashes, group)[1].astype(np.int32)
                yield pa.RecordBatch.from_pydict({"types": pa.array([kinds.tobytes()], pa.binary())})

    return stored(docs.select("text").mapInArrow(types, "types binary"), "typed-texts")


def _pair_counts(typed: DataFrame, kinds: np.ndarray, end: int, n: int) -> np.ndarray:
    """How often each of ``n`` kinds follows each, where type t is of kind ``kinds[t]``."""
    shared = typed.sparkSession.sparkContext.broadcast(kinds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            for types in batch["types"]:
                # Texts follow each other, so the token before a text's first word is an end.
                kind = shared.value[np.frombuffer(types.as_buffer(), np.int32)]
                total += np.bincount(np.append(shared.value[end], kind[:-1]) * n + kind, minlength=n * n)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pair, "n": total[pair]})

    found = typed.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(n * n)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(n, n)


def _moved(typed: DataFrame, classes: np.ndarray, joint: np.ndarray, end: int, free: np.ndarray) -> np.ndarray:
    """``classes`` after every type marked in ``free`` chose the class that suits its neighbours' classes best.

    All choose at once, against the same class transitions ``joint``.
    """
    n, n_words = len(joint), len(classes) - GROUPS
    buckets = 1 + n_words // BUCKET
    shared = typed.sparkSession.sparkContext.broadcast((classes, free))
    follow = np.log(joint + 1)
    rows, columns = np.log(joint.sum(1) + n), np.log(joint.sum(0) + n)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, free = shared.value
        for batch in batches:
            keys = [np.zeros(0, np.int64)]
            for types in batch["types"]:
                word = np.frombuffer(types.as_buffer(), np.int32).astype(np.int64)
                kind, chooses = classes[word], free[word]
                place = (word % buckets * BUCKET * 2 + word // buckets) * 2 * n
                before = np.append(classes[end], kind[:-1])
                keys += [(place[:-1] + kind[1:])[chooses[:-1]], (place + n + before)[chooses]]
            key, times = np.unique(np.concatenate(keys), return_counts=True)
            cuts = np.searchsorted(key, np.arange(buckets + 1) * BUCKET * 4 * n)
            spans = [(b, slice(cuts[b], cuts[b + 1])) for b in range(buckets) if cuts[b] < cuts[b + 1]]
            places = [(key[s] - b * BUCKET * 4 * n).astype(np.int32).tobytes() for b, s in spans]
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array([b for b, _ in spans], pa.int64()),
                "places": pa.array(places, pa.binary()),
                "times": pa.array([times[s].astype(np.int32).tobytes() for _, s in spans], pa.binary())})

    def choose(packs: pa.Table) -> pa.Table:
        place, times = (np.frombuffer(b"".join(packs[c].to_pylist()), np.int32) for c in ("places", "times"))
        size = int(place.max()) // (2 * n) + 1
        near = np.bincount(place, times, size * 2 * n).reshape(size, 2 * n)
        after, before = near[:, :n], near[:, n:]
        fit = after @ follow.T + before @ follow - np.outer(after.sum(1), rows) - np.outer(before.sum(1), columns)
        seen = np.flatnonzero(near.any(1))
        return pa.table({"word": seen * buckets + packs["bucket"][0].as_py(), "class": fit.argmax(1)[seen]})

    found = (typed.mapInArrow(neighbours, "bucket long, places binary, times binary")
             .groupBy("bucket").applyInArrow(choose, "word long, class long").toArrow())
    out = classes.copy()
    out[found["word"].to_numpy()] = found["class"].to_numpy()
    return out


def _likelihood(joint: np.ndarray) -> float:
    """The part of the corpus's log likelihood that depends on the classes."""
    plogp = lambda x: (x * np.log(np.maximum(x, 1))).sum()
    return plogp(joint) - plogp(joint.sum(0)) - plogp(joint.sum(1))


def train_class_model(docs: DataFrame, counts: DataFrame, n_classes: int = 64, sweeps: int = 12) -> ClassModel:
    """Cluster the word types of ``docs`` and estimate class transitions and emissions."""
    often = (F.col("n") >= LEAST) | (F.col("word") == int(END))
    top = counts.where(often).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n, group = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["word_group"].to_numpy()
    order, end = np.argsort(words), int(np.flatnonzero(words == END)[0])
    nothing = np.zeros(0)
    model = ClassModel(words[order], n[order], order, nothing, nothing, nothing)
    typed = _typed_texts(docs, model)
    start = np.concatenate([np.where(np.arange(len(words)) < SINGLE, np.arange(len(words)), SINGLE + group),
                            SINGLE + np.arange(GROUPS)])
    classes = exchange_clusters(_pair_counts(typed, start, end, SINGLE + GROUPS), n_classes)[start]
    joint = _pair_counts(typed, classes, end, n_classes)
    free = (np.arange(len(classes)) >= SINGLE) & (np.arange(len(classes)) < len(words))
    for _ in range(sweeps):
        if free.sum() <= len(words) / 200:
            break
        moved = _moved(typed, classes, joint, end, free)
        after = _pair_counts(typed, moved, end, n_classes)
        if _likelihood(after) <= _likelihood(joint):
            break
        # A word that stays has settled; only the others choose again.
        free = moved != classes
        classes, joint = moved, after
    if len(words) > SINGLE:
        ranks = np.arange(len(classes))
        kinds = np.where(ranks < SINGLE, ranks, SINGLE + classes)
        pairs = _pair_counts(typed, kinds, end, SINGLE + n_classes)
        last = exchange_clusters(pairs, n_classes, start=np.append(classes[:SINGLE], np.arange(n_classes)), free=SINGLE)
        classes, member = last[kinds], np.eye(n_classes)[last]
        joint = member.T @ pairs @ member
    model.classes = classes
    # A class never seen after another has its overall share of n_classes extra transitions.
    share = (joint.sum(0) + 1) / (joint.sum() + n_classes)
    model.transition = np.log10((joint + n_classes * share) / (joint.sum(1, keepdims=True) + n_classes))
    # Distinct words of each type: one for a word of its own, a count for the others' groups.
    others = counts.where(~often).groupBy("word_group").agg(F.count("*").alias("n")).toArrow()
    distinct = np.concatenate([np.ones(len(words)), np.zeros(GROUPS)])
    distinct[len(words) + others["word_group"].to_numpy()] = others["n"].to_numpy()
    model.emission = -np.log10(joint.sum(0) + np.bincount(classes, distinct, n_classes) + 1)
    return model


def language_model_scores(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Per document: log10 probabilities of its text under word frequencies and under the class model.

    Columns: doc_id, held_out (not used for training), n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (add-one word
    frequencies) and score (the class model). Tokens are runs of non-space
    characters, A-Z lower-cased, and one end for each text; a null text is
    empty and has the end only. Both scores count unseen words once, as one
    further word of the vocabulary or class. Training covers every document
    outside the held-out fold.
    """
    training = docs.where(~held_out("doc_id", folds, fold))
    counts = stored(word_counts(training), "word-counts")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    aside = held_out("doc_id", folds, fold).alias("held_out")
    if not n_all:
        # Nothing to learn from: every token is unseen and has probability 1.
        tokens = F.size(F.split(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " ")), " "))
        n = F.when(F.coalesce("text", F.lit("")).rlike(r"[^ \t-\r]"), tokens).otherwise(0) + 1
        zero = F.lit(0).cast("long")
        return docs.select("doc_id", aside, n.cast("long").alias("n_tokens"), zero.alias("n_known"),
                           zero.alias("train_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train_class_model(training, counts))

    @F.arrow_udf("n_tokens long, n_known long, counted double, classes double, others array<bigint>")
    def parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        end = model.classes[model.look_up(np.array([END]), np.zeros(1, np.int64))[1]]
        for texts in batches:
            columns = []
            for part in word_slices(texts, NOT_SPACE):
                hashes, group, doc = _tokens(part)
                n, kind = model.look_up(hashes, group)
                own = model.classes[kind]
                fit = model.transition[np.concatenate([end, own[:-1]]), own] + model.emission[own]
                n_docs, rare = len(part.first) - 1, n == 0
                columns.append((np.bincount(doc, minlength=n_docs), np.bincount(doc, ~rare, n_docs).astype(np.int64),
                                np.bincount(doc, np.log10(n + 1.0), n_docs), np.bincount(doc, fit, n_docs),
                                np.bincount(doc[rare], minlength=n_docs), hashes[rare].view(np.int64)))
            tokens, known, counted, classes, sizes, others = (
                map(np.concatenate, zip(*columns)) if columns else np.zeros((6, 0), np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(counted, pa.float64()),
                 pa.array(classes, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                          pa.array(others, pa.int64()))],
                ["n_tokens", "n_known", "counted", "classes", "others"])

    # The row number is written down, so it stays the same for both uses below.
    scored = stored(docs.select("doc_id", aside, parts("text").alias("p"),
                                F.monotonically_increasing_id().alias("row")), "language-model")
    rare = (scored.select("row", F.explode("p.others").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("n"), F.sum(F.log10(F.col("n") + 1)).alias("counted")))
    counted = F.col("p.counted") + F.coalesce(rare.counted, F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "p.n_tokens", (F.col("p.n_known") + F.coalesce(rare.n, F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (counted - F.col("p.n_tokens") * F.log10(F.lit(float(n_all + n_distinct + 1)))).alias("base_score"),
        (counted + F.col("p.classes")).alias("score"))
