"""Unigram piece encoding and decoding: Viterbi over a double-array trie.

A text is cut into the sequence of vocabulary pieces with the largest sum of
log scores. Spaces are written as a marker that opens a piece, one more marker
opens the text, and characters outside the vocabulary are written as bytes, so
decoding restores every text exactly. All distinct words of a batch are
searched together, one byte of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.frames import free_name
from quarry.llm.textarrays import ranges, span_hashes, text_slices

MARKER = "▁"
# Stands for the marker in byte strings; UTF-8 never uses this byte, so a marker character in a text stays distinct.
_MARK = 0xFF
_ABSENT_PENALTY = 10.0
_SEARCHED_AT_ONCE = 1 << 17
_DECODED_AT_ONCE = 1 << 18


class DoubleArrayTrie:
    """Byte strings in two arrays: from state s, byte b leads to base[s] + b + 1 if check says so."""

    def __init__(self, keys: dict[bytes, int]):
        nodes: dict[bytes, list[int]] = {b"": []}
        for key in keys:
            for n in range(len(key)):
                if key[:n + 1] in nodes:
                    continue
                nodes.setdefault(key[:n], []).append(key[n])
                nodes[key[:n + 1]] = []
        size = 4 * len(nodes) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.check[0] = -2
        free = np.ones(size, bool)
        free[0] = False
        bases, low = {}, 0
        # Nodes with many children first, side by side; the others fill the holes.
        inner = sorted((p for p in nodes if nodes[p]), key=lambda p: -len(nodes[p]))
        for prefix in inner:
            slots = np.array(nodes[prefix]) + 1
            if len(slots) == 1:
                break
            base = low
            while True:
                # Try 256 places at once: all slots of the children must be free.
                fits = np.logical_and.reduce([free[base + slot:base + slot + 256] for slot in slots])
                if fits.any():
                    base += int(fits.argmax())
                    break
                base += 256
            low = max(low, base - 512)
            bases[prefix] = base
            free[base + slots] = False
        holes = iter(np.flatnonzero(free[257:]) + 257)
        bases.update((p, int(next(holes)) - nodes[p][0] - 1) for p in inner[len(bases):])
        state = {b"": 0}
        for prefix in sorted(nodes, key=len):
            at = state[prefix]
            self.value[at] = keys.get(prefix, -1)
            # No byte leads anywhere from a leaf: the free tail of the arrays never names it.
            self.base[at] = bases.get(prefix, size - 257)
            for byte in nodes[prefix]:
                state[prefix + bytes([byte])] = bases[prefix] + byte + 1
                self.check[bases[prefix] + byte + 1] = at


@dataclass
class PieceModel:
    """Pieces as bytes (marker written as one byte), their log scores, and the ids of the 256 byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    usable: np.ndarray

    def __post_init__(self):
        keys = {p: i for i, p in enumerate(self.pieces) if self.usable[i]}
        if any(p.rfind(b"\xff") > len(p) - len(p.lstrip(b"\xff")) - 1 for p in keys if b"\xff" in p):
            raise ValueError("pieces with a space marker after other characters are not supported")
        self.trie = DoubleArrayTrie(keys)
        self.longest = max(map(len, keys), default=0)
        used = np.zeros(256, bool)
        used[list({b for p in keys for b in p})] = True
        self.unused_bytes = ~used
        self.absent_score = float(self.scores[self.usable].min(initial=0.0)) - _ABSENT_PENALTY
        written = [p.replace(b"\xff", b" ") for p in self.pieces]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.offsets = np.cumsum([0, *map(len, written)])


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file with byte pieces.

    Unigram files hold log scores. Merge-based files hold merge ranks instead
    (0, -1, -2, ...); a piece then gets the log probability that Zipf's law
    gives its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    if not any(map(model.is_byte, ids)):
        raise ValueError("the model has no byte pieces")
    plain = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                      for i in ids])
    scores = np.array([model.get_score(i) for i in ids])
    if (scores[plain] == np.round(scores[plain])).all():
        rank = 1 - scores
        scores = -np.log(np.maximum(rank, 1)) - np.log(np.sum(1 / rank[plain]))
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    pieces = [model.id_to_piece(i).replace(MARKER, "\0").encode().replace(b"\0", b"\xff") if plain[i] else b""
              for i in ids]
    for byte, i in enumerate(byte_ids):
        pieces[i] = bytes([byte])
    return PieceModel(pieces, scores, byte_ids, plain)


def best_pieces(model: PieceModel, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids with the best total score for each byte string, and how many ids each has.

    Of equally good sequences the one with the shorter last piece is taken.
    """
    n, offsets = len(text), offsets.astype(np.int32)
    segment = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    limit = offsets[segment + 1]
    opens = np.flatnonzero((text < 0x80) | (text >= 0xC0)).astype(np.int32)
    closes = np.append(opens[1:], np.int32(n))
    char_end = np.zeros(n, np.int32)
    char_end[opens] = closes
    single = np.zeros(n, bool)
    trie, at, state, starts, ends, ids = model.trie, opens, np.zeros(len(opens), np.int32), [], [], []
    for step in range(model.longest):
        to = trie.base[state] + text[at + step] + 1
        known = trie.check[to] == state
        at, state = at[known], to[known]
        value = trie.value[state]
        full = value >= 0
        starts.append(at[full])
        ends.append(starts[-1] + step + 1)
        ids.append(value[full])
        if step < 4:
            single[starts[-1][char_end[starts[-1]] == ends[-1]]] = True
        inside = at + step + 1 < limit[at]
        at, state = at[inside], state[inside]
        if not len(at):
            break
    # Characters that are no piece of their own may be written as bytes.
    absent = ~single[opens]
    start = np.concatenate([*starts, opens[absent]])
    end = np.concatenate([*ends, closes[absent]])
    piece = np.concatenate([*ids, np.full(absent.sum(), -1, np.int32)])
    score = np.where(piece >= 0, model.scores[piece], model.absent_score)
    # Positions within the string, ordered so that each group holds one edge at most for any position.
    group = (end - offsets[segment[start]]).astype(np.int64) << 8 | np.minimum(end - start, 255)
    order = np.argsort(group)
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    borders = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    # One slot more than bytes for each string, since a string's end is the next one's start.
    shift = segment[start]
    source, target = start + shift, end + shift
    best = np.full(n + len(offsets), -np.inf)
    best[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
    via = np.zeros(n + len(offsets), np.int32)
    for a, b in zip(borders[:-1], borders[1:]):
        total = best[source[a:b]] + score[a:b]
        better = np.flatnonzero(total > best[target[a:b]])
        best[target[a:b][better]] = total[better]
        via[target[a:b][better]] = better + a
    # Walk back from the ends of all strings at once.
    which = np.flatnonzero(np.diff(offsets))
    here, path, owner = offsets[which + 1] + which, [], []
    while len(which):
        edge = via[here]
        path.append(edge)
        owner.append(which)
        going = start[edge] > offsets[which]
        which, here = which[going], source[edge][going]
    none = np.zeros(0, np.int64)
    path, owner = np.concatenate([none, *path[::-1]]), np.concatenate([none, *owner[::-1]])
    path = path[np.argsort(owner, kind="stable")]
    size = np.where(piece[path] >= 0, 1, end[path] - start[path])
    written = np.repeat(piece[path], size)
    spelled = written < 0
    written[spelled] = model.byte_ids[text[ranges(start[path], start[path] + size)[spelled]]]
    return written, np.bincount(np.repeat(np.sort(owner), size), minlength=len(offsets) - 1)


class Encoder:
    """Encodes slices of texts, remembering the pieces of up to ``most`` words it has met.

    The memory only saves time: a word has the same pieces whether remembered or not.
    """

    def __init__(self, model: PieceModel, most: int = 1_000_000):
        self.model, self.most = model, most
        self.forget()

    def forget(self) -> None:
        self.words, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each text, and how many ids each has."""
        size = np.diff(offsets)
        marked = np.full(len(text) + np.count_nonzero(size), _MARK, np.uint8)
        first = offsets + np.concatenate([[0], np.cumsum(size > 0)])
        opening = first[:-1][size > 0]
        body = np.ones(len(marked), bool)
        body[opening] = False
        marked[body] = np.where(text == 0x20, np.uint8(_MARK), text)
        # No piece crosses a place where a marker follows another byte, or either side of an ASCII byte no piece has.
        mark, alone = marked == _MARK, self.model.unused_bytes[marked] & (marked < 0x80)
        cut = alone | mark
        cut[1:] &= ~mark[:-1] | alone[1:]
        cut[1:] |= alone[:-1]
        cut[opening] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(marked))[:len(starts)]
        at, n = self._pieces(marked, starts, ends)
        doc = np.searchsorted(first, starts, "right") - 1
        return self.ids[ranges(at, at + n)], np.bincount(doc, n, len(size)).astype(np.int64)

    def _pieces(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the pieces of each word stand, and how many they are."""
        hashes, example, word = np.unique(span_hashes(text, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > self.most:
            self.forget()
        missing = ~self._known(hashes)[1]
        if missing.any():
            a, b = starts[example[missing]], ends[example[missing]]
            # The search needs a few hundred bytes of memory for each byte, so long lists of words are cut.
            run = np.cumsum(b - a) // _SEARCHED_AT_ONCE
            found = [best_pieces(self.model, text[ranges(a[k], b[k])], np.concatenate([[0], np.cumsum(b[k] - a[k])]))
                     for k in np.split(np.arange(len(a)), np.flatnonzero(np.diff(run)) + 1)]
            ids, n = (np.concatenate(x) for x in zip(*found))
            between = np.searchsorted(self.words, hashes[missing])
            self.words = np.insert(self.words, between, hashes[missing])
            self.at = np.insert(self.at, between, len(self.ids) + np.cumsum(n) - n)
            self.sizes = np.insert(self.sizes, between, n)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        place = self._known(hashes)[0][word]
        return self.at[place], self.sizes[place]

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(self.words, hashes)
        if not len(self.words):
            return place, np.zeros(len(hashes), bool)
        return place, self.words[np.minimum(place, len(self.words) - 1)] == hashes


def encode_column(spark: SparkSession, model: PieceModel, text: Column) -> Column:
    """The piece ids of a text column as array<int>; null and empty texts have none."""
    # Python workers keep broadcast objects, so the remembered words serve all tasks of a worker.
    shared = spark.sparkContext.broadcast(Encoder(model))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for texts in batches:
            parts = [encoder.encode(*part) for part in text_slices(texts)] or [([], [])]
            ids, sizes = (np.concatenate(x) for x in zip(*parts))
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                           pa.array(ids, pa.int32()))
    return encode(text)


def decode_column(spark: SparkSession, model: PieceModel, ids: Column) -> Column:
    """The text of an array<int> column of piece ids; byte runs that are no UTF-8 become replacement characters."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts, at = [], 0
            while at < len(lists):
                # A few hundred thousand pieces at a time, or one longer text.
                most = (ends[at - 1] if at else 0) + _DECODED_AT_ONCE
                to = max(at + 1, int(np.searchsorted(ends, most, "right")))
                texts.extend(decode_texts(shared.value, lists.slice(at, to - at)))
                at = to
            yield pa.array(texts, pa.string())
    return decode(ids)


def decode_texts(model: PieceModel, lists: pa.Array) -> list[str]:
    """The text of each list of piece ids, without the space that opens it."""
    piece = lists.flatten().to_numpy()
    sizes = np.concatenate([[0], np.cumsum(model.offsets[piece + 1] - model.offsets[piece])])
    text = model.written[ranges(model.offsets[piece], model.offsets[piece + 1])].tobytes()
    ends = sizes[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])].tolist()
    return [text[a + (text[a:a + 1] == b" " and a < b):b].decode(errors="replace") for a, b in zip(ends, ends[1:])]


def encode_and_decode(docs: DataFrame, model_path: str, text_col: str = "text", pieces_col: str = "pieces",
                      decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the piece ids of each text and the text that they decode to, which equals the original.

    Null and empty texts have no pieces and decode to an empty text. Columns of
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(load_pieces(model_path)))

    @F.arrow_udf("pieces array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One worker does both, a slice at a time, so no whole batch of ids is ever held.
        for texts in batches:
            for part in text_slices(texts):
                ids, sizes = shared.value.encode(*part)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(ids, pa.int32()))
                yield pa.StructArray.from_arrays(
                    [lists, pa.array(decode_texts(shared.value.model, lists), pa.string())], ["pieces", "decoded"])

    name = free_name(docs, "both")
    return (docs.withColumn(name, both(F.col(text_col))).withColumn(pieces_col, F.col(name).pieces)
            .withColumn(decoded_col, F.col(name).decoded).drop(name))
