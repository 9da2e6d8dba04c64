"""SentencePiece encoding by suffix-array matching, and decoding.

A batch of texts is cut into words (with the blanks before them); words not met
before are concatenated and indexed by a suffix array.  Every piece of the
vocabulary is located by binary search: its range in the array lists all its
occurrences.  These occurrences are edges (start, end, piece); sorted by
position they tell, for any stretch of text, whether it is a piece.

The edges are then relaxed by merge priority, as a byte-pair vocabulary asks
for: every word starts as single characters and takes, round after round, its best
edge that joins two neighbouring tokens.  The ids equal those of the
vocabulary's own encoder.  Characters without a piece become byte pieces.

Defined results for odd input: a null or empty text has no ids and decodes to
the empty string; U+2581 in a text reads as a blank, as the format has it;
repeated rows are each encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLANK = "▁"
CHUNK = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
NO_MERGE = np.int32(2 ** 31 - 1)
BLOCK_CHARS = 500_000
CACHE_WORDS = 700_000
TEXTS_AT_ONCE = 500


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback."""

    pieces: list[str]
    ranks: np.ndarray
    ids: np.ndarray
    byte_ids: list[int]
    decoded: list[bytes]
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary needs a piece for every byte")
        special = {i for i in range(len(model)) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        ids = [i for i in range(len(model)) if i not in special and not model.is_byte(i)]
        if any(re.search(f"[^{BLANK}]{BLANK}", names[i]) for i in ids):
            raise ValueError("pieces that reach over a word's end are not supported")
        scores = np.array([model.get_score(i) for i in ids])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        decoded = [b"" if i in special else names[i].replace(BLANK, " ").encode() for i in range(len(model))]
        for value, i in enumerate(byte_ids):
            decoded[i] = bytes([value])
        return cls([names[i] for i in ids], ranks, np.array(ids, np.int32), byte_ids, decoded)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self.letters = np.zeros((len(self.pieces), self.longest), np.uint32)
        for row, piece in zip(self.letters, self.pieces):
            row[:len(piece)] = [ord(c) for c in piece]
        self.in_use = np.zeros(0x110000, bool)
        self.in_use[self.letters.ravel()] = True
        self.in_use[0] = False

    def __getstate__(self):
        return {k: getattr(self, k) for k in ("pieces", "ranks", "ids", "byte_ids", "decoded")} | {"_known": {}}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.__post_init__()

    def edges(self, points: np.ndarray) -> np.ndarray:
        """For each start and length: the piece found there, or -1.

        Letters are numbered within this text, so that few bits hold each.
        """
        present = np.zeros(0x110000, bool)
        present[points] = True
        present &= self.in_use
        number = np.zeros(0x110000, np.uint64)
        number[present] = np.arange(1, present.sum() + 1)
        bits = int(present.sum() + 1).bit_length()
        inside = np.arange(self.longest) < self.lengths[:, None]
        pieces = np.flatnonzero((present[self.letters] | ~inside).all(axis=1))
        lengths, codes = self.lengths[pieces], number[self.letters[pieces]]
        after = np.where(inside[pieces], codes, np.uint64((1 << bits) - 1))

        padded = np.concatenate([number[points], np.zeros(self.longest, np.uint64)])
        keys = _packed([padded[i:i + len(points)] for i in range(self.longest)], bits)
        suffixes = np.lexsort(keys[::-1])
        keys = [key[suffixes] for key in keys]
        first = _bisect(keys, _packed(codes.T, bits), before=True)
        counts = _bisect(keys, _packed(after.T, bits), before=False) - first
        at = suffixes[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)]
        found = np.full((len(points), self.longest + 1), -1, np.int32)
        found[at, np.repeat(lengths, counts)] = np.repeat(pieces, counts)
        return found

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as the bytes of 32-bit integers."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        found = self.edges(points)
        rank_of = np.append(self.ranks, NO_MERGE)
        starts = np.arange(len(points))
        ends, word = starts + 1, np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(starts):
            length = np.append(ends[1:] - starts[:-1], 0)
            near = np.append(word[1:] == word[:-1], False) & (length <= self.longest)
            rank = np.where(near, rank_of[found[starts, np.where(near, length, 0)]], NO_MERGE)
            opening = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            per_word = np.diff(np.append(opening, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, opening), per_word)
            final = best == NO_MERGE
            if final.any():
                done.append((starts[final], ends[final]))
            merge = (rank == best) & ~final
            place = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge, -1, place))
            merge &= (place - run) % 2 == 1  # of overlapping pairs the left one goes first
            ends[:-1] = np.where(merge[:-1], ends[1:], ends[:-1])
            stay = ~np.append(False, merge[:-1]) & ~final
            starts, ends, word = starts[stay], ends[stay], word[stay]
        starts, ends = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        piece = found[starts, ends - starts]
        ids = np.append(self.ids, -1)[piece].astype(np.int32)
        cuts = np.searchsorted(starts, np.cumsum(sizes))
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [np.array([self.byte_ids[b] for b in text[starts[k]].encode("utf-8", "replace")], np.int32)
                       for k in unknown]
            extra = np.zeros(len(ids) + 1, np.int64)
            extra[unknown + 1] = [len(x) - 1 for x in spelled]
            moved = np.cumsum(extra)
            wide = np.repeat(ids, 1 + extra[1:])
            for k, x in zip(unknown, spelled):
                wide[k + moved[k]:k + moved[k] + len(x)] = x
            ids, cuts = wide, cuts + moved[cuts]
        raw, cuts = ids.tobytes(), (4 * np.append(0, cuts)).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        chunks = [CHUNK.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        known = self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        new = list(set().union(*chunks).difference(known))
        size, start = 0, 0
        for i, word in enumerate(new):
            size += len(word)
            if size >= BLOCK_CHARS or i == len(new) - 1:
                known.update(zip(new[start:i + 1], self.encode_words(new[start:i + 1])))
                size, start = 0, i + 1
        return [np.frombuffer(b"".join(map(known.__getitem__, found)), np.int32) for found in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the blank put before every text goes."""
        decoded = self.decoded
        return b"".join([decoded[i] for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")


def _packed(columns: Sequence[np.ndarray], bits: int) -> list[np.ndarray]:
    """Columns of letters as few columns of 64-bit numbers that sort the same way."""
    per_key = 64 // bits
    keys = []
    for start in range(0, len(columns), per_key):
        key = np.zeros(len(columns[0]), np.uint64)
        for column in columns[start:start + per_key]:
            key = (key << np.uint64(bits)) | column
        keys.append(key)
    return keys


def _bisect(keys: list[np.ndarray], wanted: list[np.ndarray], before: bool) -> np.ndarray:
    """For each wanted row: how many sorted keys are smaller (``before``) or not larger."""
    low, high = np.zeros(len(wanted[0]), np.int64), np.full(len(wanted[0]), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(keys[0]) - 1)
        smaller, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for key, want in zip(keys, wanted):
            here = key[middle]
            smaller |= equal & (here < want)
            equal &= here == want
        right = smaller if before else smaller | equal
        low = np.where(open_ & right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, token_ids, n_tokens and whether the ids decode to the text again."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voc = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                texts = batch.column("text").to_pylist()
                ids = voc.encode(texts)
                sizes = np.array([len(x) for x in ids], np.int32)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                restored = [voc.decode(x) == (t or "").replace(BLANK, " ") for x, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(sizes.astype(np.int64)), pa.array(restored)],
                    ["doc_id", "token_ids", "n_tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")


def decode_documents(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and the text of its token_ids."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(ids or (), np.int32)) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, "doc_id long, text string")
