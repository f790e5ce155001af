"""Encode texts with a sentencepiece model by vectorised merge rounds, and decode piece ids.

Byte-pair merging takes the best pair of a text first, then the best of what is left.  Pairs that no piece
contains can never merge, so a text falls into words there, which merge on their own.  All different
words of a chunk of texts merge at once: each round finds the best pair of every word in flat arrays and
merges it wherever it occurs, from the left.
"""

from __future__ import annotations

import codecs
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlake.llm.textarrays import mix, range_hasher, slices, spans, text_bytes

SPACE = "▁"
#: The rank of two symbols that no piece joins.
NEVER = np.int32(2**31 - 1)
#: Neighbours found in some piece are marked in a table of this size; a false mark only makes a word longer.
MARK_BITS = 22
#: Piece ids decoded at a time.
DECODED = 1 << 18


def _one_for_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_for_each_byte", _one_for_each_byte)


class PieceModel:
    """The pieces of a byte-pair model with byte fallback, as tables that whole arrays of symbols are looked up in.

    A symbol is a piece, by its id, or a character that is only a part of pieces, numbered from the size of the vocabulary
    on.  Any other character is minus its code point minus 1.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        ids = np.arange(size)
        names = [self.library.id_to_piece(i) for i in range(size)]
        special = [i for i in range(size) if self.library.is_control(i) or self.library.is_byte(i) or self.library.is_unknown(i)]
        plain = np.setdiff1d(ids, special)
        self.end = self.library.eos_id()
        self.bytes = np.array([self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        if any(self.library.is_unused(i) for i in range(size)) or not all(self.library.is_byte(int(i)) for i in self.bytes):
            raise ValueError("only models with byte fallback and without unused pieces are supported")

        symbols = {names[i]: i for i in plain.tolist()}
        self.parts = sorted({c for i in plain for c in names[i]} - symbols.keys())
        symbols |= {letter: size + i for i, letter in enumerate(self.parts)}
        self.letters = -1 - np.arange(0x110000, dtype=np.int32)
        for name, symbol in symbols.items():
            if len(name) == 1:
                self.letters[ord(name)] = symbol

        scores = np.array([self.library.get_score(int(i)) for i in plain])
        ranks = np.searchsorted(np.unique(-scores), -scores)
        pairs = {}
        self.together = np.zeros(1 << MARK_BITS, bool)
        for piece, rank in zip(plain.tolist(), ranks.tolist()):
            name = names[piece]
            for cut in range(1, len(name)):
                left, right = symbols.get(name[:cut]), symbols.get(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank, piece
        letters = self.letters[np.frombuffer("".join(names[i] for i in plain).encode("utf-32-le"), np.uint32)].astype(np.int64)
        inside = np.ones(len(letters), bool)
        inside[np.cumsum([len(names[i]) for i in plain]) - 1] = False
        inside = np.flatnonzero(inside)
        self.together[self.mark(letters[inside], letters[inside + 1])] = True
        keys = np.array(sorted(pairs), np.int64)
        self.keys = np.append(keys, np.int64(2**63 - 1))
        self.ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NEVER], np.int32)
        self.merged = np.array([pairs[k][1] for k in keys.tolist()] + [-1], np.int32)

        texts = [b"" if self.library.is_control(i) else names[i].replace(SPACE, " ").encode() for i in range(size)]
        for byte, piece in enumerate(self.bytes.tolist()):
            texts[piece] = bytes([byte])
        if self.library.unk_id() >= 0:
            texts[self.library.unk_id()] = " ⁇ ".encode()
        self.text, self.text_offsets = text_bytes(pa.array(texts, pa.binary()))
        self.shown = np.array([not self.library.is_control(i) for i in range(size)])
        self.spaced = np.array([names[i].startswith(SPACE) for i in range(size)])

    @staticmethod
    def mark(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (mix((left * 1_000_003 + right).astype(np.uint64)) >> np.uint64(64 - MARK_BITS)).astype(np.int64)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The entry in ``ranks`` and ``merged`` of each pair of symbols, the last one for pairs that never merge."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        key[(left < 0) | (right < 0)] = -1
        at = np.searchsorted(self.keys, key)
        at[self.keys[at] != key] = len(self.keys) - 1
        return at


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The tables of a model file's content, built once in each process."""
    return PieceModel(model)


def merge(model: PieceModel, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words, numbered in order, until no pair is left: the symbols and their words.

    A round takes the best rank of each word and merges its pairs of that rank from the left.  Should a merge make a
    pair that is as good or better, which comes first then, the word's later pairs wait for the next round.  Words
    without pairs leave the arrays.
    """
    done = []
    entry = model.pairs(symbols[:-1], symbols[1:])
    entry[words[1:] != words[:-1]] = len(model.keys) - 1
    entry = np.append(entry, len(model.keys) - 1)[: len(symbols)]
    while len(symbols):
        ranks = model.ranks[entry]
        heads = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        sizes = np.diff(np.r_[heads, len(words)])
        best = np.minimum.reduceat(ranks, heads)
        if (best == NEVER).any():
            active = np.repeat(best != NEVER, sizes)
            done.append((symbols[~active], words[~active]))
            symbols, words, entry, ranks = symbols[active], words[active], entry[active], ranks[active]
            sizes, best = sizes[best != NEVER], best[best != NEVER]
            if not len(symbols):
                break
        at = np.flatnonzero(ranks == np.repeat(best, sizes))
        # Of overlapping pairs, as in a row of equal letters, the first, third and so on merge.
        run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
        made, owner = model.merged[entry[at]], words[at]

        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(words) - 1)
        left = np.where(np.r_[False, np.diff(at) == 2], np.r_[np.int32(-1), made[:-1]], symbols[before])
        left[(at == 0) | (words[before] != owner)] = -1
        right = np.where((at + 2 < len(words)) & (words[after] == owner), symbols[after], -1)
        rank = ranks[at]
        early = (model.ranks[model.pairs(left, made)] <= rank) | (model.ranks[model.pairs(made, right)] <= rank)
        if early.any():
            passed = np.cumsum(early) - early
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            keep = passed == np.repeat(passed[first], np.diff(np.r_[first, len(owner)]))
            at, made = at[keep], made[keep]

        symbols[at] = made
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        place = np.cumsum(stay)[at] - 1
        symbols, words, entry = symbols[stay], words[stay], entry[stay]
        changed = np.concatenate([place, np.maximum(place - 1, 0)])
        following = np.minimum(changed + 1, len(symbols) - 1)
        entry[changed] = model.pairs(symbols[changed], symbols[following])
        entry[changed[(words[following] != words[changed]) | (following == changed)]] = len(model.keys) - 1
    if not done:
        return symbols, words
    symbols, words = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(words, kind="stable")
    return symbols[order], words[order]


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and where each begins."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    sizes = np.diff(np.r_[starts, len(data)])
    points = data[starts].astype(np.int32) & np.array([0, 0x7F, 0x1F, 0x0F, 0x07], np.int32)[sizes]
    for k in range(1, 4):
        longer = np.flatnonzero(sizes > k)
        points[longer] = points[longer] << 6 | (data[starts[longer] + k] & 0x3F)
    return points, starts


def encode_chunk(model: PieceModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of some normalised texts, without an end id, and how many each text has."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    points, starts = code_points(data)
    letters = model.letters[points]
    cut = np.ones(len(letters), bool)
    cut[1:] = ~model.together[model.mark(letters[:-1].astype(np.int64), letters[1:].astype(np.int64))]
    firsts = np.searchsorted(starts, offsets)
    cut[firsts[firsts < len(letters)]] = True
    heads = np.flatnonzero(cut)
    sizes = np.diff(np.r_[heads, len(letters)])
    begins = starts[heads]
    names = range_hasher(data)(begins, np.r_[begins[1:], len(data)])
    _, chosen, word = np.unique(names, return_index=True, return_inverse=True)

    letters = letters[spans(heads[chosen], sizes[chosen])]
    ids, owners = spell_out(model, *merge(model, letters, np.repeat(np.arange(len(chosen)), sizes[chosen])))
    counts = np.bincount(owners, minlength=len(chosen))
    ends = np.cumsum(counts)
    total = np.r_[0, np.cumsum(counts[word])]
    return ids[spans((ends - counts)[word], counts[word])], np.diff(total[np.searchsorted(heads, firsts)])


def spell_out(model: PieceModel, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the characters that are no pieces by the pieces of their bytes."""
    size = len(model.shown)
    odd = np.flatnonzero((symbols < 0) | (symbols >= size))
    if not len(odd):
        return symbols, words
    found, which = np.unique(symbols[odd], return_inverse=True)
    spelled = [(model.parts[s - size] if s >= size else chr(-1 - s)).encode() for s in found.tolist()]
    lengths = np.array([len(x) for x in spelled])
    pieces = model.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    counts = np.ones(len(symbols), np.int64)
    counts[odd] = lengths[which]
    ids, at = np.repeat(symbols, counts), np.cumsum(counts) - counts
    ids[spans(at[odd], lengths[which])] = pieces[spans((np.cumsum(lengths) - lengths)[which], lengths[which])]
    return ids, np.repeat(words, counts)


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.Array:
    """The piece ids of every text and the end id; null counts as empty."""
    found, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for row, _, offsets in slices(texts):
        part = texts.slice(row, len(offsets) - 1).to_pylist()
        ids, sizes = encode_chunk(model, *text_bytes(pa.array(model.library.normalize([t or "" for t in part]), pa.large_string())))
        ends = np.cumsum(sizes + 1) - 1
        closed = np.full(len(ids) + len(sizes), model.end, np.int32)
        inside = np.ones(len(closed), bool)
        inside[ends] = False
        closed[inside] = ids
        found.append(closed)
        counts.append(sizes + 1)
    offsets = np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))


def decode_lists(ids: pa.Array, model: PieceModel) -> pa.Array:
    """The text of every list of piece ids, some at a time; see ``decode_ids``."""
    total = np.cumsum(np.asarray(ids.value_lengths().fill_null(0)).astype(np.int64))
    heads = np.flatnonzero(np.diff(total // DECODED, prepend=-1)).tolist()
    parts = [decode_ids(ids.slice(at, end - at), model) for at, end in zip(heads, [*heads[1:], len(ids)])]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def decode_ids(ids: pa.Array, model: PieceModel) -> pa.Array:
    """The text of every list of piece ids; a list that is null gives an empty text, ids that are null or unknown are left out."""
    values = ids.flatten()
    sizes = np.asarray(ids.value_lengths().fill_null(0)).astype(np.int64)
    flat = np.asarray(values.fill_null(-1)).astype(np.int64)
    lists = np.repeat(np.arange(len(sizes)), sizes)
    known = (flat >= 0) & (flat < len(model.shown))
    known[known] = model.shown[flat[known]]
    flat, lists = flat[known], lists[known]
    starts, lengths = model.text_offsets[flat], np.diff(model.text_offsets)[flat]
    # Encoding puts a space before a text, which its first piece carries.
    first = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]][: len(lists)])
    first = first[model.spaced[flat[first]]]
    starts[first] += 1
    lengths[first] -= 1
    data = model.text[spans(starts, lengths)]
    ends = np.r_[0, np.cumsum(lengths)][np.searchsorted(lists, np.arange(len(sizes) + 1))]
    try:
        held = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        held.validate(full=True)
        return held.cast(pa.string())
    except pa.ArrowInvalid:  # bytes that make no character, which only ids from elsewhere hold
        parts = [data[a:b].tobytes().decode("utf-8", "one_for_each_byte") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(parts, pa.string())


def add_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Add the column ``pieces``: the ids of every whole text as the model's own library encodes it, with an end id.

    ``model`` is the content of a model file of byte-pair type with byte fallback.  Null and empty texts have the end id only.
    Repeated rows are encoded each, and a column of the same name is replaced.  Rows are encoded where they are.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, piece_model(model))

    # Spark would encode once more for each use of the column if it took the function for deterministic.
    return documents.withColumn("pieces", encode.asNondeterministic()("text"))


def add_decoded(documents: DataFrame, model: bytes) -> DataFrame:
    """Add the column ``decoded``: the text that the ids in ``pieces`` stand for."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_lists(ids, piece_model(model))

    return documents.withColumn("decoded", decode("pieces"))
