"""SentencePiece encoding and decoding with a byte-pair vocabulary.

The different words of a batch of texts form one table of characters. Its
substrings, no longer than pieces get, are joined to the piece table; each match is
an edge of its word's lattice. The edges are grouped by word and folded from the
best-ranked piece to the last: an edge joins its two parts if both stand next to
each other by then. For a byte-pair vocabulary that gives the same ids as merging
pair by pair, which the path of the highest total score does not.

NULL stays NULL, an empty text has no ids, and a word may have any length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# No piece spans the end of a word, and none but the byte pieces holds a control character.
_WORD = re.compile(rf"[\x00-\x1f]|{SPACE}*[^{SPACE}\x00-\x1f]+|{SPACE}+")
_UNUSUAL = re.compile(rf"\0|  |{SPACE}")
WORDS_AT_ONCE = 20_000
LONG_WORD = 64  # characters; longer words have too many edges to be folded side by side with others


def split_words(text: str) -> list[str]:
    """Parts of a text that are encoded independently, in order; some may be empty."""
    text = " " + text if text else ""
    if _UNUSUAL.search(text):
        return _WORD.findall(text.replace(" ", SPACE))
    return text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0").split("\0")


class Pieces:
    """The piece table of a model file, with the steps from each beginning of a piece to the next character."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        byte_ids = {int(name[3:-1], 16): i for i, name in enumerate(names) if model.is_byte(i)}
        ids = {name: i for i, name in enumerate(names)
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        texts = {i: name.replace(SPACE, " ").encode() for name, i in ids.items()} | {i: bytes([b]) for b, i in byte_ids.items()}
        self.texts = pa.array([texts.get(i) for i in range(len(names))], pa.binary())
        self.byte_ids = np.array([byte_ids[b] for b in range(256)], np.int32)
        self.rank = np.unique([-model.get_score(i) for i in range(len(names))], return_inverse=True)[1]  # 0: best
        beginnings = sorted({name[:n] for name in ids for n in range(len(name) + 1)})
        number = {beginning: n for n, beginning in enumerate(beginnings)}
        self.piece = np.array([ids.get(beginning, -1) for beginning in beginnings], np.int32)
        steps = sorted((number[b[:-1]] << 21 | ord(b[-1]), n) for b, n in number.items() if b)
        self.steps, self.reached = np.array(steps, np.int64).T.copy()

    def lattice(self, characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each character's own piece (-1: none), and start, end and piece of every longer match."""
        own = np.full(len(characters), -1, np.int32)
        edges = []
        at, reached, length = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0
        while len(at):
            wanted = reached << 21 | characters[at + length]
            step = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[step] == wanted
            at, reached, length = at[known], self.reached[step[known]], length + 1
            pieces = self.piece[reached]
            matches = pieces >= 0
            if length == 1:
                own[at] = pieces
            else:
                edges.append((at[matches], at[matches] + length, pieces[matches]))
            inside = at + length < len(characters)
            at, reached = at[inside], reached[inside]
        return own, *(np.concatenate(column) for column in zip(*edges, (np.zeros(0, np.int64),) * 3))

    def encode_words(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each."""
        characters = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        piece, start, end, edge_piece = self.lattice(characters)
        word = np.repeat(np.arange(len(words)), lengths)[start]
        # Runs of blanks all rank alike: they grow from the left, so an edge comes after those that make its last part.
        order = np.lexsort((-start, end, word * len(self.rank) + self.rank[edge_piece]))
        word, start, end, edge_piece = word[order], start[order], end[order], edge_piece[order]

        cut = np.ones(len(characters), bool)  # a part begins here
        cut[ends - 1] = False
        after = np.arange(1, len(characters) + 2)  # where the part that begins here ends
        long = lengths[word] > LONG_WORD
        fold_long(start[long], end[long], edge_piece[long], cut, after, piece)
        fold(word[~long], start[~long], end[~long], edge_piece[~long], cut, after, piece)

        parts, found = characters[cut], piece[cut]
        missing = found < 0
        width = np.where(missing, 1 + (parts > 0x7F) + (parts > 0x7FF) + (parts > 0xFFFF), 1)
        ids = np.repeat(found, width)
        spelled = parts[missing].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        sizes = np.zeros(len(characters), np.int64)
        sizes[cut] = width
        return ids, np.add.reduceat(sizes, ends - lengths)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text's pieces; characters without a piece become bytes."""
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        rows = [np.fromiter(map(numbers.__getitem__, split_words(text.as_py() or "")), np.int32) for text in texts]
        blocks = [self.encode_words(block) for block in batched(numbers, WORDS_AT_ONCE)]
        del numbers
        ids, sizes = (np.concatenate(column).astype(np.int32) for column in zip(*blocks)) if blocks else (np.zeros(0, np.int32),) * 2
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        values = [np.zeros(0, np.int32)]
        for used in rows:
            ends = np.cumsum(sizes[used], dtype=np.int32)
            values.append(ids[np.repeat(starts[used] - ends + sizes[used], sizes[used]) + np.arange(ends[-1], dtype=np.int32)])
        offsets = np.cumsum([len(row) for row in values])
        values = np.concatenate(values)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values), mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts that lists of ids stand for."""
        parts = pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values), mask=ids.is_null())
        joined = pc.binary_join(parts, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text gives
            texts = pa.array([None if t is None else t.decode(errors="replace") for t in joined.to_pylist()], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)


def fold(word, start, end, edge_piece, cut, after, piece) -> None:
    """Apply the edges of many words, given by word and rank: first each word's best one, then each word's next."""
    first = np.searchsorted(word, word)
    turn = (np.arange(len(word)) - first).astype(np.uint16)
    order = np.argsort(turn, kind="stable")
    for edges in np.split(order, np.cumsum(np.bincount(turn))[:-1]) if len(order) else []:
        s, e = start[edges], end[edges]
        middle = after[s]
        joins = cut[s] & (after[middle] == e)
        s = s[joins]
        cut[middle[joins]] = False
        after[s], piece[s] = e[joins], edge_piece[edges[joins]]


def fold_long(start, end, edge_piece, cut, after, piece) -> None:
    """Apply edges one after another, in the order given."""
    for s, e, p in zip(start.tolist(), end.tolist(), edge_piece.tolist()):
        middle = after[s]
        if cut[s] and after[middle] == e:
            cut[middle], after[s], piece[s] = False, e, p


@lru_cache(maxsize=1)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


def encode(text: str, model_file: str) -> Column:
    """Piece ids (array<int>) of a text column; NULL stays NULL, and an empty text has no ids."""
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pieces(model_file).encode(texts)

    return encoded(F.col(f"`{text}`"))


def decode(ids: str, model_file: str) -> Column:
    """Text of a column of piece ids; NULL stays NULL. Decoding what ``encode`` made gives the text back."""
    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pieces(model_file).decode(rows)

    return decoded(F.col(f"`{ids}`"))
