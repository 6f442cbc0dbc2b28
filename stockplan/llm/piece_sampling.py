"""Sampled segmentations of texts into the pieces of a SentencePiece vocabulary.

All ways to cut a word into pieces form a lattice. Forward filtering adds up the weights of
the ways that lead to each place in it; backward sampling then walks from the end to the
start and picks each piece in proportion. The random numbers are hashes of a seed, the row's
key and the word's place in the text, so a row is always cut in the same way, on whichever
machine and in whichever batch. Decoding gives back the exact text.
"""

from __future__ import annotations

import re
from array import array
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockplan.llm.tables import TEXTS_PER_CALL, map_texts

# Edges of lattices that one task remembers, some 30 bytes each with their words, before it starts afresh.
REMEMBERED = 3_000_000
# Words whose lattices are built at once; a bound on what that holds in memory.
WORDS_AT_ONCE = 5_000
SPACE = "▁"
# Stands for a written U+2581, which would otherwise decode as a space. No text holds it.
_WRITTEN_SPACE = "\ud800"
# Stands before each word in a row of words.
_MARK = "\ud801"
_STOPS = ".,!?;:"


class Vocabulary:
    """Pieces and their weights; characters outside it are written as bytes."""

    def __init__(self, path: str, temperature: float = 1.0):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        # The scores of a merge vocabulary are ranks; Zipf's law turns a rank into a frequency.
        ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.pieces = {model.id_to_piece(i): (i, (2 + rank) ** (-1 / temperature)) for rank, i in enumerate(ranked)}
        self.byte_weight = (2 + len(ranked)) ** (-1 / temperature)
        self.longest = max(map(len, self.pieces))
        # Beginnings of pieces are numbered; a beginning and the next character lead to a longer one.
        beginnings = {"": 0}
        for piece in self.pieces:
            for n in range(1, len(piece) + 1):
                beginnings.setdefault(piece[:n], len(beginnings))
        leads = sorted((beginnings[p[:-1]] << 21 | ord(p[-1]), n, *self.pieces.get(p, (-1, 0.0))) for p, n in beginnings.items() if p)
        self.leads, self.led, self.ids, self.weights = (np.array(x) for x in zip(*leads))
        self.texts = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()}
        self.texts |= {i: bytes([b]) for b, i in self.bytes.items()}
        # Words end before a space or line end, and before a stop if no piece crosses there.
        if any(re.search(rf"[^{SPACE}]{SPACE}|\n", p) for p in self.pieces):
            raise ValueError("pieces of this vocabulary cross word or line ends")
        crossed = "".join({a for p in self.pieces for a, b in zip(p, p[1:]) if b in _STOPS})
        letter = rf"[^\W\d_{re.escape(crossed)}]"
        self.word = re.compile(rf"{SPACE}*{letter}+(?=[{_STOPS}{SPACE}\n]|$)|\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def edges(self, characters: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For each length from 1, the pieces found in a row of characters: the place before each,
        its last place, its id and its weight."""
        found, start, reached = [], np.arange(len(characters) - 1), np.zeros(len(characters) - 1, np.int64)
        for length in range(1, self.longest + 1):
            inside = start + length < len(characters)
            start, reached = start[inside], reached[inside]
            key = reached << 21 | characters[start + length]
            at = np.minimum(np.searchsorted(self.leads, key), len(self.leads) - 1)
            leads = self.leads[at] == key
            start, at = start[leads], at[leads]
            reached, whole = self.led[at], self.ids[at] >= 0
            found.append((start[whole], start[whole] + length, self.ids[at[whole]], self.weights[at[whole]]))
        return found

    def decode(self, ids) -> str:
        """The text of a segmentation, without the space that encoding puts in front."""
        return b"".join([self.texts[i] for i in ids]).decode()[1:]


class _Lattices(dict):
    """Words to the last node of their lattice.

    A node is a place in a word, and its edges are the pieces that end there. They stand
    together, shortest piece first, up to ``last[node]``. ``below`` is the share of the node's
    weight that the edges before an edge hold.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.last, self.below, self.piece, self.before = array("i"), array("f"), array("i"), array("i")

    def learn(self, words: list[str]) -> None:
        """Add the lattices of new words, all at once.

        The words stand in one row of characters, each behind a mark. A place is the character
        that ends there; a mark is the start of its word.
        """
        vocabulary = self.vocabulary
        row = "".join([_MARK + word for word in words])
        characters = np.frombuffer(row.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        marks = characters == ord(_MARK)
        edges = vocabulary.edges(characters)
        # Characters that are no pieces are written as bytes.
        alone = ~marks
        alone[edges[0][1]] = False
        odd = np.flatnonzero(alone)
        edges.insert(0, (odd - 1, odd, np.zeros(len(odd), np.int32), np.full(len(odd), vocabulary.byte_weight)))

        # No piece crosses an open place: the ways behind it do not depend on those before it.
        crossing = np.zeros(len(row) + 1, np.int64)
        for start, end, _, _ in edges:
            crossing[start + 1] += 1
            crossing[end] -= 1
        is_open = np.cumsum(crossing[:-1]) == 0
        opened = np.maximum.accumulate(np.where(is_open, np.arange(len(row)), 0))
        steps = np.arange(len(row)) - np.concatenate(([0], opened[:-1]))
        steps[marks] = 0

        # Nodes are numbered by their steps from an open place, as they are weighed in that order.
        places = np.argsort(steps, kind="stable")[len(words) :]
        node = np.full(len(row), -1)
        node[places] = np.arange(len(places))
        counts = np.zeros(len(places), np.int64)
        for _, end, _, _ in edges:
            counts[node[end]] += 1
        ends = np.cumsum(counts)
        free = ends - counts
        starts, pieces, weights = np.empty(ends[-1], np.int64), np.empty(ends[-1], np.int32), np.empty(ends[-1])
        for start, end, piece, weight in edges:
            at = free[node[end]]
            starts[at], pieces[at], weights[at] = start, piece, weight
            free[node[end]] += 1
        below = self._weigh(places, steps, is_open, ends, counts, starts, weights)

        nodes, known = len(self.last), len(self.piece)
        before = np.where(marks[starts], -1, node[starts] + nodes).astype(np.int32)
        # All bytes of a character but the last have nodes of their own, behind the others.
        byte_pieces, byte_before = array("i"), array("i")
        for place in odd.tolist():
            *first, last = (vocabulary.bytes[b] for b in row[place].replace(_WRITTEN_SPACE, SPACE).encode())
            edge = ends[node[place]] - counts[node[place]]
            for byte in first:
                byte_pieces.append(byte)
                byte_before.append(before[edge])
                before[edge] = nodes + len(places) + len(byte_pieces) - 1
            pieces[edge] = last
        self.last.frombytes((known + ends - 1).astype(np.int32).tobytes())
        self.last.extend(range(known + len(pieces), known + len(pieces) + len(byte_pieces)))
        self.below.frombytes(below.tobytes() + bytes(4 * len(byte_pieces)))
        self.piece.frombytes(pieces.tobytes() + byte_pieces.tobytes())
        self.before.frombytes(before.tobytes() + byte_before.tobytes())
        word_ends = np.append(np.flatnonzero(marks)[1:], len(row)) - 1
        self.update(zip(words, (nodes + node[word_ends]).tolist()))

    def _weigh(self, places, steps, is_open, ends, counts, starts, weights) -> np.ndarray:
        """Forward filtering: weigh each node by the ways that lead to it, those with equally many
        steps at once. Returns ``below`` of each edge."""
        ways, weight = np.ones(len(steps)), np.empty(len(places))
        reset = is_open[places]
        firsts, at, edge = ends - counts, 0, 0
        for size in np.bincount(steps[places])[1:].tolist():
            to, upto = at + size, ends[at + size - 1]
            weights[edge:upto] *= ways[starts[edge:upto]]
            weight[at:to] = total = np.add.reduceat(weights[edge:upto], firsts[at:to] - edge)
            ways[places[at:to]] = np.where(reset[at:to], 1.0, total)
            if total.min() < 1e-200:  # only the ratios of those still in reach count
                for place in places[at:to][total < 1e-200].tolist():
                    ways[place - min(steps[place], self.vocabulary.longest - 1) : place + (not is_open[place])] *= 1e200
            at, edge = to, upto
        shares = weights / np.repeat(weight, counts)
        lower = np.cumsum(shares) - shares
        below = lower - np.repeat(lower[firsts], counts)
        below[firsts] = 0
        return below.astype(np.float32)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sampler:
    """Cuts texts into pieces, given their keys."""

    def __init__(self, vocabulary: Vocabulary, seed: int):
        self.lattices = _Lattices(vocabulary)
        self.seed = seed.to_bytes(8, "little", signed=True)

    def __call__(self, texts: list[str], keys: list[str]) -> list[np.ndarray]:
        if len(self.lattices.piece) > REMEMBERED:
            self.lattices.forget()
        split, words, counts = self.lattices.vocabulary.word.findall, [], []
        for text in texts:
            marked = SPACE + text.replace(SPACE, _WRITTEN_SPACE).replace(" ", SPACE) if text else ""
            found = split(marked)
            counts.append(len(found))
            words += found
        new = list(set(words).difference(self.lattices))
        for at in range(0, len(new), WORDS_AT_ONCE):
            self.lattices.learn(new[at : at + WORDS_AT_ONCE])
        node = np.fromiter(map(self.lattices.__getitem__, words), np.int32, len(words))
        hashes = [int.from_bytes(blake2b(k.encode(), digest_size=8, key=self.seed).digest(), "little") for k in keys]
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        draw = _mix(np.repeat(np.array(hashes, np.uint64), counts) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return self._walk(node, draw, np.repeat(np.arange(len(texts)), counts), len(texts))

    def _walk(self, node: np.ndarray, draw: np.ndarray, text: np.ndarray, n_texts: int) -> list[np.ndarray]:
        """Backward sampling of all words at once, one piece of each in a step."""
        lattices = self.lattices
        last, below, piece, before = (np.frombuffer(x, x.typecode) for x in (lattices.last, lattices.below, lattices.piece, lattices.before))
        word, steps, sizes = np.arange(len(node)), [], np.zeros(len(node), np.int64)
        while len(word):
            draw = _mix(draw + np.uint64(0x9E3779B97F4A7C15))
            edge, number = last[node], (draw >> np.uint64(40)) * np.float32(2.0**-24)
            shorter = np.flatnonzero(number < below[edge])
            while len(shorter):
                edge[shorter] -= 1
                shorter = shorter[number[shorter] < below[edge[shorter]]]
            steps.append((word, piece[edge]))
            sizes[word] += 1
            node = before[edge]
            more = node >= 0
            word, node, draw = word[more], node[more], draw[more]
        # A word's last piece was drawn first.
        ends = np.cumsum(sizes)
        pieces = np.empty(int(sizes.sum()), np.int32)
        for back, (word, drawn) in enumerate(steps, 1):
            pieces[ends[word] - back] = drawn
        in_text = np.bincount(text, weights=sizes, minlength=n_texts).astype(np.int64)
        return np.split(pieces, np.cumsum(in_text)[:-1])


def sample_pieces(
    docs: DataFrame,
    model: str,
    seed: int = 0,
    temperature: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id and ``pieces``, the piece ids of one sampled segmentation.

    ``model`` is the path of a SentencePiece vocabulary with byte pieces. A higher
    ``temperature`` samples rarer segmentations more often. The row's id is the key of its
    random numbers, so equal rows are cut alike, and two seeds cut one text in two ways. Null
    and empty texts have no pieces.
    """

    def setup():
        sampler = Sampler(Vocabulary(model, temperature), seed)
        return lambda texts, keys: [sampler(texts, keys)]

    return map_texts(docs, setup, "pieces array<int>", id_col, text_col, with_id=True)


def decoded(pieces: Column | str, model: str) -> Column:
    """The text of a column of pieces, exactly as it was encoded (null texts as '')."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = _piece_texts(model)
        parts = [_joined(rows.slice(at, TEXTS_PER_CALL), texts) for at in range(0, len(rows), TEXTS_PER_CALL)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(pieces)


def _joined(rows: pa.Array, texts: pa.Array) -> pa.Array:
    """The texts of some rows of pieces."""
    parts = texts.take(rows.flatten())
    sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(ends, parts), b"").cast("string")
    # Encoding puts a space in front.
    return pc.if_else(rows.is_valid(), pc.utf8_slice_codeunits(joined, 1), None)


def decode_pieces(rows: DataFrame, model: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Per row: its id and ``text``, exactly as it was encoded (null texts as '')."""
    return rows.select(id_col, decoded(pieces_col, model).alias("text"))


_PIECE_TEXTS: dict[str, pa.Array] = {}


def _piece_texts(model: str) -> pa.Array:
    """The bytes that each piece id stands for."""
    if model not in _PIECE_TEXTS:
        texts = Vocabulary(model).texts
        _PIECE_TEXTS[model] = pa.array([texts.get(i) for i in range(max(texts) + 1)], pa.binary())
    return _PIECE_TEXTS[model]
