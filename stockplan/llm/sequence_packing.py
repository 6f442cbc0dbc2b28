"""Tokenize texts and pack them into training sequences of a fixed number of tokens.

Packing is bounded-space online best fit: pieces come one by one, and each goes into the open
sequence that it fills best. Open sequences stand in a bitset keyed by their free space, so
the best one is found with a few integer operations. Only a fixed number stay open; when a
new one is needed beyond that, the fullest is closed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockplan.llm.tables import map_texts

# Distinct text chunks whose ids one task remembers.
REMEMBERED = 600_000

# Byte-level vocabularies write each byte as a printable character: printable Latin-1 bytes
# as themselves, the others as the characters from U+0100 on, in order.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(_OTHERS)}


class _ChunkIds(dict):
    """The ids of a chunk of text between ASCII white space, as little-endian 32-bit integers.

    The vocabulary drops white space and never joins text across it, so a text's ids are
    those of its chunks in order. Plain words skip the tokenizer's normalisation, which
    would only turn them into lower case.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = chunk.decode()
        core = text.rstrip(".,!?;:")
        if core and len(core) < len(text) and core.isalpha():
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        elif text.isalpha() and max(text) < "\u0100":
            plain = text.lower().encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(plain)])
        else:
            ids = b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        self[chunk] = ids
        return ids


def encode_texts(docs: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, its tokens and then ``end_id`` as little-endian
    unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE vocabulary that drops white space. Null and
    empty texts have ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def setup():
        ids = _ChunkIds(tokenizer).__getitem__
        return lambda texts: [[b"".join(map(ids, t.encode("utf-8", "replace").split())) + end for t in texts]]

    return map_texts(docs, setup, "ids binary", id_col, text_col)


def cut_pieces(encoded: DataFrame, max_length: int, id_col: str = "doc_id") -> DataFrame:
    """Cut each row's ``ids`` into pieces of ``max_length`` tokens, the last maybe shorter:
    id, ``piece`` (from 0), ``start``, ``length`` and the piece's own ``ids``."""
    size = F.octet_length("ids") / 4
    starts = F.sequence(F.lit(0).cast("long"), size.cast("long") - 1, F.lit(max_length).cast("long"))
    cut = encoded.select(id_col, "ids", size.cast("long").alias("size"), F.posexplode(starts).alias("piece", "start"))
    length = F.least(F.lit(max_length).cast("long"), F.col("size") - F.col("start"))
    return cut.select(
        id_col,
        "piece",
        "start",
        length.alias("length"),
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), F.lit(4 * max_length)).alias("ids"),
    )


class OpenSequences:
    """Bounded-space online best fit over sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free = 0  # bit f is set while an open sequence has f tokens of room
        self.by_room: dict[int, list[int]] = {}
        self.n_open = self.n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``capacity`` tokens."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.n_open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            room, sequence = self.capacity, self.n_made
            self.n_made += 1
        if room > length:
            self.by_room.setdefault(room - length, []).append(sequence)
            self.free |= 1 << (room - length)
            self.n_open += 1
        return sequence, self.capacity - room

    def _take(self, room: int) -> int:
        same = self.by_room[room]
        sequence = same.pop()
        if not same:
            self.free &= ~(1 << room)
        self.n_open -= 1
        return sequence


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: tuple[str, ...],
    most_open: int = 1024,
    block_rows: int = 100_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to
    ``capacity`` tokens and are told apart by ``keys``.

    Pieces are dealt by a hash of their keys into blocks of about ``block_rows``; each block is
    packed on its own, in hash order, so the result does not depend on how rows are read. A
    block leaves at most ``most_open`` sequences part full. Repeated rows are packed once each.
    """
    blocks = max(1, round(pieces.count() / block_rows))
    order = F.xxhash64(*keys)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order_", *keys], kind="stable")
        bins = OpenSequences(capacity, most_open)
        placed = [bins.place(n) for n in block["length"].tolist()]
        first = int(block["block_"].iloc[0]) << 40
        block["sequence_id"] = [first + s for s, _ in placed]
        block["offset"] = [o for _, o in placed]
        return block.drop(columns=["order_", "block_"])

    dealt = pieces.withColumns({"order_": order, "block_": F.pmod(F.xxhash64(F.lit(1), order), F.lit(blocks))})
    return dealt.groupBy("block_").applyInPandas(pack, schema)
