"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The rank file lists tokens as bytes, the earliest merge first. Each byte is written as one
printable character, which makes the tokens ordinary text pieces, and a piece's score is its
negative rank: joining the best-scored neighbours first is then the same as joining those of
least rank. Nothing is trained; the model's bytes are put together here and sent to the tasks.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.llm.text import slices, spread
from eventstar.llm.tokens import SPLIT_PATTERN, WordEncoder, kept_in_worker


def byte_characters() -> str:
    """The character for each byte: itself where Latin-1 prints it, else the next from U+0100 on."""
    out, spare = "", 256
    for b in range(256):
        shown = 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255
        out += chr(b if shown else spare)
        spare += not shown
    return out


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes(out + bytes([value]))


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the id after them stands for unknown text."""
    characters = byte_characters()
    pieces = []
    for rank, token in enumerate(tokens):
        text = "".join(characters[b] for b in token).encode()
        pieces.append(_block(1, _block(1, text) + _varint(2 << 3 | 5) + struct.pack("<f", -rank)))
    pieces.append(_block(1, _block(1, b"\n") + _number(3, 2)))  # type 2: unknown
    bpe = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens)) + b"".join(
        _number(field, -1) for field in (41, 42, 43))  # no begin, end and padding pieces
    identity = _block(1, b"identity") + b"".join(_number(field, 0) for field in (3, 4, 5))  # white space stays as it is
    return b"".join(pieces) + _block(2, bpe) + _block(3, identity)


def piece_encoder(model: bytes, pattern: str = SPLIT_PATTERN):
    """A function from strings to their ids, each match of ``pattern`` encoded by itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern)
    table = dict(enumerate(byte_characters()))

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = [split.findall(s) for s in strings]
        found = pieces.encode([p.encode().decode("latin-1").translate(table) for own in parts for p in own], num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        return ids, np.diff(ends[np.cumsum([0, *map(len, parts)])])

    return encode


def piece_decoder(model: bytes):
    """A function from ids to the bytes they stand for: each piece turned back from characters."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    back = {c: b for b, c in enumerate(byte_characters())}
    tokens = [bytes(back[c] for c in pieces.id_to_piece(i)) for i in range(pieces.get_piece_size() - 1)]
    ends = np.cumsum([0, *map(len, tokens)])
    data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(ids: bytes) -> bytes:
        places = np.frombuffer(ids, "<u4")
        return data[spread(ends[places], ends[places + 1] - ends[places])].tobytes()

    return decode


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row, each whole text encoded and decoded again.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` the bytes made from them alone:
    the text as it was. NULL and empty texts have no ids. Strings that look like special tokens
    are ordinary text. Repeated rows are all returned, other columns are not looked at, and an
    empty table gives no rows.
    """
    data = serialize_model(read_ranks(ranks_path))
    name = sha256(data + pattern.encode()).hexdigest()
    model = docs.sparkSession.sparkContext.broadcast(data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = kept_in_worker(
            name, lambda: (WordEncoder(piece_encoder(model.value, pattern)), piece_decoder(model.value)))
        for batch in batches:
            for part, texts in slices(batch):
                ids, first = encode(texts)
                data = ids.astype("<u4").tobytes()
                packed = [data[a:b] for a, b in zip((4 * first).tolist(), (4 * first[1:]).tolist())]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(packed, pa.binary()),
                                       "decoded": pa.array(map(decode, packed), pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
