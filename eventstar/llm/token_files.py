"""Token ids in binary files with a shared zstandard dictionary and an offset index.

A folder holds the dictionary, one file for each range of ``doc_id``, and ``files``, a Parquet
table that lists them. Every document is a zstandard frame of its own, compressed with a
dictionary trained on serialized ids, so a short document stays small and can be read without
its neighbours. A file has, all integers little-endian:

* ``TOKENIDS`` and the dictionary's SHA-256 (32 bytes);
* one frame for each document, of unsigned 32-bit ids;
* the index, three 64-bit integers for each document: ``doc_id`` (the least integer for NULL),
  the place of its frame, and the number of ids before it in the file;
* three 64-bit integers: the number of documents, the place of the index, and all ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventstar.llm.text import slices
from eventstar.llm.tokens import WordEncoder, kept_in_worker

MAGIC = b"TOKENIDS"
NO_ID = -(1 << 63)
SAMPLE = 1000  # documents that the dictionary is trained on at most; they only matter for file size
SAMPLE_BYTES = 1 << 16  # of at most this length each
DICTIONARY_BYTES = 1 << 16


def word_ids(tokenizer_json: str):
    """A function from strings to their ids, by the tokenizers library."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    border = "␀|␀"  # a special token of our own, which keeps strings apart within one call
    tokenizer.add_special_tokens([border])
    mark = tokenizer.token_to_id(border)
    plain = Tokenizer.from_str(tokenizer_json)
    plain.encode_special_tokens = True
    special = [t.content for t in plain.get_added_tokens_decoder().values()] + [border]

    def encode(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        odd = [k for k, s in enumerate(strings) if any(t in s for t in special)]  # their tokens are text here
        joined = border.join("" if k in set(odd) else s for k, s in enumerate(strings)) if odd else border.join(strings)
        ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        parts = np.split(ids, np.flatnonzero(ids == mark)) if odd else []
        sizes = np.diff(np.concatenate([[-1], np.flatnonzero(ids == mark), [len(ids)]])) - 1
        if not odd:
            return ids[ids != mark], sizes
        parts = [p[p != mark] for p in parts]
        for k in odd:
            parts[k] = np.array(plain.encode(strings[k], add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    return encode


def _train(samples: list[bytes]) -> bytes:
    """A dictionary from serialized ids; of the samples themselves if they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or bytes(8)


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int) -> None:
    """Encode every whole text of ``docs(doc_id, text, ...)`` and write the files to the new ``folder``.

    Documents stand in ascending order of ``doc_id``, those without one first. ``end_id`` closes
    each document; NULL and empty texts consist of it alone. Strings that look like special
    tokens are ordinary text. Repeated rows are all written, other columns are not looked at,
    and an empty table gives a folder without documents. ``folder`` must be one that all
    executors reach. A task that is run again writes a new file, and only files of tasks that
    finished are listed.
    """
    sample = docs.select("text").filter(F.octet_length("text") <= SAMPLE_BYTES).limit(SAMPLE).toArrow().to_batches()
    encode = WordEncoder(word_ids(tokenizer_json))
    serialized = []
    for batch in sample:
        for _, texts in slices(batch):
            ids, first = encode(texts)
            serialized += [ids[a:b].astype("<u4").tobytes() for a, b in zip(first, first[1:]) if b > a]
    dictionary = _train(serialized)
    files, path = pa.fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    with files.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, dictionary))
    name = sha256(tokenizer_json.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, dictionary = shared.value
        encode = kept_in_worker(name, lambda: WordEncoder(word_ids(source)))
        compress = zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        batch = next(batches, None)
        if batch is None:
            return
        files, path = pa.fs.FileSystem.from_uri(folder)
        file = f"{uuid.uuid4().hex}.ids"
        index, place, count, least = [], len(MAGIC) + 32, 0, None
        with files.open_output_stream(f"{path}/{file}") as out:
            out.write(MAGIC + sha256(dictionary).digest())
            while batch is not None:
                for part, texts in slices(batch):
                    ids, first = encode(texts)
                    for doc, a, b in zip(part.column("doc_id").to_pylist(), first.tolist(), first[1:].tolist()):
                        frame = compress(np.append(ids[a:b], end_id).astype("<u4").tobytes())
                        out.write(frame)
                        index.append((NO_ID if doc is None else doc, place, count))
                        place += len(frame)
                        count += b - a + 1
                batch = next(batches, None)
            out.write(np.array(index, "<i8").tobytes() + np.array([len(index), place, count], "<i8").tobytes())
        yield pa.record_batch({"file": [file], "least": [index[0][0]], "documents": [len(index)], "ids": [count]})

    written = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(run, "file string, least long, documents long, ids long"))
    written.write.parquet(f"{folder}/files")


class TokenFile:
    """One file of token ids, open for reading."""

    def __init__(self, folder: str, file: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(folder)
        with files.open_input_stream(f"{path}/dictionary") as source:
            dictionary = source.read()
        self.source = files.open_input_file(f"{path}/{file}")
        if self.source.read(len(MAGIC) + 32) != MAGIC + sha256(dictionary).digest():
            raise ValueError(f"{file} was not written with the dictionary of its folder")
        self.decompress = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        size = self.source.size()
        documents, place, self.count = np.frombuffer(self.source.read_at(24, size - 24), "<i8").tolist()
        self.index = np.frombuffer(self.source.read_at(24 * documents, place), "<i8").reshape(-1, 3)
        self.ends = np.append(self.index[1:, 1], place)

    def ids(self, k: int) -> bytes:
        """The ids of the document at place ``k``, read and decompressed by themselves."""
        begin = int(self.index[k, 1])
        return self.decompress(self.source.read_at(int(self.ends[k]) - begin, begin))

    def find(self, doc_id: int) -> bytes | None:
        """The ids of a document, or None if this file does not have it."""
        k = int(np.searchsorted(self.index[:, 0], doc_id))
        return self.ids(k) if k < len(self.index) and self.index[k, 0] == doc_id else None


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the folder.

    ``start`` is the number of ids of all documents before it, over all files, and ``ids`` its
    little-endian unsigned 32-bit integers with the end id. Only the list of files, one row for
    each, is gathered to add up where they start.
    """
    before = Window.orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    placed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                for k in range(0, len(file.index), 1000):
                    docs, _, before = file.index[k:k + 1000].T
                    yield pa.record_batch({
                        "doc_id": pa.array(docs, mask=docs == NO_ID), "start": pa.array(before + row["start"]),
                        "ids": pa.array([file.ids(i) for i in range(k, k + len(docs))], pa.binary())})

    spread = placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")
