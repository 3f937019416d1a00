"""Token-id files: one long id array with Elias-Fano coded document boundaries.

A data set is a folder of shards in ascending document order. A shard has two
files. ``<name>.ids`` is the plain little-endian array of all its ids, 16 bits
wide if the vocabulary allows it and 32 otherwise. ``<name>.index`` holds the
id width, and three Elias-Fano sequences: where each document starts and the
last one ends, the document ids, and how many documents have no id (they come
first). A reader finds any document with two selects and one read.

Each task writes its shard under a name of its own and reports it when it is
complete. Only reported shards are read, so files that a lost task leaves
behind do no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlens.llm.batches import slices
from setlens.llm.elias_fano import EliasFano
from setlens.llm.tokens import encoder
from setlens.storage import new_run_dir

_READ_IDS = 1 << 22


class TokenShard:
    """Reads one shard. Needs the index in memory, never the ids."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_stream(f"{path}/{name}.index") as f:
            data = f.read()
        self._type = np.dtype(f"<u{data[0]}")
        self.starts, data = EliasFano.from_bytes(data[1:])
        self._doc_ids, data = EliasFano.from_bytes(data)
        self._lowest, self.without_id = struct.unpack("<qQ", data)
        self._file = store.open_input_file(f"{path}/{name}.ids")

    def __len__(self) -> int:
        return self.starts.n - 1

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def ids(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document."""
        return self._read(self.starts[i], self.starts[i + 1])

    def _read(self, start: int, stop: int) -> np.ndarray:
        size = self._type.itemsize
        return np.frombuffer(self._file.read_at((stop - start) * size, start * size), self._type)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """``(doc_id, start, ids)`` of all documents in order, reading long stretches at once."""
        starts = self.starts.values()
        doc_ids = [None] * self.without_id + [int(x) + self._lowest for x in self._doc_ids.values()]
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + _READ_IDS, side="right")) - 1)
            block = self._read(int(starts[first]), int(starts[last]))
            for i in range(first, last):
                yield doc_ids[i], int(starts[i]), block[starts[i] - starts[first] : starts[i + 1] - starts[first]]
            first = last


def _write_shards(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.vocab_size - 1, end_id) < 1 << 16 else 4
        store, path = fs.FileSystem.from_uri(folder)
        name = uuid.uuid4().hex
        out, total, starts, doc_ids = None, 0, [np.zeros(1, np.int64)], []
        for batch in batches:
            for part in slices(batch, "text", 1 << 24):
                ids, counts = encode.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                out = out or store.open_output_stream(f"{path}/{name}.ids")
                out.write(ids.astype(f"<u{width}").tobytes())
                starts.append(total + np.cumsum(counts + 1))
                total += len(ids)
                doc_ids.append(part.column("doc_id"))
        if out is None:
            return
        out.close()
        column = pa.chunked_array(doc_ids, pa.int64())
        known = column.drop_null().to_numpy()
        lowest = int(known[0]) if len(known) else 0
        with store.open_output_stream(f"{path}/{name}.index") as f:
            f.write(bytes([width]))
            f.write(EliasFano.of(np.concatenate(starts)).to_bytes())
            f.write(EliasFano.of(known.astype(np.uint64) - np.uint64(lowest % (1 << 64))).to_bytes())
            f.write(struct.pack("<qQ", lowest, column.null_count))
        first = [None if column.null_count else lowest]
        last = [int(known[-1]) if len(known) else None]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name]), pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array([total])],
            ["name", "first_id", "last_id", "n_ids"],
        )

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> list[tuple[str, int]]:
    """Writes the texts of ``docs`` (doc_id, text) as token ids below the existing ``folder``.

    Documents are dealt out by ranges of ``doc_id`` and sorted, null ids first;
    rows with the same id are neighbours. A null text is empty and gets only the
    end id. Returns the shards in document order with the number of ids before
    each: one small entry a task, whatever the number of documents.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "name string, first_id long, last_id long, n_ids long"
    shards = ordered.mapInArrow(_write_shards(folder, tokenizer, end_id), schema).collect()
    shards.sort(key=lambda s: (s.first_id is not None, s.first_id or 0, s.last_id is not None, s.last_id or 0))
    listed, before = [], 0
    for shard in shards:
        listed.append((shard.name, before))
        before += shard.n_ids
    return listed


def _read_shards(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column("name").to_pylist(), batch.column("before").to_pylist()):
                with TokenShard(folder, name) as shard:
                    rows = []
                    for doc_id, start, ids in shard.documents():
                        rows.append((doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        if len(rows) == 50_000:
                            yield _rows(rows)
                            rows = []
                    yield _rows(rows)

    return read


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names)


def read_token_files(spark, folder: str, shards: list[tuple[str, int]]) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files alone."""
    listed = spark.createDataFrame(shards, "name string, before long")
    dealt = listed.repartition(max(1, len(shards)), "name")
    return dealt.mapInArrow(_read_shards(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes ``docs`` as token files in a new shared folder and returns what the files hold."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-files")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return read_token_files(spark, folder, write_token_files(docs, folder, tokenizer))
