"""Token ids of a corpus in Arrow files of equal-length sequences, for training loaders.

Each part of the corpus, in ascending doc_id order, is one Arrow IPC file whose record batches hold `ids` and `mask`
as fixed-size lists. Any sequence can be mapped into memory without copying. The mask is false only on the padding
after a part's last id. A second, small file for each part tells where its documents begin. `manifest` lists the parts.

Files are written under names of their own by each attempt of a task, and only those of successful attempts enter the
manifest, so lost executors and repeated tasks leave the result whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.llm.words import distinct_spans, gather

SEQUENCE_LENGTH = 2_048
SEQUENCES_PER_BATCH = 256
#: Spans that an encoder remembers before it begins anew.
KNOWN_SPANS = 300_000
_MANIFEST = "part: int, sequences_file: string, documents_file: string, tokens: bigint, documents: bigint"


class SpanEncoder:
    """Encodes texts with a byte-level tokenizer file of the tokenizers library, each span once while it is remembered."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        size = self.tokenizer.get_vocab_size()
        # byte-level vocabularies write each byte as one character
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(size)], np.int64)
        self.kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.counts = np.zeros(0, self.kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)

    def spans(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all spans in one array, where each span's begin, and how many it has."""
        texts = [span.decode() for span in spans]
        # such spans keep their ids when they stand one after another, so many are encoded in one call
        plain = np.array([text[0].isspace() and not text[-1].isspace() for text in texts], bool)
        lengths, counts = np.fromiter(map(len, spans), np.int64, len(spans)), np.zeros(len(spans), np.int64)
        together, alone = np.flatnonzero(plain), np.flatnonzero(~plain)
        found = [np.zeros(0, self.kind)]
        for k in range(0, len(together), 20_000):
            part = together[k : k + 20_000]
            ids = self._ids("".join([texts[one] for one in part.tolist()]))
            counts[part] = np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum(lengths[part])) + 1, prepend=0)
            found.append(ids)
        for one in alone.tolist():
            found.append(self._ids(texts[one]))
            counts[one] = len(found[-1])
        order, starts = np.concatenate([together, alone]), np.zeros(len(spans), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(found), starts, counts

    def column(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order; none for null and empty texts."""
        spans, places = distinct_spans(texts)
        if len(self.known) > KNOWN_SPANS:
            self._forget()
        new = [span for span in spans if span not in self.known]
        if new:
            ids, starts, counts = self.spans(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts, self.counts = np.concatenate([self.starts, starts + len(self.ids)]), np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        at = np.fromiter(map(self.known.__getitem__, spans), np.int64, len(spans))
        starts, counts = self.starts[at], self.counts[at]
        for one in places:
            yield gather(self.ids, starts[one], counts[one])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> SpanEncoder:
    """The encoder of this Python worker, which keeps what it knows from one task to the next."""
    return SpanEncoder(definition)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def sequence_schema(length: int, kind: np.dtype) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequence_batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """ids as whole sequences, the last one padded with zeros and masked."""
    length = schema.field("ids").type.list_size
    padded = np.zeros(-(-len(ids) // length) * length, ids.dtype)
    padded[: len(ids)] = ids
    arrays = pa.array(padded), pa.array(np.arange(len(padded)) < len(ids))
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(values, length) for values in arrays], schema=schema)


def write_token_files(documents: DataFrame, folder: str, definition: str, end_id: int = 0, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode `documents` (doc_id long, text), end each with `end_id`, write the files to `folder`; returns the manifest.

    `definition` is the text of a tokenizer file, `folder` a new one that all executors share. Documents run on across
    sequences. Null and empty texts consist of the end id alone. Rows with equal doc_id stand next to each other in the
    order of their texts; null ids come first. Without documents there are no files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part = shared_encoder(definition), TaskContext.get().partitionId()
        schema, step = sequence_schema(length, encoder.kind), length * SEQUENCES_PER_BATCH
        place, base = _open(folder)
        stem = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
        waiting, held, total, index = [], 0, 0, []
        sink = None
        for batch in batches:
            if len(batch) == 0:
                continue
            if sink is None:
                stream = place.open_output_stream(f"{base}/{stem}.arrow")
                sink = ipc.new_file(stream, schema)
            sizes = []
            for ids in encoder.column(batch["text"]):
                sizes.append(len(ids) + 1)
                waiting += [ids, np.array([end_id], encoder.kind)]
                held += len(ids) + 1
                if held >= step:
                    ids = np.concatenate(waiting)
                    whole = held // step * step
                    for k in range(0, whole, step):
                        sink.write_batch(_sequence_batch(ids[k : k + step], schema))
                    waiting, held = [ids[whole:]], held - whole
            ends = np.cumsum(sizes) + total
            index.append(pa.record_batch({"doc_id": batch["doc_id"].cast(pa.int64()), "start": pa.array(ends - sizes), "n_tokens": pa.array(sizes, pa.int64())}))
            total = int(ends[-1])
        if sink is None:
            return
        if held:
            sink.write_batch(_sequence_batch(np.concatenate(waiting), schema))
        sink.close()
        stream.close()
        with place.open_output_stream(f"{base}/{stem}.documents.arrow") as stream, ipc.new_file(stream, index[0].schema) as sink:
            for batch in index:
                sink.write_batch(batch)
        yield pa.record_batch([[part], [f"{stem}.arrow"], [f"{stem}.documents.arrow"], [total], [sum(map(len, index))]], schema=manifest)

    manifest = pa.schema([("part", pa.int32()), ("sequences_file", pa.string()), ("documents_file", pa.string()), ("tokens", pa.int64()), ("documents", pa.int64())])
    spark = documents.sparkSession
    place, base = _open(folder)
    place.create_dir(base)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_sequences(folder: str, sequences_file: str) -> ipc.RecordBatchFileReader:
    """Open one file for random access: batch k // SEQUENCES_PER_BATCH holds sequence k. Local files are mapped, not copied."""
    place, base = _open(folder)
    path = f"{base}/{sequences_file}"
    return ipc.open_file(pa.memory_map(path) if isinstance(place, fs.LocalFileSystem) else place.open_input_file(path))


def sequence(reader: ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, pa.Array]:
    """Ids and mask of sequence k, as views of the file's memory."""
    batch, row = reader.get_batch(k // SEQUENCES_PER_BATCH), k % SEQUENCES_PER_BATCH
    return batch["ids"][row].values.to_numpy(), batch["mask"][row].values


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the files of `folder`: doc_id, start (ids before it in the corpus), n_tokens and `ids`.

    `ids` are the document's ids with the end id, as little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    # one row for each file: the running total fits one task
    parts = manifest.withColumn("before", F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, base = _open(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            reader = read_sequences(folder, row["sequences_file"])
            step = reader.schema.field("ids").type.list_size * SEQUENCES_PER_BATCH
            with place.open_input_file(f"{base}/{row['documents_file']}") as file:
                index = ipc.open_file(file).read_all()
            loaded, values = -1, np.zeros(0)
            for batch in index.to_batches(max_chunksize=1_000):
                blobs = []
                for start, size in zip(batch["start"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True):
                    pieces = []
                    for k in range(start // step, (start + size - 1) // step + 1):
                        if k != loaded:
                            loaded, values = k, reader.get_batch(k)["ids"].flatten().to_numpy()
                        pieces.append(values[max(start - k * step, 0) : start + size - k * step])
                    blobs.append(np.concatenate(pieces).astype("<u4").tobytes())
                starts = pa.array(batch["start"].to_numpy() + (row["before"] or 0))
                yield pa.record_batch({"doc_id": batch["doc_id"], "start": starts, "n_tokens": batch["n_tokens"], "ids": pa.array(blobs, pa.binary())})

    spread = parts.repartition(max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spread.mapInArrow(read, "doc_id: bigint, start: bigint, n_tokens: bigint, ids: binary")
