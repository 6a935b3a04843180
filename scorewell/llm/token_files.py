"""Entropy-coded token files.

The token ids of a corpus, in ascending document order, are cut into blocks
and compressed by a range asymmetric numeral system. All blocks share one
static frequency table, made from the counts of the whole corpus. Within a
block, neighbouring ids belong to different lanes with a state each, so one
array operation codes a whole row of ids. Every ``_SEGMENT_STEPS`` rows the
lanes' states and the place in the code are noted; from each such checkpoint
a reader can decode on its own, and a checksum proves the segment right.

A folder of token files holds two Parquet tables: ``frequencies`` and
``blocks``, one row per block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scorewell.llm.storage import saved
from scorewell.llm.tokens import END_ID, read_tokenizer, token_encoder

_BITS = 20  # frequencies add up to 2**_BITS
_LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
_WORD = np.uint64(32)
_LANES = 4096
_SEGMENT_STEPS = 64
_BLOCK_TOKENS = 1 << 20


class FrequencyTable:
    """Scaled frequencies of ids, and the slots that stand for each of them."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.frequency = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.frequency[ids] = frequencies
        self.start = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        self.id_of_slot = np.repeat(np.arange(len(self.frequency), dtype=np.uint32),
                                    self.frequency.astype(np.int64))

    @staticmethod
    def scale(counts: np.ndarray) -> np.ndarray:
        """Frequencies of at least 1 in proportion to the counts, ``2**_BITS`` in all."""
        room = (1 << _BITS) - len(counts)
        if room < 0:
            raise ValueError(f"more than {1 << _BITS} different ids")
        scaled = np.maximum(1, np.floor(counts * (room / counts.sum())).astype(np.int64))
        scaled[np.argmax(counts)] += (1 << _BITS) - scaled.sum()
        return scaled


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code the ids back to front; the parts needed to decode every segment."""
    frequency, start = table.frequency[ids], table.start[ids]
    state = np.full(_LANES, _LOW)
    words, written, points = [], 0, []
    for step in reversed(range(-(-len(ids) // _LANES))):
        f = frequency[step * _LANES:(step + 1) * _LANES]
        x = state[:len(f)]
        full = np.flatnonzero(x >= f << np.uint64(63 - _BITS))
        out = x[full]
        words.append(out.astype(np.uint32))
        written += len(out)
        x[full] = out >> _WORD
        q = x // f
        x[:] = (q << np.uint64(_BITS)) + (x - q * f) + start[step * _LANES:step * _LANES + len(f)]
        if step % _SEGMENT_STEPS == 0:
            points.append((written, state.copy()))
    size = _LANES * _SEGMENT_STEPS
    return {
        "words": np.concatenate(words[::-1]).astype("<u4").tobytes(),
        "word_starts": [written - w for w, _ in points[::-1]],
        "states": [s.astype("<u8").tobytes() for _, s in points[::-1]],
        "checksums": [zlib.crc32(ids[i:i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)],
    }


def decode_segment(block: dict, segment: int, table: FrequencyTable) -> np.ndarray:
    """The ids of one segment of a block, from its checkpoint alone."""
    size = _LANES * _SEGMENT_STEPS
    ids = np.empty(min(size, block["n_tokens"] - segment * size), np.uint32)
    words = np.frombuffer(block["words"], "<u4", offset=4 * block["word_starts"][segment])
    state = np.frombuffer(block["states"][segment], "<u8").copy()
    lanes, at = len(state), 0  # blocks may have fewer lanes than new ones get
    for i in range(0, len(ids), lanes):
        x = state[:min(lanes, len(ids) - i)]
        slot = x & np.uint64((1 << _BITS) - 1)
        found = table.id_of_slot[slot]
        ids[i:i + lanes] = found
        x[:] = table.frequency[found] * (x >> np.uint64(_BITS)) + slot - table.start[found]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at:at + len(low)]
        at += len(low)
    if zlib.crc32(ids.tobytes()) != block["checksums"][segment]:
        raise ValueError(f"segment {segment} of a token block does not match its checksum")
    return ids


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                      tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Encode every whole text, with ``end_id`` after it, into a new folder.

    A null text counts as empty. Null ids come first; documents with equal ids
    follow each other in the order of their tokens' checksums. An empty table
    gives an empty folder of files, and other columns are ignored.
    """
    tokens = saved(_tokenised(docs, id_column, text_column, tokenizer_file, end_id), "tokens", "none")
    counts = tokens.select(F.explode("counts").alias("id", "n")).groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary, however large the corpus.
    counted = counts.orderBy("id").toPandas()
    frequencies = FrequencyTable.scale(counted["n"].to_numpy()) if len(counted) else counted["n"]
    counted["frequency"] = frequencies
    docs.sparkSession.createDataFrame(counted, "id long, n long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")

    table = FrequencyTable(counted["id"].to_numpy(np.int64), counted["frequency"].to_numpy(np.int64))
    order = [F.col("doc_id").asc_nulls_first(), F.col("checksum")]
    id_type = tokens.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("words", T.BinaryType()), T.StructField("word_starts", T.ArrayType(T.LongType())),
        T.StructField("states", T.ArrayType(T.BinaryType())), T.StructField("checksums", T.ArrayType(T.LongType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for doc_ids, parts in _blocks(batches):
            ids = np.concatenate(parts)
            row = {"part": part, "start": start, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "doc_tokens": [len(p) for p in parts], **encode_block(ids, table)}
            yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)
            start += len(ids)

    arrow_schema = to_arrow_schema(schema)
    (tokens.where("counts IS NULL").select("doc_id", "ids", "checksum").repartitionByRange(*order).sortWithinPartitions(*order).drop("checksum")
     .mapInArrow(encode, schema).write.option("compression", "none").parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the tokens of all documents before it; ``ids`` are
    unsigned 32-bit integers in little-endian order.
    """
    blocks = spark.read.parquet(f"{folder}/blocks")
    counted = spark.read.parquet(f"{folder}/frequencies").select("id", "frequency").toPandas()
    table = FrequencyTable(counted["id"].to_numpy(np.int64), counted["frequency"].to_numpy(np.int64))
    schema = T.StructType([
        T.StructField("part", T.LongType()), T.StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1).to_pylist()[0]
                ids = np.concatenate([decode_segment(block, s, table) for s in range(len(block["checksums"]))])
                ends = np.cumsum(block["doc_tokens"])
                offsets = np.concatenate(([0], ends * 4)).astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(ends), block["part"])), batch.column("doc_ids")[i].values,
                    pa.array(block["start"] + ends - block["doc_tokens"]), pa.array(block["doc_tokens"], pa.int64()),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                ], schema.names)

    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written partition.
    offsets = F.broadcast(parts.select("part", before.alias("before")))
    return (blocks.mapInArrow(decode, schema).join(offsets, "part")
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids"))


def _tokenised(docs: DataFrame, id_column: str, text_column: str, tokenizer_file: str | None, end_id: int) -> DataFrame:
    """``doc_id, checksum, ids`` of every document, and one more row per task that counts its ids in ``counts``."""
    tokenizer = read_tokenizer(tokenizer_file)
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("checksum", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("counts", T.MapType(T.LongType(), T.LongType()))])
    arrow_schema = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = token_encoder(tokenizer, end_id), np.zeros(0, np.int64)
        for batch in batches:
            ids = [encoder.encode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(zlib.crc32, ids), pa.int64()),
                                              pa.array(map(_squeezed, ids), pa.binary()), pa.nulls(len(ids), arrow_schema.types[-1])],
                                             schema=arrow_schema)
            more = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        found = np.flatnonzero(counts)
        if len(found):
            row = {"doc_id": None, "checksum": None, "ids": None, "counts": list(zip(found.tolist(), counts[found].tolist()))}
            yield pa.RecordBatch.from_pylist([row], schema=arrow_schema)

    return source.mapInArrow(encode, schema)


def _squeezed(ids: bytes) -> bytes:
    """Compressed bytes of the ids, all lowest bytes first."""
    return zstandard.compress(b"".join(ids[i::4] for i in range(4)), 1)


def _unsqueezed(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and token arrays of whole documents, about ``_BLOCK_TOKENS`` at a time."""
    doc_ids, parts, size = [], [], 0
    for batch in batches:
        for doc_id, data in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            parts.append(_unsqueezed(data.as_py()))
            size += len(parts[-1])
            if size >= _BLOCK_TOKENS:
                yield doc_ids, parts
                doc_ids, parts, size = [], [], 0
    if parts:
        yield doc_ids, parts
