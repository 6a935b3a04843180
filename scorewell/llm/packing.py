"""Packing documents into fixed-length training sequences.

The documents form one stream of tokens in table order, and the stream is cut
into windows of at most ``max_tokens``. A dynamic program over the possible
cuts picks the set with the least padding plus penalties: a cut between
documents is free, one after a sentence costs ``sentence_penalty`` padding
tokens, and one inside an overlong sentence twice that. Each scan partition
packs its own stream, so no text is shuffled; blocks of the stream hand their
last, unfilled window to the next block, which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from scorewell.llm.tokens import END_ID, read_tokenizer, sentence_ends, token_encoder

MAX_TOKENS = 2048
_BLOCK_TOKENS = 1 << 20


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS,
                   sentence_penalty: int = 4, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``start`` counts the document's tokens before the piece, ``doc_tokens`` all
    of its tokens with the end id, ``offset`` the sequence's tokens before the
    piece, and ``ids`` holds the piece's ids as unsigned 32-bit integers.

    A null or empty text is the end id alone. Rows with equal or null ids are
    packed as documents of their own. An empty table gives no rows, and columns
    other than the two named are ignored.
    """
    tokenizer = read_tokenizer(tokenizer_file)
    source = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    schema = T.StructType([
        T.StructField("doc_id", source.schema["doc_id"].dataType),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")),
        T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer, end_id)
        packer = _StreamPacker(sentence_ends(tokenizer), max_tokens, sentence_penalty)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for i in range(len(batch)):
                packer.add(doc_ids[i:i + 1], encoder.encode(texts[i].as_py()))
                if packer.tokens >= max(_BLOCK_TOKENS, 64 * max_tokens):
                    yield packer.flush(last=False)
        if packer.tokens:
            yield packer.flush(last=True)

    return source.mapInArrow(pack, schema)


class _StreamPacker:
    """Collects documents and cuts them, block by block, into sequences."""

    def __init__(self, ends: np.ndarray, max_tokens: int, sentence_penalty: int):
        self.ends, self.max_tokens, self.penalty = ends, max_tokens, sentence_penalty
        self.next_id = TaskContext.get().partitionId() << 33
        self.doc_ids: list[pa.Array] = []
        self.parts: list[bytes] = []
        self.tokens = self.first_start = 0

    def add(self, doc_id: pa.Array, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.parts.append(ids)
        self.tokens += len(ids) // 4

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pieces of all finished sequences; the unfinished one stays, unless ``last``."""
        lengths = np.array([len(p) // 4 for p in self.parts])
        ids = np.frombuffer(b"".join(self.parts), "<u4")
        # The first document may have lost its beginning to the block before.
        doc_at = np.concatenate(([0], np.cumsum(lengths))) - self.first_start
        cuts = self._cuts(ids[self.first_start:], doc_at[1:])
        done = cuts if last else cuts[:-1]
        at = np.unique(np.concatenate(([0], done, doc_at[1:][doc_at[1:] < done[-1]])))
        doc = np.searchsorted(doc_at, at[:-1], "right") - 1
        sequence = np.searchsorted(done, at[:-1], "right")
        data = np.ascontiguousarray(ids[self.first_start:][:done[-1]])
        out = pa.RecordBatch.from_arrays([
            pa.concat_arrays(self.doc_ids).take(pa.array(doc)),
            *map(pa.array, (at[:-1] - doc_at[doc], np.diff(at), lengths[doc], self.next_id + sequence,
                            at[:-1] - np.concatenate(([0], done))[sequence])),
            pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer((at * 4).astype("<i4")), pa.py_buffer(data)]),
        ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        self.next_id += len(done)
        rest = int(np.searchsorted(doc_at, done[-1], "right")) - 1
        self.first_start = int(done[-1] - doc_at[rest]) if rest < len(lengths) else 0
        self.doc_ids, self.parts = self.doc_ids[rest:], self.parts[rest:]
        self.tokens = int(lengths[rest:].sum()) - self.first_start
        return out

    def _cuts(self, ids: np.ndarray, doc_ends: np.ndarray) -> np.ndarray:
        penalties = np.where(self.ends[np.minimum(ids, len(self.ends) - 1)], self.penalty, -1)
        step = self.max_tokens // 8
        edges = np.concatenate(([0], np.flatnonzero(penalties >= 0) + 1, doc_ends))
        edges.sort()
        for a in np.flatnonzero(np.diff(edges) > step):
            penalties[edges[a] + step - 1:edges[a + 1] - 1:step] = 2 * self.penalty
        penalties[doc_ends - 1] = 0
        ends = np.flatnonzero(penalties >= 0)
        return np.array(best_cuts((ends + 1).tolist(), penalties[ends].tolist(), self.max_tokens))


def best_cuts(ends: list[int], penalties: list[int], max_tokens: int) -> list[int]:
    """The cuts with the least padding plus penalties; the last end is always cut.

    ``cost(j) = penalty(j) + max_tokens - end(j) + min(cost(i) + end(i))`` over
    all ``i`` within ``max_tokens`` before ``j``. The queue keeps the ``i`` that
    can still become the minimum, in order of ``cost(i) + end(i)``, so each
    cut enters and leaves it once. Ends lie at most ``max_tokens`` apart.
    """
    back = []
    keys, places, origins, head = [0], [0], [-1], 0
    for j, end in enumerate(ends):
        while places[head] < end - max_tokens:
            head += 1
        back.append(origins[head])
        key = keys[head] + max_tokens + penalties[j]
        while len(keys) > head and keys[-1] >= key:
            keys.pop(), places.pop(), origins.pop()
        keys.append(key), places.append(end), origins.append(j)
    cuts, j = [], len(ends) - 1
    while j >= 0:
        cuts.append(ends[j])
        j = back[j]
    return cuts[::-1]
