"""Byte-pair encoding and decoding of whole texts, reusing what was encoded before.

A text is cut into chunks after words chosen by their hash, so equal passages
fall into equal chunks wherever they stand. A worker encodes each chunk once
and reuses its ids; the words of a new chunk are reused likewise. Cutting must
not change the ids: each kind of join is checked by encoding both sides
together, and where the result differs no cut is made there, so that the
two sides are encoded as one piece.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from martlet.llm.spans import BYTE_VALUES, joined, prefix_sums, small_batches, span_hashes, word_bounds
from martlet.llm.tables import read_table, texts

CHUNK_WORDS = 32
#: Entries that a worker keeps for reuse before it starts afresh.
WORDS_KEPT, CHUNKS_KEPT = 300_000, 20_000
#: Characters that tokenizers treat alike at a join: ASCII letters, and digits.
KINDS = np.arange(256, dtype=np.uint64)
KINDS[[*range(65, 91), *range(97, 123)]] = 97
KINDS[48:58] = 48


class ChunkEncoder:
    """Encodes texts with one tokenizer and remembers chunks, words and joins."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [(self.tokenizer.id_to_token(i) or "").encode() for i in range(size)]
        self.plain = self.tokenizer.decoder is None  # decoding then joins tokens by spaces
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes]] = {}
        self.joins: dict[int, bool] = {}

    def ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _cuts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places before white space at which cutting leaves all ids as they are, and whether a chunk ends there."""
        starts, ends = word_bounds(data)
        if len(starts) < 2:
            return ends[:0], ends[:0].astype(bool)
        cut, following = ends[:-1], starts[1:]
        sides = (np.maximum(cut - 2, 0), cut - 1, cut, following, np.minimum(following + 1, len(data) - 1))
        kind = np.zeros(len(cut), np.uint64)
        for side in sides:
            kind = (kind << np.uint64(8)) | KINDS[data[side]]
        kinds, example, which = np.unique(kind, return_index=True, return_inverse=True)
        for k, i in zip(kinds.tolist(), example.tolist()):
            if k not in self.joins:
                left, right = data[starts[i]:ends[i]].tobytes(), data[ends[i]:ends[i + 1]].tobytes()
                self.joins[k] = self.ids(left + right) == self.ids(left) + self.ids(right)
        safe = np.array([self.joins[k] for k in kinds.tolist()])[which]
        hashes = span_hashes(prefix_sums(BYTE_VALUES[data]), starts[:-1], ends[:-1])
        return cut[safe], (hashes % np.uint64(CHUNK_WORDS) == 0)[safe]

    def encode(self, batch: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """The ids of each text (little-endian, 4 bytes each) and its decoded text."""
        data, offsets = joined(batch)
        cuts, closes = self._cuts(data)
        bounds = np.searchsorted(cuts, offsets)
        pieces, chunk_ends = [], []
        for i, text in enumerate(batch):
            # a cut at the end of a text belongs to the newline after it
            at = cuts[bounds[i]:bounds[i + 1]] - offsets[i]
            inner = at < len(text)
            at = [0, *at[inner].tolist(), len(text)]
            pieces.append([text[a:b] for a, b in zip(at, at[1:])])
            chunk_ends.append([*(np.flatnonzero(closes[bounds[i]:bounds[i + 1]][inner]) + 1).tolist(), len(at) - 1])
        if len(self.words) > WORDS_KEPT:
            self.words.clear()
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks.clear()
        new = list({p for ps in pieces for p in ps}.difference(self.words))
        found = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
        for piece, encoding in zip(new, found):
            ids = encoding.ids
            self.words[piece] = np.array(ids, "<u4").tobytes(), b"".join(b" " + self.tokens[i] for i in ids)
        for text, parts, ends in zip(batch, pieces, chunk_ends):
            ids, decoded = [], []
            start = 0
            for end in ends:
                chunk = b"".join(parts[start:end])
                known = self.chunks.get(chunk)
                if known is None:
                    left, right = zip(*[self.words[p] for p in parts[start:end]]) if end > start else ((), ())
                    known = self.chunks[chunk] = b"".join(left), b"".join(right)
                ids.append(known[0])
                decoded.append(known[1])
                start = end
            all_ids = b"".join(ids)
            if self.plain:
                yield all_ids, b"".join(decoded)[1:]
            else:
                yield all_ids, self.tokenizer.decode(np.frombuffer(all_ids, "<u4").tolist(), skip_special_tokens=False).encode()


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return ChunkEncoder(definition)


#: What encode_documents can return for each text, from its ids (little-endian, 4 bytes each) and decoded text.
OUTPUTS = {
    "ids": ("array<int>", lambda ids, decoded: np.frombuffer(ids, "<u4").astype(np.int32)),
    "decoded": ("string", lambda ids, decoded: decoded.decode()),
    "ids_sha256": ("string", lambda ids, decoded: hashlib.sha256(ids).hexdigest()),
    "decoded_sha256": ("string", lambda ids, decoded: hashlib.sha256(decoded).hexdigest()),
}


def encode_documents(docs: DataFrame, tokenizer_file: str, outputs: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """(doc_id, n_tokens, *outputs) for every document: the ids of the whole text, and the text they decode to.

    With a tokenizer that splits at white space, ids and text equal those of the
    tokenizers library for the whole text without special tokens added. With
    others, joins between words that look alike are taken to behave like the
    first one checked, so ids can differ there. The outputs ids_sha256 and decoded_sha256 are
    hashes of the ids as little-endian 32-bit integers and of the UTF-8 text. A
    null or empty text has no ids and decodes to an empty text. Other columns
    are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kinds = [OUTPUTS[name][0] for name in outputs]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in small_batches(batches):
            rows = list(encoder.encode(batch.column("text").to_pylist()))
            columns = [pa.array([OUTPUTS[name][1](*row) for row in rows], pa.list_(pa.int32()) if kind == "array<int>" else pa.string())
                       for name, kind in zip(outputs, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(ids) // 4 for ids, _ in rows], pa.int64()), *columns],
                names=["doc_id", "n_tokens", *outputs])

    return texts(docs).mapInArrow(encode, ", ".join(
        ["doc_id long", "n_tokens long", *(f"{name} {kind}" for name, kind in zip(outputs, kinds))]))


def tokenized_documents(spark: SparkSession, data: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text, with the tokenizer in TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, data, "documents"), file, ("ids_sha256", "decoded_sha256"))
