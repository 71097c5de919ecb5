"""Pack tokenized documents into fixed-length training sequences by harmonic classes.

Harmonic packing sorts pieces into classes by reciprocal capacity: a piece of
class k is at most 1/k of a sequence long, and k pieces of the class fill one
sequence. No bin of one class looks at another, so every task packs its own
documents and nothing is shuffled.

Documents may be cut, so a document is cut where the classes fit exactly:
whole sequences first, then halves, quarters and so on down to ``tail``
tokens. These classes leave no padding. What remains of a document (fewer
than ``tail`` tokens) goes to the class of small pieces, which is filled one
after another and cut where a sequence ends. Bins that are still open at the
end of a task are closed as sequences whose lengths are powers of two, which
need no padding either.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import read_table

CAPACITY = 4096
TAIL = 64
END_OF_DOCUMENT = 2
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
# Words kept with their ids in each Python worker; the table starts anew when it is full.
MAX_CACHED_WORDS = 1_500_000
# Western letters in one code point each, then punctuation other than an apostrophe.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _WordIds(dict):
    """Ids of each word (text between spaces), as little-endian 32-bit integers."""

    def __init__(self, path: str, most: int = MAX_CACHED_WORDS):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        whole = "Abcd ef,. gh\n\taéb 12"
        self.by_word = self._encode(whole) == b"".join(map(self._encode, whole.split()))
        self.by_part = self.by_word and all(
            self._encode(w) == self._model_ids(w[:-2].lower()) + self._encode(w[-2:]) for w in ("Abcd,.", "wXyz!?", "Éçüß;)"))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _model_ids(self, part: str) -> bytes:
        """Ids of lower-case letters, past the steps that only whole texts need."""
        if not part.isascii():
            part = self.tokenizer.pre_tokenizer.pre_tokenize_str(part)[0][0]
        return np.array([t.id for t in self.tokenizer.model.tokenize(part)], "<u4").tobytes()

    def _part(self, part: str, encode) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = self.parts[part] = encode(part)
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
            self.parts.clear()
        plain = self.by_part and _PLAIN_WORD.fullmatch(word)
        if plain and "<|" not in word:
            ids = self._part(plain[1].lower(), self._model_ids)
            if plain[2]:
                ids += self._part(plain[2], self._encode)
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").replace("\t", " ").split(" ")))


@lru_cache(maxsize=1)
def _word_ids(path: str, most: int) -> _WordIds:
    return _WordIds(path, most)


class _Packer:
    """Open bins of one task; yields pieces whose sequence is settled."""

    def __init__(self, capacity: int, tail: int, first_sequence: int):
        self.capacity, self.tail, self.next_id = capacity, tail, first_sequence
        self.bins: dict[int, tuple[list, int]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        while start < total:
            left = total - start
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            size = size if size >= self.tail else left
            yield from self._put(size if size >= self.tail else 0, (doc_id, start, size, total, ids))
            start += size

    def _put(self, kind: int, piece: tuple) -> Iterator[tuple]:
        pieces, filled = self.bins.pop(kind, ([], 0))
        pieces.append(piece)
        filled += piece[2]
        if filled < self.capacity:
            self.bins[kind] = (pieces, filled)
            return
        rest = yield from self._close(pieces, self.capacity)
        if rest:
            self.bins[kind] = (rest, filled - self.capacity)

    def _close(self, pieces: list, length: int):
        """Lay pieces into one sequence of ``length`` tokens; returns those left over."""
        offset, k = 0, 0
        sequence, self.next_id = self.next_id, self.next_id + 1
        while offset < length:
            doc_id, start, size, total, ids = pieces[k]
            here = min(size, length - offset)
            yield doc_id, start, here, total, sequence, offset, ids[4 * start:4 * (start + here)]
            offset += here
            if here < size:
                pieces[k] = (doc_id, start + here, size - here, total, ids)
            else:
                k += 1
        return pieces[k:]

    def finish(self) -> Iterator[tuple]:
        for pieces, filled in self.bins.values():
            while filled:
                length = 1 << (filled.bit_length() - 1)
                pieces = yield from self._close(pieces, length)
                filled -= length


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, tail: int = TAIL, end_id: int = END_OF_DOCUMENT,
                   cached_words: int = MAX_CACHED_WORDS) -> DataFrame:
    """Tokenize every document and pack it; one row per piece, with its token ids.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of
    them with the closing ``end_id``; ``offset`` is the piece's place in its
    sequence. A null or empty text is a document of the closing id alone.
    Repeated rows are packed each on its own; a null id stays null. An empty
    table gives no rows. ``capacity`` and ``tail`` must be powers of two.
    ``tokenizer_file`` must be readable on the executors. Fewer ``cached_words`` take less memory and more time.
    """
    if capacity & (capacity - 1) or tail & (tail - 1) or not 1 <= tail <= capacity:
        raise ValueError("capacity and tail must be powers of two, tail at most capacity")
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in
                        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_file, cached_words)
        packer = _Packer(capacity, tail, TaskContext.get().partitionId() << 40)

        def batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        out: list[tuple] = []
        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                out.extend(packer.add(doc_id, (words.text_ids(text.as_py() or "")) + end))
                if len(out) >= 5_000:
                    yield batch(out)
                    out = []
        out.extend(packer.finish())
        if out:
            yield batch(out)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, PIECES)


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder`` or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids by their CRC-32 (over little-endian 32-bit ids)."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return with_checksums(pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path()))
