"""A token-id file format: one id array per file, with Elias-Fano coded document bounds.

A file holds, little-endian: ``MAGIC``, the number of documents, of ids, the id width in
bytes, the low-bit width and the lengths of the three parts that follow (eight 64-bit
numbers in all); then the high bits, the low bits, the select samples, and the ids.

The end offsets of the documents are a rising sequence. Each is split into low bits,
stored as they are, and a high part, stored in unary in a bit vector; about two bits plus
the low bits for each document instead of 64. ``TokenFile.bounds`` finds a document's
offsets by *select*: a sampled position close to the wanted one-bit, then a short count.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger.llm.texts import as_bytes, pieces, written
from simledger.session import run_dir

MAGIC = 0x31534449  # "IDS1"
#: Every so many one-bits of the high part have their position stored.
SAMPLE = 256
#: Ids in one file, about; a file is read by one task.
FILE_TEXT_BYTES = 32 << 20
#: Words whose ids a process remembers, and the bytes of those that it never forgets for longer ones.
KNOWN_WORDS, SHORT_WORD = 600_000, 8
#: A character that ends each of several words encoded as one text, and their number.
MARK, WORDS_AT_ONCE = "\x01", 500
#: Documents that a reading task returns at once.
ROWS = 500


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bits of each value, one after another, lowest bit first."""
    bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def write_file(ends: np.ndarray, ids: bytes, width: int) -> bytes:
    """File contents for rising document ends (in ids) and the ids' bytes."""
    ends = ends.astype(np.uint64)
    n, total = len(ends), int(ends[-1]) if len(ends) else 0
    low = max(0, (total // max(n, 1)).bit_length() - 1)
    ones = (ends >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    parts = [np.packbits(high, bitorder="little").tobytes(), pack_bits(ends, low), ones[::SAMPLE].astype("<u4").tobytes()]
    head = np.array([MAGIC, n, total, width, low, *map(len, parts)], "<u8").tobytes()
    return b"".join([head, *parts, ids])


@dataclass
class TokenFile:
    """A file's contents, read in place."""

    data: bytes

    def __post_init__(self):
        magic, self.n, self.total, self.width, self.low, *sizes = np.frombuffer(self.data, "<u8", 8).tolist()
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        at = [64, *(64 + np.cumsum(sizes)).tolist()]
        self.high = np.frombuffer(self.data, np.uint8, sizes[0], at[0])
        self.low_bits = np.frombuffer(self.data, np.uint8, sizes[1], at[1])
        self.samples = np.frombuffer(self.data, "<u4", sizes[2] // 4, at[2])
        self.ids = np.frombuffer(self.data, f"<u{self.width}", self.total, at[3])

    def select(self, i: int) -> int:
        """Position of the i-th one-bit (from 0) of the high part."""
        at = int(self.samples[i // SAMPLE])
        left, byte = i % SAMPLE, at // 8
        bits = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        bits[:at % 8] = 0
        while bits.sum() <= left:
            left -= int(bits.sum())
            byte += 64
            bits = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        return byte * 8 + int(np.flatnonzero(bits)[left])

    def end(self, i: int) -> int:
        """The offset behind document i's last id."""
        at, low = i * self.low, 0
        if self.low:
            word = int.from_bytes(self.low_bits[at // 8:(at + self.low + 7) // 8].tobytes(), "little")
            low = word >> at % 8 & (1 << self.low) - 1
        return self.select(i) - i << self.low | low

    def document(self, i: int) -> np.ndarray:
        """The ids of document i."""
        return self.ids[self.end(i - 1) if i else 0:self.end(i)]


def encode_words(tokenizer, words: list[str], kind: str) -> list[bytes]:
    """Each word's ids, as numbers of type ``kind``.

    A text for each word costs more than its tokens do, so many words make one text, each with ``MARK`` behind
    it. Every such mark gives its id, so if there are as many of them as words, each ends one word.
    """
    def ids(texts):
        return [np.array(e.ids, kind) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    mark, width, out = ids([MARK])[0], np.dtype(kind).itemsize, []
    groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)] if len(mark) == 1 else []
    for group, found in zip(groups, ids([f" {MARK} ".join([*group, ""]) for group in groups])):
        ends = np.flatnonzero(found == mark[0])
        if len(ends) == len(group):
            data, ends = found.tobytes(), (ends * width).tolist()
            out += [data[a:b] for a, b in zip([0, *(e + width for e in ends)], ends)]
        else:
            out += [x.tobytes() for x in ids(group)]
    return out if groups else [x.tobytes() for x in ids(words)]


@lru_cache(maxsize=1)
def _word_encoder(tokenizer_json: str):
    """A function from a text to its ids, which remembers the ids of words for later tasks of its process too.

    The tokenizer drops white space and no token spans it, so a text's ids are its
    words' ids in a row. Words not met before are encoded together.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    known: dict[bytes, bytes] = {}

    def encode(texts: list[bytes], kind: str) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            # Most frequent words are short.
            kept = {w: ids for w, ids in known.items() if len(w) <= SHORT_WORD}
            known.clear()
            if len(kept) < KNOWN_WORDS // 2:
                known.update(kept)
        words = [t.split() for t in texts]
        new = list(set().union(*words).difference(known))
        known.update(zip(new, encode_words(tokenizer, [w.decode() for w in new], kind)))
        return [b"".join(map(known.__getitem__, row)) for row in words]

    return encode, tokenizer.get_vocab_size()


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if urlparse(path).scheme else (fs.LocalFileSystem(), path)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 1, text: str = "text") -> DataFrame:
    """Encode texts in ascending doc_id order into token files in ``folder``; one row for each file.

    Every document's ids end with ``end_id``, so a null or empty text has that one id. Rows
    with one doc_id follow each other by text; rows without a doc_id come first. A task
    writes a file under a new name and reports it only when it is complete, so files
    of failed attempts are never read. ``folder`` must be shared by all executors. Run
    the result once: write it, and keep it as the index of the folder.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ordered = rows.repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches):
        encode, vocabulary = _word_encoder(tokenizer.value)
        width = 2 if max(vocabulary, end_id) < 1 << 16 else 4
        kind = f"<u{width}"
        end, ids, counts, doc_ids = np.array([end_id], kind).tobytes(), [], [], []
        for batch in batches:
            for piece in pieces(batch, "text"):
                for row in encode(as_bytes(piece.column("text")), kind):
                    ids.append(row + end)
                    counts.append(len(row) // width + 1)
                doc_ids += piece.column("doc_id").to_pylist()
        if not counts:
            return
        target, base = _filesystem(folder)
        target.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with target.open_output_stream(f"{base}/{name}") as out:
            out.write(write_file(np.cumsum(counts, dtype=np.int64), b"".join(ids), width))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([sum(counts)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64()))],
                                         ["file", "ids", "doc_ids"])

    return ordered.mapInArrow(run, "file string, ids long, doc_ids array<long>")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (32-bit little-endian) of each document.

    ``index`` has the rows that ``write_tokens`` gave, one for each file.
    """
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = max(index.count(), 1)
    # One task sums over all files, so their lists of documents stay out of it.
    sums = (index.select("file", "ids", F.get("doc_ids", F.lit(0)).alias("first"))
            .select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before")))
    starts = index.join(sums, "file").repartition(files)

    def run(batches):
        for batch in batches:
            for name, doc_ids, before in zip(*(batch.column(c).to_pylist() for c in ("file", "doc_ids", "before"))):
                source, base = _filesystem(folder)
                with source.open_input_stream(f"{base}/{name}") as f:
                    held = TokenFile(f.read())
                for i in range(0, held.n, ROWS):
                    ends = [held.end(k) if k >= 0 else 0 for k in range(i - 1, min(i + ROWS, held.n))]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[i:i + ROWS], pa.int64()), pa.array([before + e for e in ends[:-1]], pa.int64()),
                        pa.array(np.diff(ends), pa.int64()),
                        pa.array([held.ids[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    return starts.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents' ids as token files and describe each document as read back from them."""
    folder = run_dir(spark, "token-files")
    index = written(spark, write_tokens(spark.read.parquet(f"{path}/documents.parquet"), folder), "token-index")
    return read_tokens(index, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
