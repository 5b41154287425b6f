"""Byte-level BPE encoding and decoding of texts of any length.

A text over ``chunk`` characters is cut into overlapping chunks, one row each, that
tasks pre-tokenise in parallel. Two neighbours are stitched at the first place in their
overlap where both see a token boundary behind a character other than white space: from
there on both scans agree, as the split pattern never looks back. Behind white space the
pattern looks ahead, so a piece that ended there could split differently. Each stitched
piece is then encoded by itself and the pieces' ids are joined in order. Where an overlap
holds no such boundary (one run of letters or spaces longer than it), the rest of the text
is encoded as one piece. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.texts import as_lists, map_texts, packed, unpacked, written

#: Split pattern of the rank files: contractions, letters, numbers, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Characters from which a text is split here and not by the tokenizer library.
LONG = 1 << 18

_IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a .tiktoken file: the bytes of each token and its id."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encode_column(df: DataFrame, ranks, text: str) -> DataFrame:
    def start():
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        split = regex.compile(PATTERN)

        def encode_text(text: str) -> list[int]:
            # The library's own scan runs out of stack in very long runs of white space.
            if len(text) > LONG:
                return [i for m in split.finditer(text) for i in encoding._encode_single_piece(m[0])]
            return encoding.encode_ordinary(text)

        return lambda texts, rows: [[encode_text(t.decode()) for t in texts]]

    return map_texts(df, text, _IDS, start)


def _stitched(long: DataFrame, text: str, chunk: int, overlap: int) -> DataFrame:
    """Rows (text_key, at, piece): each distinct long text cut where its chunks' scans agree.

    ``bounds`` are the token boundaries (character positions in the whole text) that a
    chunk's scan sees in the overlap at its start and in the one at its end, there without
    those behind white space.
    """
    texts = long.select("text_key", text).dropDuplicates(["text_key"])
    starts = F.sequence(F.lit(0), F.length(text) - 1, F.lit(chunk))
    chunks = (texts.select("text_key", text, F.explode(starts).alias("at"))
              .select("text_key", "at", F.expr(f"substring(`{text}`, at + 1, {chunk + overlap})").alias("part")))

    def start():
        split = regex.compile(PATTERN)

        def compute(parts, rows):
            heads, tails = [], []
            for part, at in zip(parts, rows.column("at").to_pylist()):
                part = part.decode()
                # A match that touches the chunk's end may go on beyond it, so its end is no boundary.
                ends = [m.start() for m in split.finditer(part)]
                heads.append([at + e for e in ends if e <= overlap])
                tails.append([at + e for e in ends if e >= chunk and not part[e - 1].isspace()])
            return heads, tails
        return compute

    bounds = T.StructType([T.StructField(n, T.ArrayType(T.LongType())) for n in ("head", "tail")])
    in_text = Window.partitionBy("text_key").orderBy("at")
    seen = map_texts(chunks, "part", bounds, start, drop=("part",))
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(in_text)))
    # A scan that never met its predecessor's proves nothing about later ones.
    lost = F.max(F.col("cut").isNull()).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    cuts = (seen.select("text_key", "at", F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(common).alias("cut"))
            .withColumn("lost", lost).where("not lost")
            .select("text_key", "cut", F.lead("cut").over(Window.partitionBy("text_key").orderBy("cut")).alias("next")))
    return (cuts.join(texts, "text_key")
            .select("text_key", F.col("cut").alias("at"),
                    F.expr(f"substring(`{text}`, int(cut) + 1, int(coalesce(next, length(`{text}`)) - cut))").alias("piece")))


def encode(docs: DataFrame, ranks_path: str | None = None, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with ``ids``: the token ids of each text, as one scan of it would give.

    Null and empty texts have no ids. Equal long texts are encoded once and joined back
    to each of their rows. An existing column ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    columns = [c for c in docs.columns if c != "ids"]
    rows = packed(docs.select(columns), text)
    long = F.coalesce(F.length(text), F.lit(0)) > chunk
    short = _encode_column(rows.where(~long), ranks, text)
    keyed = rows.where(long).withColumn("text_key", F.sha2(text, 256))
    pieces = _encode_column(_stitched(keyed, text, chunk, overlap), ranks, "piece")
    whole = (pieces.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("at", "ids"))).alias("parts"))
             .select("text_key", F.flatten(F.col("parts.ids")).alias("ids")))
    return unpacked(short.unionByName(keyed.join(whole, "text_key").select(*short.columns)), [*columns, "ids"])


def decode(df: DataFrame, ranks_path: str | None = None, ids: str = "ids") -> DataFrame:
    """``df`` with ``decoded``: the joined bytes of each row's ids (null ids: none)."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))
    schema = T.StructType([*(f for f in df.schema if f.name != "decoded"), T.StructField("decoded", T.BinaryType())])

    def run(batches):
        token = {i: b for b, i in ranks.value.items()}
        for batch in batches:
            got = [b"".join([token[i] for i in row]) for row in as_lists(batch.column(ids))]
            keep = [n for n in batch.schema.names if n != "decoded"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in keep), pa.array(got, pa.binary())], [*keep, "decoded"])

    return df.mapInArrow(run, schema)


def digest_tokens(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Per row the number of ids, a digest of their decimal forms and one of the decoded bytes; null ids count as none."""
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return decode(encoded.select("doc_id", ids.alias("ids")), ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Encode every document, decode the ids again and give digests of both.

    The ids are written in between, so a lost executor doesn't cost the encoding again.
    """
    encoded = encode(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")).select("doc_id", "ids")
    return digest_tokens(written(spark, encoded, "token-ids"))
