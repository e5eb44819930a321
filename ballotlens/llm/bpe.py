"""Byte-level BPE encoding and decoding of document texts.

The vocabulary is a rank file: one line per token with its base64 bytes and
its rank, lower ranks merging first.  From it a SentencePiece BPE model is
serialised directly, without training:

* every byte stands for one printable character, so a token of any bytes is a
  plain piece of text to SentencePiece;
* a piece's score is its negative rank, which makes SentencePiece merge in rank
  order, leftmost first among equals;
* normalisation is the identity and white space is not escaped.

Texts are cut into pre-tokens by the split pattern that belongs to the
vocabulary, and each pre-token is encoded on its own.  Decoding maps ids back
to their bytes.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column:
``length(ids) / 4`` is the number of tokens, and hashes and storage need no
conversion.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ballotlens.llm.batches import slices_by_size

# The split pattern published with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-tokens whose ids one worker remembers before it starts afresh.
REMEMBERED = 400_000


def byte_characters() -> list[str]:
    """One printable character for each byte: visible Latin-1 characters stand
    for themselves, the others for characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file in order of rank, which must run from 0 without gaps."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"ranks in {path} do not run from 0 without gaps")
    return [ranks[k] for k in range(len(ranks))]


def _field(number: int, kind: int, value: bytes) -> bytes:
    return _varint(number << 3 | kind) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _message(number: int, body: bytes) -> bytes:
    return _field(number, 2, _varint(len(body)) + body)


def serialise_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the tokens' ranks.

    The one piece that SentencePiece demands beyond the vocabulary, for unknown
    characters, comes last and is never produced: all 256 bytes are pieces.
    """
    chars = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    pieces = [("".join(chars[b] for b in token), -float(rank), normal) for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, unknown))
    model = b"".join(
        _message(1, _message(1, text.encode()) + _field(2, 5, struct.pack("<f", score)) + _field(3, 0, _varint(kind)))
        for text, score, kind in pieces
    )
    trainer = _field(3, 0, _varint(bpe)) + _field(4, 0, _varint(len(pieces))) + _field(40, 0, _varint(len(tokens)))
    off = _varint(0)
    normalizer = _message(1, b"identity") + _field(3, 0, off) + _field(4, 0, off) + _field(5, 0, off)
    return model + _message(2, trainer) + _message(3, normalizer)


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self._tokens = tokens
        self._split = regex.compile(pattern).findall
        self._to_chars = dict(enumerate(byte_characters()))
        self._model = sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens))
        # A pre-token that is itself in the vocabulary is that token, whatever its merges give.
        self._whole = {}
        for rank, token in enumerate(tokens):
            try:
                self._whole[token.decode()] = struct.pack("<I", rank)
            except UnicodeDecodeError:
                continue
        self._known = dict(self._whole)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text.  New pre-tokens of all texts are encoded in one call."""
        parts = [self._split(text) for text in texts]
        fresh = {p for split in parts for p in split}.difference(self._known)
        if len(self._known) + len(fresh) > len(self._whole) + REMEMBERED:
            self._known = dict(self._whole)
            fresh = {p for split in parts for p in split}.difference(self._known)
        known, new = self._known, list(fresh)
        mapped = [p.encode().decode("latin-1").translate(self._to_chars) for p in new]
        for part, ids in zip(new, self._model.encode(mapped, num_threads=1) if new else ()):
            known[part] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(known.__getitem__, split)) for split in parts]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self._tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def shipped_codec(name: str, pattern: str) -> ByteBpe:
    """This worker's codec for a rank file that the session has sent to all executors."""
    return ByteBpe(read_ranks(SparkFiles.get(name)), pattern)


def ship(df: DataFrame, rank_file: str) -> str:
    """Send the rank file (under 1 MB) to every executor; returns its name there."""
    df.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rpartition("/")[2]


def encode_texts(
    docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with a binary column ``ids``: the packed token ids of each whole text.

    A null or empty text has no tokens.  A column already named ``ids`` is
    replaced; all others are kept.
    """
    name = ship(docs, rank_file)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shipped_codec(name, pattern)
        for batch in batches:
            for rows in slices_by_size(batch, "__text"):
                packed = pa.array(codec.encode([t or "" for t in rows.column("__text").to_pylist()]), pa.binary())
                kept = [rows.column(i) for i, c in enumerate(rows.schema.names) if c != "__text"]
                yield pa.RecordBatch.from_arrays([*kept, packed], [*names, ids])

    source = docs.withColumn("__text", F.col(text)).drop(ids)
    names = [c for c in source.columns if c != "__text"]
    schema = source.drop("__text").schema.add(ids, BinaryType())
    return source.mapInArrow(encode, schema)


def decode_ids(
    docs: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with a binary column ``decoded``: the bytes that the packed ids stand for.

    Null ids decode to no bytes.
    """
    name = ship(docs, rank_file)

    @F.arrow_udf(BinaryType())
    def decode(packed: pa.Array) -> pa.Array:
        codec = shipped_codec(name, pattern)
        return pa.array([codec.decode(p.as_py() or b"") for p in packed], pa.binary())

    return docs.withColumn(decoded, decode(F.col(ids)))
