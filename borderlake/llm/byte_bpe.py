"""Encode texts with a byte-level BPE vocabulary, and decode them again."""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderlake.llm.text_batches import small_batches
from borderlake.sources.readers import table_path

# How the vocabularies in tiktoken's rank format split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces and token pairs whose result is kept, some tens of megabytes of each.
REMEMBERED = 500_000


class BytePairs(dict):
    """Token ids of pieces of text, packed as little-endian 32-bit numbers; looked up, or worked out once.

    Bytes stand as the Latin-1 characters of the same number, so that one automaton
    finds all tokens in a piece.  At each place the longest token is tried; if it
    does not go with the token before, a shorter one, and if none does, the token
    before is taken back.  Two tokens go together if merging their joint bytes pair
    by pair gives exactly these two; that is worked out once per pair.  A row of
    tokens in which all neighbours go together is what merging the whole piece gives,
    and each place is given up at most once, so a long piece takes linear time.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        rows = (line.split() for line in ranks.splitlines() if line)
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in rows}
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for rank, token in self.tokens.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int]] = {}
        self.older: dict[str, bytes] = {}

    def halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; None for a single byte."""
        token = self.tokens[rank]
        if len(token) == 1:
            return None
        if rank not in self.made_of:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                options = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:], strict=False)]
                i = options.index(min(options))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.made_of[rank] = self.ranks[parts[0]], self.ranks[parts[1]]
        return self.made_of[rank]

    def together(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these two; kept in ``pairs``.

        Goes back in time from the finished tokens: the later merge of the two is
        undone, and the parts that then touch must not have had an earlier merge of
        their own.  Of equal merges the one further left comes first.
        """
        a, b, before, known = left, right, len(self.ranks), True
        while True:
            joint = self.ranks.get(self.tokens[a] + self.tokens[b])
            if joint is not None and joint < before:
                known = False
                break
            of_a, of_b = self.halves(a), self.halves(b)
            if of_a and (a > b or not of_b):
                a, before = of_a[1], a
            elif of_b:
                b, before = of_b[0], b + 1
            else:
                break
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        options: list[list[tuple[int, int]]] = [[] for _ in piece]
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            options[end - token[0]].append(token)
        # Tokens of one place were found from short to long, and are tried from the end.
        path: list[tuple[int, int]] = []
        pairs, at, size, last, dead = self.pairs, 0, len(piece), -1, set()
        while at < size:
            here = options[at]
            while here:
                token = here.pop()
                after, rank = at + token[0] + 1, token[1]
                if after in dead:
                    continue
                fits = last < 0 or pairs.get((last, rank))
                if fits or fits is None and self.together(last, rank):
                    path.append(token)
                    at, last = after, rank
                    break
            else:
                dead.add(at)
                at -= path.pop()[0] + 1
                last = path[-1][1] if path else -1
        return [rank for _, rank in path]

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            ids = self.encode(piece.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The vocabulary of a rank file's content, built once per process."""
    return BytePairs(ranks)


def _in_batches(column: str, makers: dict[str, Callable[[], Callable]]):
    """Arrow batches with ``column`` replaced by new ones, each worked out from the one before it.

    ``makers`` give the functions for that, once per task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = [make() for make in makers.values()]
        for batch in small_batches(batches, column):
            values, columns = batch.column(column).to_pylist(), [batch.column("row")]
            for step in steps:
                values = [step(v) for v in values]
                columns.append(pa.array(values, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["row", *makers])

    return run


def _encoder(ranks: bytes, pattern: str) -> Callable[[str], bytes]:
    ids, split = byte_pairs(ranks).__getitem__, regex.compile(pattern).findall
    return lambda text: b"".join(map(ids, split(text)))


def _decoder(ranks: bytes) -> Callable[[bytes], bytes]:
    token = byte_pairs(ranks).tokens.__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> bytes:
    """A vocabulary file of about a megabyte, which is sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of its text, packed as little-endian unsigned 32-bit numbers.

    The text is split by ``pattern`` and each match is encoded for itself, without
    special tokens.  Null and empty texts have no ids.  Other columns are ignored.
    """
    return _encoded(docs, {"ids": partial(_encoder, ranks, pattern)})


def _encoded(docs: DataFrame, results: dict[str, Callable[[], Callable]]) -> DataFrame:
    rows = docs.select(F.struct("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    schema = rows.select("row", *[F.lit(b"").alias(name) for name in results]).schema
    return rows.mapInArrow(_in_batches("text", results), schema).select("row.doc_id", *results)


def encode_and_decode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT) -> DataFrame:
    """``encode_texts``, with ``decoded``, the bytes that the ids stand for.

    Both steps share one Python process and one copy of the vocabulary for each task.
    """
    return _encoded(docs, {"ids": partial(_encoder, ranks, pattern), "decoded": partial(_decoder, ranks)})


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, decoded``: the bytes that the ids of ``encoded(doc_id, ids)`` stand for."""
    rows = encoded.select(F.struct("doc_id").alias("row"), F.coalesce("ids", F.lit(b"")).alias("ids"))
    schema = rows.select("row", F.lit(b"").alias("decoded")).schema
    return rows.mapInArrow(_in_batches("ids", {"decoded": partial(_decoder, ranks)}), schema).select("row.doc_id", "decoded")


def encoded_documents(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of what they decode to.

    The vocabulary is the multilingual one in the folder ``TOKENIZER_DIR``, unless ``ranks_path`` names another.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_and_decode(spark.read.parquet(table_path(source_dir, "documents")), ranks).select(
        "doc_id", F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
