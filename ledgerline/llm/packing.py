"""Best-fit packing of documents into token sequences, with conflicts.

Documents are cut into pieces no longer than a sequence.  The pieces are dealt
into packing groups of bounded size by a hash, so a hot source spreads evenly,
and each group is packed on its own: longest piece first, into the fullest bin
that has room and holds neither another document of the same source nor a copy
of the same text.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import append_columns
from ledgerline.llm.tokens import TokenCounter, byte_encoding, vocabulary_path
from ledgerline.session import job_folder

CAPACITY = 2048
GROUP_PIECES = 10_000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` of each piece; no bin is overfull or holds a source or cluster twice.

    Bins are kept by residual room, and each source and cluster has a bitmap of
    the bins that carry it.  From the smallest sufficient residual upwards, the
    search goes on until a residual has a bin outside both bitmaps.  A null
    source or cluster conflicts with nothing.
    """
    by_room: dict[int, int] = defaultdict(int)
    rooms, carries, room_of = 0, defaultdict(int), []
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for piece in sorted(range(len(lengths)), key=lambda at: -lengths[at]):
        length = lengths[piece]
        keys = [key for key in (("s", sources[piece]), ("c", clusters[piece])) if key[1] is not None]
        taken = 0
        for key in keys:
            taken |= carries[key]
        left, chosen = rooms >> length << length, -1
        while left and chosen < 0:
            room = _lowest(left)
            chosen = _lowest(by_room[room] & ~taken)
            left &= left - 1
        if chosen < 0:
            chosen, room = len(room_of), capacity
            room_of.append(capacity)
        else:
            by_room[room] &= ~(1 << chosen)
            if not by_room[room]:
                rooms &= ~(1 << room)
        placed[piece] = chosen, capacity - room
        room_of[chosen] = room - length
        by_room[room - length] |= 1 << chosen
        rooms |= 1 << (room - length)
        for key in keys:
            carries[key] |= 1 << chosen
    return placed


def cluster_of(text: str) -> int | None:
    """The same number for texts with the same words in any case; null without words."""
    words = text.lower().encode().split()
    return xxhash.xxh64_intdigest(b" ".join(words)) - (1 << 63) if words else None


def measure(docs: DataFrame, text: str = "text", tokenizers: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and the duplicate ``cluster`` of each text instead of the text."""

    def start():
        count = TokenCounter(byte_encoding(vocabulary_path(VOCABULARY, tokenizers)))

        def work(values):
            texts = [value or "" for value in values.to_pylist()]
            return [[count(text) for text in texts], [cluster_of(text) for text in texts]]
        return work

    return append_columns(docs, text, "n_tokens long, cluster long", start, keep_input=False)


def pack(docs: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", text: str = "text",
         source: str = "source", tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns the id, ``piece`` (from 0), ``token_start`` and ``n_tokens`` (the
    piece within its document), ``bin_id`` and ``bin_offset`` (its place).
    A document longer than a sequence has several pieces, any other has one;
    null and empty texts have one of length 0.  Repeated rows are placed each on its own.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "token-lengths")
    measure(docs.select(F.col(id_column), F.col(source).cast("string").alias("source"), F.col(text).alias("text")),
            "text", tokenizers).write.parquet(folder)
    pieces = (spark.read.parquet(folder)
              .withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.expr(
                  f"cast((n_tokens - 1) div {capacity} as int)")))))
              .withColumn("token_start", F.col("piece").cast("long") * capacity)
              .withColumn("length", F.least(F.lit(capacity), F.col("n_tokens") - F.col("token_start"))))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.select(F.pmod(F.xxhash64(id_column, "piece"), F.lit(groups)).alias("pack_group"), id_column, "piece",
                          "token_start", F.col("length").alias("n_tokens"), "source", "cluster")
    id_type = docs.schema[id_column].dataType.simpleString()

    def place(group: pa.Table) -> pa.Table:
        lengths, sources, clusters = (group.column(name).to_pylist() for name in ("n_tokens", "source", "cluster"))
        bins, offsets = zip(*best_fit(lengths, sources, clusters, capacity))
        first = group.column("pack_group")[0].as_py() << 32
        return group.select([id_column, "piece", "token_start", "n_tokens"]) \
            .append_column("bin_id", pa.array([first + number for number in bins], pa.int64())) \
            .append_column("bin_offset", pa.array(offsets, pa.int64()))

    return dealt.groupBy("pack_group").applyInArrow(
        place, f"`{id_column}` {id_type}, piece int, token_start long, n_tokens long, bin_id long, bin_offset long")
