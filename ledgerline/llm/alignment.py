"""How often tokens of two vocabularies end together, over a whole corpus.

Every text is cut by both vocabularies.  Where tokens of both end at one byte,
they are linked.  To weigh a link one must know how often its pair of tokens is
linked anywhere, which does not fit into memory.  Records of pair and document
are therefore sorted by pair and spilled as compressed runs, dealt out by the
second vocabulary's token.  A heap merges the runs of a part in order of that
token, so that all its pairs are counted, and its most frequent partner known,
before the next token comes.  The counts then stream back along the runs and are
summed per document.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline.llm.pieces import MODEL, SPACE, piece_encoder
from ledgerline.llm.tokens import byte_encoding, vocabulary_path
from ledgerline.session import job_folder

BYTE_MODEL = "byte_bpe_50k.json"
#: Parts that the pairs are dealt into, links that a task holds before it spills a run, pairs compressed at a time,
#: and runs that one task merges.
PARTS, RUN_LINKS, FRAME_PAIRS, FAN_IN = 16, 1 << 20, 1 << 16, 32
#: A pair is one number: the token of the second vocabulary above this bit, that of the first below.
SIDE_BITS = 32
#: Characters of text that are linked in one go.
SLICE_CHARS = 1 << 20


class TokenLinks:
    """Tokens of texts in two vocabularies, and where they end together."""

    def __init__(self, byte_model: str, piece_model: str):
        self.first, self.second = byte_encoding(byte_model), piece_encoder(piece_model)
        count = self.first.max_token_value + 1
        first_sizes = np.zeros(count, np.int64)
        for token in self.first.token_byte_values():
            first_sizes[self.first.encode_single_token(token)] = len(token)
        self.sizes = first_sizes, self.second.sizes
        # how a token is written in the text of the groups: within a group, and at the end of its side
        marks = zip(map(len, (first_sizes, first_sizes, self.second.sizes, self.second.sizes)), ",|,;")
        self.written = [f"{number}{mark}" for size, mark in marks for number in range(size)]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Tokens of both vocabularies, which both see a space before the text, or None if either does not spell it.

        Byte-level tokens always do.  Pieces do unless the text is rewritten, holds the mark of a space, or has unknown letters.
        """
        written = self.second.normalise(text)[0] if text else ""
        if not text or written != " " + text or SPACE in text:
            return None
        pieces = self.second.cut(written)
        return None if (pieces == self.second.cutter.unk_id()).any() else (np.array(self.first.encode_ordinary(written)), pieces)

    def link(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups of each text as text, the number of its links, and the linked pairs of all texts.

        Texts are linked as if they were one: both vocabularies have a token that ends where a text ends.
        """
        sides = [np.concatenate(side).astype(np.int64) for side in zip(*texts)]
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, sides)]
        partner = np.searchsorted(ends[1], ends[0])
        linked = [ends[1][partner] == ends[0], np.zeros(len(sides[1]), bool)]
        linked[1][partner[linked[0]]] = True
        group = [np.cumsum(side) - side for side in linked]
        count, second_count = map(len, self.sizes)
        codes = np.concatenate([sides[0] + count * linked[0], sides[1] + 2 * count + second_count * linked[1]])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        written = list(map(self.written.__getitem__, codes[order].tolist()))
        last = np.cumsum([[len(side) for side in text] for text in texts], axis=0)
        bounds = [0, *last.sum(axis=1).tolist()]
        groups = ["".join(written[begin:end])[:-1] for begin, end in zip(bounds, bounds[1:])]
        links = np.diff(np.append(0, np.cumsum(linked[0]))[np.append(0, last[:, 0])])
        return groups, links, sides[1][partner[linked[0]]] << SIDE_BITS | sides[0][linked[0]]


@lru_cache(maxsize=1)
def token_links(byte_model: str, piece_model: str) -> TokenLinks:
    return TokenLinks(byte_model, piece_model)


def _packed(*columns: np.ndarray) -> list[bytes]:
    """Columns of equal length as compressed frames of bounded size: steps from value to value, byte by byte."""
    squeeze, table, frames = zstandard.ZstdCompressor().compress, np.stack(columns).astype(np.int64), []
    for at in range(0, table.shape[1], FRAME_PAIRS):
        steps = np.diff(table[:, at:at + FRAME_PAIRS], axis=1, prepend=0)
        small = steps << 1 ^ steps >> 63  # the sign in the lowest bit
        frames.append(squeeze(small.reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()))
    return frames


def _unpacked(frames: Iterable[bytes], columns: int) -> Iterator[np.ndarray]:
    expand = zstandard.ZstdDecompressor().decompress
    for frame in frames:
        small = np.ascontiguousarray(np.frombuffer(expand(frame), np.uint8).reshape(8, -1).T).view(np.int64).reshape(columns, -1)
        yield np.cumsum(small >> 1 ^ -(small & 1), axis=1)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def spilled(pairs: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """For each part, the sorted pairs of a run with their counts, and its records of pair, document and number of links."""
    part = (pairs >> SIDE_BITS) % PARTS
    order = np.argsort(part << 58 | pairs, kind="stable")  # links come by document, and stay so
    part, pairs, docs = part[order], pairs[order], docs[order]
    heads = _starts(pairs, docs)
    links = np.diff(heads, append=len(pairs))
    part, pairs, docs = part[heads], pairs[heads], docs[heads]
    bounds = np.append(_starts(part), len(part))
    for begin, end in zip(bounds, bounds[1:]):
        own = _starts(pairs[begin:end])
        yield (int(part[begin]), _packed(pairs[begin:end][own], np.add.reduceat(links[begin:end], own)),
               _packed(pairs[begin:end], docs[begin:end], links[begin:end]))


def _by_token(run: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """The pairs and counts of a run, one token of the second vocabulary after the other."""
    for table in _unpacked(run, 2):
        token = table[0] >> SIDE_BITS
        bounds = np.append(_starts(token), len(token))
        for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
            yield int(token[begin]), table[:, begin:end]


def merged(runs: list[list[bytes]]) -> Iterator[np.ndarray]:
    """Pairs, counts and whether no other partner of the token has more, token after token, from a heap of sorted runs."""
    for _, same in groupby(heapq.merge(*map(_by_token, runs), key=itemgetter(0)), key=itemgetter(0)):
        pairs, counts = np.concatenate([table for _, table in same], axis=1)
        pairs, place = np.unique(pairs, return_inverse=True)
        counts = np.bincount(place, counts).astype(np.int64)
        yield np.stack([pairs, counts, counts == counts.max()])


def _merge_group(last: bool):
    def work(runs: pa.Table) -> pa.Table:
        frames, held, size = [], [], 0
        for table in merged(runs.column("pairs").to_pylist()):
            held.append(table if last else table[:2])
            size += table.shape[1]
            if size >= FRAME_PAIRS:
                frames, held, size = frames + _packed(*np.concatenate(held, axis=1)), [], 0
        frames += _packed(*np.concatenate(held, axis=1)) if held else []
        return pa.table({"part": runs.column("part")[:1], "pairs": pa.array([frames], pa.list_(pa.binary()))})
    return work


def count_pairs(runs: DataFrame) -> DataFrame:
    """``(part, pairs)``: all pairs of each part with their counts in all of ``runs(part, pairs)``.

    A task merges at most ``FAN_IN`` runs; more runs are merged in several steps.
    """
    spark = runs.sparkSession
    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        tasks = -(-most // FAN_IN)
        folder = job_folder(spark, "merged-pairs")
        (runs.withColumn("task", F.pmod(F.xxhash64("pairs"), F.lit(max(tasks, 1)))).groupBy("part", "task")
         .applyInArrow(_merge_group(tasks <= 1), "part int, pairs array<binary>").write.parquet(folder))
        runs = spark.read.schema("part int, pairs array<binary>").parquet(folder)
        if tasks <= 1:
            return runs


def _weigh(records: pa.Table, counted: pa.Table) -> pa.Table:
    """For each document of some runs, the counts of its links added up and how many of them are the best of their token."""
    known = np.concatenate([table for frames in counted.column("pairs").to_pylist() for table in _unpacked(frames, 3)], axis=1)
    docs, sums = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
    for run in records.column("records").to_pylist():
        for pairs, doc, links in _unpacked(run, 3):
            place = np.searchsorted(known[0], pairs)
            order = np.argsort(doc, kind="stable")
            heads = _starts(doc[order])
            docs.append(doc[order][heads])
            sums.append(np.add.reduceat((links * known[1:, place])[:, order], heads, axis=1))
    doc, sums = np.concatenate(docs), np.concatenate(sums, axis=1)
    return pa.table({"number": doc, "count_sum": sums[0], "n_best": sums[1]})


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of the batches in slices of bounded size; a longer text comes alone."""
    for batch in batches:
        names, texts, size = [], [], 0
        for name, text in zip(*batch.columns):
            names.append(name.as_py())
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= SLICE_CHARS:
                yield names, texts
                names, texts, size = [], [], 0
        if names:
            yield names, texts


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text: str = "text", tokenizers: str | None = None,
                 byte_model: str = BYTE_MODEL, piece_model: str = MODEL, with_groups: bool = False) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary meet in every row of ``docs``.

    Both see one space before the text.  Returns the id and ``n_a``, ``n_b``
    (tokens), ``n_groups`` (the shortest runs of tokens of both that cover the same
    bytes), ``n_links`` (tokens that end together, one link at the end of each
    group), ``n_best`` (links whose pair is the most frequent of its second token,
    ties included), ``count_sum`` (links of the same pair in the whole table, over
    all links) and ``groups_sha256``, a digest of the groups written as
    ``a1,a2|b1;a3|b2``; ``with_groups`` adds that text as ``groups``.  Null and
    empty texts, and texts that the tokens of a vocabulary do not spell exactly,
    have no tokens and an empty digest.  Repeated rows count and are returned as often as they come.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "token-links")
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {id_type}, number long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, part int, "
              "pairs array<binary>, records array<binary>")
    shape = to_arrow_schema(StructType.fromDDL(schema))

    def cut(batches):
        from pyspark import TaskContext
        links = token_links(vocabulary_path(byte_model, tokenizers), vocabulary_path(piece_model, tokenizers))
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def run() -> pa.RecordBatch:
            pairs, docs_of = map(np.concatenate, zip(*held))
            rows = [{"part": part, "pairs": counts, "records": records} for part, counts, records in spilled(pairs, docs_of)]
            return pa.RecordBatch.from_pylist(rows, shape)

        for names, texts in _slices(batches):
            tokens = list(map(links.tokens, texts))
            rows = [{"id": name, "number": number + at, "n_a": 0, "n_b": 0, "n_groups": 0, "groups_sha256": ""}
                    for at, name in enumerate(names)]
            spelt = [at for at, sides in enumerate(tokens) if sides]
            if spelt:
                groups, counts, pairs = links.link([tokens[at] for at in spelt])
                for at, written, count in zip(spelt, groups, counts.tolist()):
                    rows[at] |= {"n_a": len(tokens[at][0]), "n_b": len(tokens[at][1]), "n_groups": count,
                                 "groups_sha256": hashlib.sha256(written.encode()).hexdigest(),
                                 "groups": written if with_groups else None}
                held.append((pairs, np.repeat(number + np.array(spelt), counts)))
                size += len(pairs)
            number += len(rows)
            yield pa.RecordBatch.from_pylist(rows, shape)
            if size >= RUN_LINKS:
                yield run()
                held, size = [], 0
        if held:
            yield run()

    docs.select(F.col(id_column).alias("id"), text).mapInArrow(cut, schema).write.parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    runs = stored.where("part is not null")
    counted = count_pairs(runs.select("part", "pairs"))
    slices = max(1, -(-runs.count() // (PARTS * FAN_IN)))
    sliced = F.pmod(F.xxhash64("records"), F.lit(slices)).cast("int")
    weighed = (runs.select("part", "records", sliced.alias("slice")).groupBy("part", "slice")
               .cogroup(counted.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).groupBy("part", "slice"))
               .applyInArrow(_weigh, "number long, count_sum long, n_best long")
               .groupBy("number").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    found = stored.where("part is null").join(weighed, "number", "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256", "groups")
    return found if with_groups else found.drop("groups")
