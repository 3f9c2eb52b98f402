"""Exact removal of repeated passages with suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts
earlier.  Comparing all suffixes of a corpus in one array is impossible, so equal
strings are first brought together.  Every string has an anchor, the run of
bytes in it with the smallest hash; equal strings have equal anchors at the same
place.  Only text around anchors that occur more than once can repeat.  It is
dealt to shards by anchor.  Each shard sorts its strings in a suffix array
(Larsson-Sadakane refinement), takes common prefixes of neighbours (Kasai) and
keeps the earliest of equal strings.  A very frequent anchor has several shards;
the strings they leave open are merged by binary search among their sorted digests.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import append_columns, as_bytes
from ledgerline.session import job_folder

LENGTH = 100
ANCHOR_BYTES = 24
#: Bytes of one text looked at in one go, places of one anchor in one shard, and anchors per shard on average.
CHUNK, SHARD_COPIES, SHARD_ANCHORS = 1 << 20, 10_000, 10_000
RUNS = "doc long, version long, first long, last long"
FOUND = f"{RUNS}, digest binary"


def anchors(text: bytes, length: int = LENGTH) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, first and last start of each run of strings that share an anchor, in chunks of the text."""
    reach = length - ANCHOR_BYTES + 1
    for at in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text, np.uint8, min(CHUNK + length - 1, len(text) - at), at)
        word = data.astype(np.uint64)
        for width in (1, 2, 4):
            word = word[:-width] | word[width:] << np.uint64(8 * width)
        size = len(data) - ANCHOR_BYTES + 1
        code = np.zeros(size, np.uint64)
        for offset in range(0, ANCHOR_BYTES, 8):
            code = (code ^ word[offset:offset + size]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        # the place in the low bits makes the leftmost of equal hashes the smallest
        low = np.uint64(21)
        best, width = code >> low << low | np.arange(size, dtype=np.uint64), 1
        while 2 * width <= reach:
            best, width = np.minimum(best[:-width], best[width:]), 2 * width
        best = np.minimum(best[:len(best) - (reach - width)], best[reach - width:])
        place = (best & np.uint64((1 << 21) - 1)).astype(np.int64)
        heads = np.flatnonzero(np.diff(place, prepend=-1))
        yield code[place[heads]].view(np.int64), at + heads, at + np.append(heads[1:], len(place)) - 1


def refine(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each position, equal for equal strings (Larsson-Sadakane).

    Ranks of 8 bytes are refined to 16, 32 and so on; positions that are alone
    in their rank are settled and sorted no more.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    word = padded.astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] << np.uint64(8 * width) | word[width:]
    rank = np.zeros(len(padded), np.int64)
    everywhere = np.arange(len(data))
    shared = _rerank(rank, everywhere, word[:len(data)], np.zeros(len(data), np.int64))
    done = 8
    while done < length and len(shared):
        step = min(done, length - done)
        key = rank[shared] * len(padded) + rank[shared + step]
        shared = _rerank(rank, shared, key, rank[shared])
        done += step
    return rank[:len(data)]


def _rerank(rank: np.ndarray, where: np.ndarray, key: np.ndarray, base: np.ndarray) -> np.ndarray:
    """Give the positions ``where`` new ranks by ``key`` within their old rank ``base``; return those still tied."""
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    old = base[order]
    starts = np.append(True, old[1:] != old[:-1])
    index = np.arange(len(order))
    first_of_old = np.maximum.accumulate(np.where(starts, index, 0))
    first_of_new = np.maximum.accumulate(np.where(new, index, 0))
    rank[where[order]] = old + (first_of_new - first_of_old)
    alone = new & np.append(new[1:], True)
    return where[order[~alone]]


def common_prefixes(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Bytes that each string of a sorted list shares with the one before it, up to ``length`` (Kasai).

    Taken in text order: if both strings moved on by one byte, they share one byte less at least.
    """
    shared = np.zeros(len(order), np.int64)
    previous = np.append(-1, order[:-1])
    last, other, size = -2, -2, 0
    for at in np.argsort(order, kind="stable").tolist():
        here, there = int(order[at]), int(previous[at])
        size = max(size - 1, 0) if here == last + 1 and there == other + 1 else 0
        if there >= 0:
            if data[here + size:here + length] == data[there + size:there + length]:
                size = length
            else:
                while size < length and data[here + size] == data[there + size]:
                    size += 1
            shared[at] = size
        last, other = here, there
    return shared


def _repeats_in_shard(length: int):
    """Runs of repeated strings in a shard, and the strings that other shards of a split anchor may repeat."""

    def work(packets: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        parts = [pickle.loads(expand(packet)) for packet in packets.column("packet").to_pylist()]
        columns = [list(chain.from_iterable(column)) for column in zip(*parts)]
        doc, version, first, split = map(np.array, columns[:4])
        order = np.lexsort((first, version, doc))
        # the same place of the same text comes twice if its row does, and does not repeat itself
        fresh = np.zeros(len(order), bool)
        fresh[:1] = True
        for column in (doc, version, first):
            fresh[1:] |= column[order[1:]] != column[order[:-1]]
        order = order[fresh]
        doc, version, first, split = doc[order], version[order], first[order], split[order]
        texts = [columns[4][at] for at in order.tolist()]
        known, owner = {}, np.zeros(len(texts), np.int64)
        for number, text in enumerate(texts):  # equal surroundings are sorted once
            owner[number] = known.setdefault(text, number)
        heads = np.flatnonzero(owner == np.arange(len(texts)))
        begins = np.cumsum([0] + [len(texts[head]) for head in heads])
        data = b"".join(texts[head] for head in heads)
        counts = np.diff(begins) - length + 1
        which = np.repeat(np.arange(len(heads)), counts)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = begins[which] + offset
        rank = refine(np.frombuffer(data, np.uint8), length)[starts]
        # earliest first among equal strings; a string at the same place of the same text is the same one
        place = np.lexsort((first[heads[which]] + offset, version[heads[which]], doc[heads[which]], rank))
        tied = np.append(False, rank[place][1:] == rank[place][:-1]) if len(place) else np.zeros(0, bool)
        either = tied | np.append(tied[1:], False)
        repeated = np.zeros(len(starts), bool)
        candidates = place[either]
        repeated[candidates] = common_prefixes(data, starts[candidates], length) >= length
        text_of = heads[which]
        begin = repeated & ((offset == 0) | ~np.append(False, repeated[:-1]))
        end = repeated & ((offset == counts[which] - 1) | ~np.append(repeated[1:], False))
        again = np.flatnonzero(owner != np.arange(len(texts)))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) - length
        asked = np.flatnonzero(~repeated & split[text_of])
        place = np.concatenate([text_of[begin], again, text_of[asked]])
        from_start = np.concatenate([first[text_of[begin]] + offset[begin], first[again], first[text_of[asked]] + offset[asked]])
        to_start = np.concatenate([first[text_of[end]] + offset[end], first[again] + sizes[again], from_start[len(from_start) - len(asked):]])
        digests = [None] * (len(place) - len(asked)) + [
            xxhash.xxh3_128_digest(data[at:at + length]) for at in starts[asked].tolist()]
        return pa.table({"doc": doc[place], "version": version[place], "first": from_start, "last": to_start,
                         "digest": pa.array(digests, pa.binary())})
    return work


def merge_open(found: pa.Table) -> pa.Table:
    """Settled runs, and of the open strings those that another shard has earlier, united where they touch."""
    digests = found.column("digest").combine_chunks()
    settled = found.filter(digests.is_null())
    asked = found.filter(digests.is_valid())
    if asked.num_rows:
        asked = asked.sort_by([(name, "ascending") for name in ("digest", "doc", "version", "first")])
        halves = np.frombuffer(b"".join(asked.column("digest").to_pylist()), ">u8").reshape(-1, 2)
        runs = np.flatnonzero(np.append(True, (halves[1:] != halves[:-1]).any(axis=1)))
        head = runs[np.searchsorted(runs, np.arange(len(halves)), side="right") - 1]
        asked = asked.filter(pa.array(head != np.arange(len(halves))))
    return unite(pa.concat_tables([settled, asked]).drop_columns(["digest"]))


def unite(runs: pa.Table) -> pa.Table:
    """The same starts in as few runs as possible."""
    if not runs.num_rows:
        return runs
    runs = runs.sort_by([(name, "ascending") for name in ("doc", "version", "first")])
    doc, version, first, last = (column.to_numpy() for column in runs.columns)
    # texts are laid out one after the other, so that no run reaches into the next text
    text = np.cumsum(np.append(False, (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]))) * (int(last.max()) + 2)
    reach = np.maximum.accumulate(text + last)
    heads = np.flatnonzero(np.append(True, (text + first)[1:] > reach[:-1] + 1))
    ends = np.append(heads[1:], len(doc)) - 1
    return pa.table({"doc": doc[heads], "version": version[heads], "first": first[heads], "last": (reach - text)[ends]})


def _keys(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Texts with their id and a checksum that tells different texts under one id apart."""
    return docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(text).alias("version"),
                       F.col(text).alias("text"))


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Starts of all strings that start earlier too, as runs ``(doc, version, first, last)``."""
    spark = docs.sparkSession
    texts = _keys(docs, id_column, text)

    def list_anchors(batches):
        for batch in batches:
            docs_of = batch.column(0).to_numpy()
            for number, value in enumerate(as_bytes(batch.column(1))):
                for hashes, _, _ in anchors(value, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes), pa.array(np.full(len(hashes), docs_of[number]))], ["anchor", "doc"])

    folder = job_folder(spark, "anchors")
    # listed twice, for the count and for the join: that takes less than keeping the list on disk
    listed = texts.where("doc is not null").select("doc", "text").mapInArrow(list_anchors, "anchor long, doc long")
    counted = listed.groupBy("anchor").agg(F.count("*").alias("copies")).where("copies > 1")
    (listed.join(counted, "anchor").groupBy("doc")
     .agg(F.collect_set(F.struct("anchor", "copies")).alias("shared")).write.parquet(folder))
    shared = spark.read.parquet(folder)
    total = shared.agg(F.coalesce(F.sum(F.size("shared")), F.lit(0))).first()[0]
    shards = max(1, -(-total // SHARD_ANCHORS))

    def deal(batches):
        squeeze = zstandard.ZstdCompressor().compress  # neighbouring texts overlap
        current, dealt_versions = None, set()
        for batch in batches:
            packets = defaultdict(lambda: ([], [], [], [], []))
            for doc, version, value, pairs in zip(batch.column("doc").to_pylist(), batch.column("version").to_pylist(),
                                                  as_bytes(batch.column("text")), batch.column("shared").to_pylist()):
                if doc != current:
                    current, dealt_versions = doc, set()
                if version in dealt_versions:  # a repeated row; those that are not neighbours meet in their shards
                    continue
                dealt_versions.add(version)
                copies = {pair["anchor"]: pair["copies"] for pair in pairs}
                for hashes, begins, ends in anchors(value, length):
                    for anchor, begin, end in zip(hashes.tolist(), begins.tolist(), ends.tolist()):
                        if anchor in copies:
                            parts = -(-copies[anchor] // SHARD_COPIES)
                            packet = packets[(anchor + (doc ^ version) % parts * 0x9E3779B1) % shards]
                            for column, item in zip(packet, (doc, version, begin, parts > 1, value[begin:end + length])):
                                column.append(item)
            yield pa.RecordBatch.from_arrays([pa.array(list(packets), pa.int64()),
                                              pa.array([squeeze(pickle.dumps(packet)) for packet in packets.values()], pa.binary())], ["shard", "packet"])

    dealt = texts.join(shared, "doc").mapInArrow(deal, "shard long, packet binary")
    found = dealt.groupBy("shard").applyInArrow(_repeats_in_shard(length), FOUND)
    merge_key = F.pmod(F.when(F.col("digest").isNull(), F.xxhash64("doc")).otherwise(F.xxhash64("digest")), F.lit(shards))
    return found.withColumn("part", merge_key).groupBy("part").applyInArrow(
        lambda part: merge_open(part.drop_columns(["part"])), RUNS)


def cut_runs(text: bytes, runs: list[tuple[int, int]], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, number of gaps, and what is left after removing the strings that start in ``runs``."""
    kept, at, removed, gaps = [], 0, 0, 0
    for first, last in sorted(runs):
        end = last + length
        if first > at or not gaps:
            kept.append(text[at:first])
            gaps += 1
            removed += end - first
        else:
            removed += max(end - at, 0)
        at = max(at, end)
    return removed, gaps, b"".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH,
                   with_bytes: bool = False) -> DataFrame:
    """What is left of every row of ``docs`` without the strings that came earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one.  Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (gaps) and
    ``kept_sha256``, and with ``with_bytes`` the remaining bytes as ``kept``.  Null
    texts are empty.  Rows without an id lose nothing and make nothing a repeat.
    Rows with equal id and text are one document: they lose the same bytes, none to each other.
    """
    runs = (repeated_runs(docs, id_column, text, length).groupBy("doc")
            .agg(F.collect_list(F.struct("version", "first", "last")).alias("runs")))
    # both joins of the texts are on the id, so that the texts are shuffled once
    joined = _keys(docs, id_column, text).join(runs, "doc", "left")

    def start():
        def work(values):
            texts = as_bytes(values.field("text"))
            cut = [cut_runs(text, [(run["first"], run["last"]) for run in runs or () if run["version"] == version], length)
                   for text, version, runs in zip(texts, values.field("version").to_pylist(),
                                                  values.field("runs").to_pylist())]
            made = [[len(value) for value in texts], [c[0] for c in cut], [c[1] for c in cut],
                    [hashlib.sha256(c[2]).hexdigest() for c in cut]]
            return made + [[c[2] for c in cut]] * with_bytes
        return work

    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes
    return append_columns(joined.select(F.col("doc").cast(docs.schema[id_column].dataType).alias(id_column),
                                        F.struct("text", "version", "runs").alias("input")), "input", fields, start, keep_input=False)
