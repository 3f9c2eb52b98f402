"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

Every text gets a 64-bit fingerprint.  Two fingerprints that differ in at most
``n`` bits agree in at least one of ``n + 1`` blocks of bits, so each fingerprint
is sent once per block to the shard of that block's value, however many there
are.  A shard that is too large for one task is split by the Hamming distance to
one of its fingerprints.  By the triangle inequality, a fingerprint can have
partners beyond the boundary only if it lies within the search radius of it; such
fingerprints are also sent, as visitors, to the shard behind the boundary.  Each
shard then searches a vantage-point tree of its own down to small leaves and
compares exactly there, so no pair within the radius is missed.  A shard returns
one link per linked fingerprint, never all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.batches import append_columns, as_bytes
from ledgerline.llm.components import connected_components
from ledgerline.session import job_folder

SEED = 42
#: Fingerprints that one shard holds on average; a shard of more than ``SPLIT_FROM`` times as many is split.
SHARD_SIZE = 20_000
SPLIT_FROM = 4
LEAF_SIZE = 256
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit number.

    A-Z are lower-cased and words are separated by ASCII white space.  A text
    with fewer words than a shingle has one shingle, all its words; a text
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at:at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits held in a signed long, instead of the text."""

    def start():
        def work(values):
            found = np.array([fingerprint(value, shingle_words) for value in as_bytes(values)], np.uint64)
            return [pa.array(found.view(np.int64))]
        return work

    return append_columns(docs, text, "fingerprint long", start, keep_input=False)


def distance(left: np.ndarray, right) -> np.ndarray:
    return np.bitwise_count(left ^ right)


def _boundary(points: np.ndarray):
    """A vantage point and a radius that leave points on both sides, or None if all points are equal."""
    for vantage in points[[0, len(points) // 2, -1]]:
        far = distance(points, vantage)
        radius = int(np.median(far))
        if radius == far.max():
            radius -= 1
        if (far <= radius).any() and (far > radius).any():
            return vantage, radius
    return None


def _halves(points: np.ndarray, vantage, radius: int, members: np.ndarray, visitors: np.ndarray, reach: int):
    """Members and visitors inside and outside the ball around ``vantage``, by the triangle inequality."""
    far, guests = distance(points[members], vantage), distance(points[visitors], vantage)
    near = far <= radius
    crossing = members[near & (far + reach > radius)]
    return ((members[near], visitors[guests <= radius + reach]),
            (members[~near], np.concatenate([crossing, visitors[guests + reach > radius]])))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    up = parent[nodes]
    while (higher := parent[up]).tobytes() != up.tobytes():
        up = higher
    parent[nodes] = up
    return up


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the sets of each pair; a set's root is its smallest position."""
    while len(left):
        left, right = _roots(parent, left), _roots(parent, right)
        apart = left != right
        left, right = left[apart], right[apart]
        parent[np.maximum(left, right)] = np.minimum(left, right)


def link_within(points: np.ndarray, members: np.ndarray, visitors: np.ndarray, reach: int) -> np.ndarray:
    """Root of each point after linking every member to the members and visitors within ``reach``."""
    parent = np.arange(len(points))
    waiting = [(members, visitors)]
    while waiting:
        members, visitors = waiting.pop()
        split = _boundary(points[members]) if len(members) > LEAF_SIZE else None
        if split is None:
            others = np.concatenate([members, visitors])
            for at in range(0, len(members), LEAF_SIZE):
                own = members[at:at + LEAF_SIZE]
                for to in range(0, len(others), 16 * LEAF_SIZE):
                    part = others[to:to + 16 * LEAF_SIZE]
                    i, j = np.nonzero(distance(points[own][:, None], points[part][None, :]) <= reach)
                    _unite(parent, own[i], part[j])
            continue
        waiting += _halves(points, *split, members, visitors, reach)
    return _roots(parent, np.arange(len(points)))


def _links_of_shard(reach: int):
    def work(shard: pa.Table) -> pa.Table:
        prints = np.sort(shard.column("fingerprint").to_numpy()[shard.column("member").to_numpy(zero_copy_only=False)])
        guests = np.setdiff1d(shard.column("fingerprint").to_numpy(), prints)
        prints = np.concatenate([prints, guests])
        everywhere = np.arange(len(prints))
        members, visitors = np.split(everywhere, [len(prints) - len(guests)])
        root = link_within(prints.view(np.uint64), members, visitors, reach)
        linked = root != everywhere
        return pa.table({"a": prints[linked], "b": prints[root[linked]]})
    return work


def deal_by_blocks(prints: DataFrame, max_bits: int, shards: int) -> DataFrame:
    """``(fingerprint, shard, member)`` with one row per fingerprint and shard that holds one of its blocks.

    The 64 bits are cut into ``max_bits + 1`` blocks, one of which any two
    fingerprints within ``max_bits`` bits have in common.
    """
    bounds = [64 * n // (max_bits + 1) for n in range(max_bits + 2)]
    places = [F.pmod(F.xxhash64(F.lit(low), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)),
                     F.lit(shards)) for low, high in zip(bounds, bounds[1:])]
    return prints.select("fingerprint", F.explode(F.array_distinct(F.array(*places))).alias("shard"),
                         F.lit(True).alias("member"))


def _boundaries(rows: DataFrame, large: DataFrame) -> DataFrame:
    """``(shard, vantage, radius)``: the distance from the vantage point that parts each large shard most evenly."""
    by_distance = (rows.where("member").join(large, "shard")
                   .groupBy("shard", "vantage", F.expr("bit_count(fingerprint ^ vantage)").alias("radius"))
                   .agg(F.count("*").alias("n")))
    shard = Window.partitionBy("shard")
    uneven = F.abs(2 * F.sum("n").over(shard.orderBy("radius")) - F.sum("n").over(shard))
    return (by_distance.withColumn("uneven", uneven).withColumn("last", F.max("radius").over(shard))
            .where("radius < last").groupBy("shard", "vantage").agg(F.min_by("radius", F.struct("uneven", "radius")).alias("radius")))


def split_large_shards(rows: DataFrame, reach: int) -> DataFrame:
    """``rows(fingerprint, shard, member)`` with every large shard split at distances from vantage points.

    Each pass halves the large shards, about, and writes only their rows anew.
    """
    spark, settled = rows.sparkSession, []
    while True:
        large = (rows.where("member").groupBy("shard").agg(F.count("*").alias("n"), F.min("fingerprint").alias("vantage"))
                 .where(F.col("n") > SPLIT_FROM * SHARD_SIZE).drop("n"))
        folder = job_folder(spark, "shard-boundaries")
        _boundaries(rows, large).write.parquet(folder)
        boundaries = spark.read.parquet(folder)
        if boundaries.isEmpty():
            break
        settled.append(rows.join(boundaries, "shard", "left_anti").select("fingerprint", "shard", "member"))
        far = F.expr("bit_count(fingerprint ^ vantage)")
        inside = far <= F.col("radius") + F.when(F.col("member"), 0).otherwise(reach)
        halves = F.array(
            F.when(inside, F.struct(F.xxhash64("shard", F.lit("inside")).alias("shard"), F.col("member"))),
            F.when(far + reach > F.col("radius"), F.struct(F.xxhash64("shard", F.lit("outside")).alias("shard"),
                                                           (F.col("member") & (far > F.col("radius"))).alias("member"))))
        folder = job_folder(spark, "split-shards")
        (rows.join(boundaries, "shard").select("fingerprint", F.explode(F.array_compact(halves)).alias("half"))
         .select("fingerprint", "half.*").write.parquet(folder))
        rows = spark.read.parquet(folder)
    for part in settled:
        rows = rows.unionByName(part)
    return rows


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits; ``prints`` has one row for each."""
    shards = max(1, -(-(max_bits + 1) * prints.count() // SHARD_SIZE))
    dealt = split_large_shards(deal_by_blocks(prints, max_bits, shards), max_bits)
    return dealt.groupBy("shard").applyInArrow(_links_of_shard(max_bits), "a long, b long")


def _grouped(classes: DataFrame, max_bits: int) -> DataFrame:
    """``classes(fingerprint, first)`` with ``component``, a fingerprint that names the group."""
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    return (classes.join(groups, classes.fingerprint == groups.node, "left")
            .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached over links of at most ``max_bits`` differing
    bits.  Ids may be of any type that has an order.  Null and empty texts have
    fingerprint 0 and link like any other; rows without an id keep their
    fingerprint and get no group; repeated rows are returned as often as they
    come.  Equal fingerprints are merged before the search, so a group of copies
    of any size costs one row there.
    """
    spark = docs.sparkSession
    folder = job_folder(spark, "fingerprints")
    add_fingerprints(docs.select(id_column, text), text, shingle_words) \
        .write.parquet(f"{folder}/documents")
    prints = spark.read.parquet(f"{folder}/documents")
    (prints.where(F.col(id_column).isNotNull()).groupBy("fingerprint").agg(F.min(id_column).alias("first"))
     .write.parquet(f"{folder}/classes"))
    _grouped(spark.read.parquet(f"{folder}/classes"), max_bits).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    named = (groups.join(groups.groupBy("component").agg(F.min("first").alias("component_id")), "component")
             .select("fingerprint", "component_id"))
    return (prints.join(named, "fingerprint", "left")
            .select(id_column, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col(id_column).isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_bits: int = 2) -> DataFrame:
    """``docs`` without near duplicates: each group leaves one row, that of the smallest id.

    Groups are made of texts, not of ids: different texts that share an id, or
    have none, are documents of their own.  A row without an id stays only if
    no row of its group has one.  Ids may be of any type that has an order.  All
    columns pass through.
    """
    folder = job_folder(docs.sparkSession, "fingerprints")
    version = "__version"
    marked = docs.withColumn(version, F.xxhash64(text))
    first = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), F.col(version).alias("version"))
    (add_fingerprints(marked.select(first.alias("first"), text), text, shingle_words)
     .groupBy("fingerprint").agg(F.min("first").alias("first")).write.parquet(folder))
    kept = (_grouped(docs.sparkSession.read.parquet(folder), max_bits)
            .groupBy("component").agg(F.min("first").alias("first")).select("first.id", "first.version"))
    same = marked[id_column].eqNullSafe(kept["id"]) & (marked[version] == kept["version"])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_column, version]).select(*docs.columns)
