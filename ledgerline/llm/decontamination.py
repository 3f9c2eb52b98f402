"""Benchmark passages in documents, by a prefix-filtered set join.

A document can only contain a window of benchmark words if it contains every
shingle of it, the rarest included.  The shingles of the benchmark are therefore
ordered by their number of occurrences in the documents, and each window is
looked up by its rarest shingle alone.  A hit gives one possible start; positions
outside the document are dismissed, and the rest is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import append_columns, as_bytes
from ledgerline.session import job_folder

WINDOW_WORDS = 10
#: Benchmark words that are held in a task at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 1_000_000
#: Letters (A-Z lower-cased), digits and all bytes beyond ASCII are kept; the rest becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def shingles(words, size: int):
    """Runs of two words, or the words themselves for windows of one word."""
    return zip(words, words[1:]) if size == 2 else words


def windows_of(words: list[bytes], size: int) -> Iterator[tuple[bytes, ...]]:
    """All runs of ``size`` words; fewer words form one window, none form no window."""
    for at in range(max(1, len(words) - size + 1) if words else 0):
        yield tuple(words[at:at + size])


def _blocks(benchmark: DataFrame, size: int):
    """Windows with the ids of their items, in blocks of bounded size."""
    block, held = defaultdict(set), 0
    for item, text in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        words = words_of(text.encode())
        for window in windows_of(words, size):
            block[window].add(None if item is None else str(item))
        held += len(words)
        if held > WORDS_PER_PASS:
            yield dict(block)
            block, held = defaultdict(set), 0
    yield dict(block)


def _occurrences(docs: DataFrame, text: str, wanted: set) -> dict:
    """Occurrences of the wanted shingles over all documents, keyed by shingle."""
    numbers = {shingle: at for at, shingle in enumerate(sorted(wanted, key=repr))}
    sizes = sorted({2 if isinstance(shingle, tuple) else 1 for shingle in wanted})

    def count(batches):
        seen = Counter()
        for batch in batches:
            for value in as_bytes(batch.column(0)):
                words = words_of(value)
                for size in sizes:
                    seen.update(filter(numbers.__contains__, shingles(words, size)))
        yield pa.RecordBatch.from_arrays([pa.array([numbers[s] for s in seen], pa.int64()),
                                          pa.array(list(seen.values()), pa.int64())], ["shingle", "n"])

    counted = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    totals = dict(counted.toArrow().to_pandas().itertuples(index=False))
    return {shingle: totals.get(number, 0) for shingle, number in numbers.items()}


def prefix_index(windows: dict, occurrences: dict) -> dict:
    """Rarest shingle -> ``(its offset, window, items)`` of the windows that it stands for."""
    index = defaultdict(list)
    for window, items in windows.items():
        offsets = list(enumerate(shingles(window, min(2, len(window)))))
        offset, rarest = min(offsets, key=lambda pair: (occurrences[pair[1]], pair[0]))
        index[rarest].append((offset, list(window), items))
    return dict(index)


def contained(words: list[bytes], index: dict, sizes: list[int]) -> tuple[list[int], list[str]]:
    """Positions of the words inside any window, and the items whose windows occur."""
    hit, found = set(), set()
    for size in sizes:
        for at, shingle in enumerate(shingles(words, size)):
            if shingle in index:
                for offset, window, items in index[shingle]:
                    start = at - offset
                    if 0 <= start <= len(words) - len(window) and words[start:start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        found |= items
    return sorted(hit), sorted(item for item in found if item is not None)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages of each text.

    Adds ``n_words``, ``hit_words`` (positions of the words inside a window of
    ``benchmark(item_id, text)``) and ``hit_items`` (ids of the items with such
    windows, as sorted strings).  Null and wordless texts hit nothing and are hit by nothing;
    items without an id hit words but are not listed; repeated rows are all returned.
    """
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    found = docs.drop("n_words").withColumns({"hit_words": none[0], "hit_items": none[1]})
    for number, windows in enumerate(_blocks(benchmark, window_words)):
        if number:
            folder = job_folder(docs.sparkSession, "benchmark-pass")
            found.write.parquet(folder)
            found = docs.sparkSession.read.parquet(folder)
        wanted = {shingle for window in windows for shingle in shingles(window, min(2, len(window)))}
        index = prefix_index(windows, _occurrences(docs, text, wanted) if wanted else {})
        sizes = sorted({min(2, len(window)) for window in windows})
        shared = docs.sparkSession.sparkContext.broadcast((index, sizes))

        def start(shared=shared):
            def work(values):
                texts = [words_of(value) for value in as_bytes(values)]
                hits, items = zip(*[contained(words, *shared.value) for words in texts]) if texts else ((), ())
                return [[len(words) for words in texts], list(hits), list(items)]
            return work

        found = (append_columns(found, text, "n_words long, __hits array<int>, __items array<string>", start)
                 .withColumns({"hit_words": F.array_union("hit_words", "__hits"),
                               "hit_items": F.array_sort(F.array_union("hit_items", "__items"))})
                 .drop("__hits", "__items"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text contains no window of the benchmark, with their columns."""
    kept = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return find_benchmark_words(kept, benchmark, "text", window_words).where("size(hit_words) = 0").select("row.*")
