"""Find benchmark passages in documents, by winnowed fingerprints.

Of the hashes of all runs of ``GRAM`` words, winnowing keeps the smallest in every stretch of
neighbouring runs.  The choice depends on those words alone, so two texts that share a span as
long as such a stretch keep the same hash inside it: a document and a benchmark item that share
a whole window always share a fingerprint.  Each shared fingerprint is then extended: the
windows around it are compared as a whole.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.words import Words, alphanumeric_table, chunks
from clickrank.sources.storage import TableStore

#: Words in a window; an item of fewer is one window by itself.
WINDOW = 10

#: Words in a fingerprint.
GRAM = 5

#: Characters of benchmark text that are looked up together; more are taken in turns.
BLOCK_CHARS = 20_000_000


def winnowed(hashes: np.ndarray, group: np.ndarray, stretch: int) -> np.ndarray:
    """Places of the smallest hash in every ``stretch`` neighbouring hashes of one group.

    A group with fewer hashes keeps the smallest of them all.  Of equal hashes the last counts.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(first, len(hashes)))
    begin = np.repeat(first, size)
    last = np.minimum(begin + np.repeat(size, size), np.arange(len(hashes)) + stretch) - 1
    best = last.copy()
    for step in range(1, stretch):
        other = np.maximum(last - step, begin)
        best = np.where((hashes[other] < hashes[best]) & (last - step >= np.arange(len(hashes))), other, best)
    whole = (np.arange(len(hashes)) + stretch <= begin + np.repeat(size, size)) | (np.arange(len(hashes)) == begin)
    return np.unique(best[whole])


class _Items:
    """Windows and fingerprints of a block of benchmark items, sorted for look-up."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        words = Words(pa.array(texts, pa.string()), alphanumeric_table(), lower=True)
        hashes, owner = words.hashes(), words.text_of_word()
        starts, windows = words.windows(hashes, window)
        grams = words.windows(hashes, GRAM)
        kept = winnowed(grams[1], owner[grams[0]], window - GRAM + 1)
        self.fingerprints = np.unique(grams[1][kept])
        self.ids = sorted({i for i in ids if i is not None})
        number = {name: k for k, name in enumerate(self.ids)}
        numbers = np.array([number.get(i, -1) for i in ids], np.int64)
        self.by_width = {window: _sorted(windows, numbers[owner[starts]])}
        for width in range(1, window):
            short = np.flatnonzero(words.counts == width)
            if len(short):
                self.by_width[width] = _sorted(words.whole_text_hashes(hashes)[short], numbers[short])


def _sorted(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct windows, where the items of each begin, and these items."""
    order = np.lexsort((items, windows))
    known, first = np.unique(windows[order], return_index=True)
    return known, np.append(first, len(order)), items[order]


def _look_up(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` that are in the sorted ``known``, and where they are there."""
    if not len(known) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    found = np.flatnonzero(known[at] == values)
    return found, at[found]


def _hits(items: Broadcast, window: int, carry: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = items.value
        for batch in chunks(batches):
            words = Words(batch.column("text"), alphanumeric_table(), lower=True)
            hashes, owner = words.hashes(), words.text_of_word()
            n = len(hashes)
            grams = words.windows(hashes, GRAM)
            kept = winnowed(grams[1], owner[grams[0]], window - GRAM + 1)
            shared = grams[0][kept][_look_up(grams[1][kept], block.fingerprints)[0]]
            near = np.zeros(n + 1, np.int64)  # windows that hold a shared fingerprint
            np.add.at(near, np.maximum(shared - (window - GRAM), 0), 1)
            np.add.at(near, shared + 1, -1)
            near = np.cumsum(near)[:n] > 0
            cover, texts, found = np.zeros(n + 1, np.int64), [], []
            for width, (known, first, owners) in block.by_width.items():
                starts, windows = words.windows(hashes, width)
                if width == window:
                    starts, windows = starts[near[starts]], windows[near[starts]]
                hit, at = _look_up(windows, known)
                np.add.at(cover, starts[hit], 1)
                np.add.at(cover, starts[hit] + width, -1)
                count = first[at + 1] - first[at]
                texts.append(np.repeat(owner[starts[hit]], count))
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                found.append(owners[np.repeat(first[at], count) + step])
            yield _rows(batch, words, owner, np.flatnonzero(np.cumsum(cover)[:n] > 0), np.concatenate(texts), np.concatenate(found), block.ids, carry)

    return run


def _rows(batch, words, owner, hit, texts, found, ids, carry) -> pa.RecordBatch:
    size = len(ids) + 1
    pairs = np.unique(texts * size + found + 1)  # text and item in one number; item 0 has no id
    pairs = pairs[pairs % size > 0]

    def lists(text, values):
        return pa.ListArray.from_arrays(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32), values)

    return pa.record_batch({name: batch.column(name) for name in carry} | {
        "n_words": words.counts.astype(np.int64),
        "new_hit_words": lists(owner[hit], pa.array((hit - words.first[owner[hit]]).astype(np.int32))),
        "new_items": lists(pairs // size, pa.array(ids, pa.string()).take(pa.array(pairs % size - 1))),
    })


def _blocks(benchmark: DataFrame, window: int) -> Iterator[_Items]:
    ids, texts, chars = [], [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(item)
        texts.append(text)
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield _Items(ids, texts, window)
            ids, texts, chars = [], [], 0
    yield _Items(ids, texts, window)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns of each document with ``n_words, hit_words, items``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
    document word is hit when it lies in ``window`` words that also stand together in a
    benchmark item (columns ``item_id``, ``text``); an item of fewer words counts whole.
    ``hit_words`` are the numbers of these words in order, from 0, and ``items`` the ids of
    the items, as strings.

    The benchmark is the query side: it is taken in blocks of bounded size, each sent to all
    tasks, so documents are read where they lie and are never shuffled.

    Null and empty texts have no words and no hits.  Hits of items without an id count, but
    name no item; items that repeat an id are one item.  Repeated documents are judged each
    for itself.  ``carry`` must not name a result column; other columns are ignored.
    """
    if window < GRAM or {"n_words", "hit_words", "items"} & set(carry):
        raise ValueError("the window is shorter than a fingerprint, or a carried column is named like a result")
    spark, store = documents.sparkSession, TableStore(documents.sparkSession)
    state = documents.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys([*carry, "text"]))
    blocks = _blocks(benchmark, window)
    items, turn = next(blocks), 0
    while items is not None:
        following = next(blocks, None)
        held = [c for c in state.columns if following is not None or c != "text" or c in carry]
        kinds = [f"`{c}` {state.schema[c].dataType.simpleString()}" for c in held]
        state = state.mapInArrow(
            _hits(spark.sparkContext.broadcast(items), window, held),
            ", ".join([*kinds, "n_words long", "new_hit_words array<int>", "new_items array<string>"]),
        )
        for name in ("hit_words", "items"):
            new = F.col(f"new_{name}")
            state = state.withColumn(name, F.array_sort(F.array_union(name, new)) if turn else new).drop(f"new_{name}")
        if following is not None:
            state = store.put(f"turn_{turn}", state.drop("n_words"))
        items, turn = following, turn + 1
    return state.select(*carry, "n_words", "hit_words", "items")
