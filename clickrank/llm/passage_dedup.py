"""Remove passages that already occurred earlier in the corpus.

Two texts share a passage when they share a run of ``window`` words.  Comparing every
run with every other is too much, so runs are found in two steps:

1. Anchors.  Places are taken only where their number modulo 13 is 0, 1, 3 or 9.  These
   four residues are a difference cover: their differences give every residue, so for
   any two places some step of at most 12 words takes both to anchor places.  Two equal
   runs of 20 words therefore share an anchor, a run of 8 words at such places.  Anchors
   that occur once are done with.
2. Extension.  Each repeated anchor is extended to all runs of ``window`` words around
   it, and these runs are compared as a whole: the earliest one stays, words covered by
   any later one go.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.repeats import with_first
from clickrank.llm.words import Words, as_signed, chunks, separator_table
from clickrank.sources.storage import TableStore

#: A perfect difference cover: its differences modulo the period give every residue.
PERIOD = 13
COVER = (0, 1, 3, 9)

#: Words in the shortest passage that counts as repeated.
WINDOW = 20


def _anchors(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    at_anchor = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"), separator_table())
            places = words.place_in_text()
            starts, hashes = words.windows(words.hashes(), window - PERIOD + 1)
            long_enough = words.counts[words.text_of_word()[starts]] >= window
            use = at_anchor[places[starts] % PERIOD] & long_enough
            starts, hashes = starts[use], hashes[use]
            yield pa.record_batch({
                "anchor": as_signed(hashes),
                "doc_id": batch.column("doc_id").take(pa.array(words.text_of_word()[starts])),
                "place": places[starts].astype(np.int32),
            })

    return run


def _places(batch: pa.RecordBatch, words: Words) -> np.ndarray:
    """Word numbers in the chunk of the places listed per text; places past its end go."""
    lists = batch.column("places")
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    places = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    inside = places < words.counts[text]
    return words.first[text[inside]] + places[inside]


def _covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """True for each of ``size`` items within ``width`` items from any start."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(np.minimum(starts + width, size), minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _windows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    reach = PERIOD  # a window holds an anchor that starts at its first word or up to 12 words later

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"), separator_table())
            size = len(words.starts)
            backwards = _covered(size - 1 - _places(batch, words), reach, size)[::-1]
            starts, hashes = words.windows(words.hashes(), window)
            use = backwards[starts]
            starts, hashes = starts[use], hashes[use]
            yield pa.record_batch({
                "passage": as_signed(hashes),
                "doc_id": batch.column("doc_id").take(pa.array(words.text_of_word()[starts])),
                "place": words.place_in_text()[starts].astype(np.int32),
            })

    return run


def _without(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = Words(batch.column("text"), separator_table())
            size, text = len(words.starts), words.text_of_word()
            kept = ~_covered(_places(batch, words), window, size)
            starts, ends, owner = words.starts[kept], words.ends[kept], text[kept]
            last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
            data = np.append(words.data, np.uint8(32))
            data[ends[~last]] = 32
            stays = np.zeros(len(data) + 1, np.int8)
            stays[starts] = 1
            stays[ends + ~last] -= 1
            stays = np.cumsum(stays, dtype=np.int8)[: len(data)].astype(bool)
            offsets = np.concatenate([[0], np.cumsum(stays)])[words.offsets]
            texts = pa.LargeStringArray.from_buffers(
                len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])
            )
            n_kept = np.bincount(owner, minlength=len(words.counts))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": words.counts.astype(np.int64),
                "n_removed": (words.counts - n_kept).astype(np.int64),
                "text": texts.cast(pa.string()),
            })

    return run


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` with repeated passages taken out.

    Words are separated by white space and compared as they are.  A word goes when it
    lies in a run of ``window`` words that also starts earlier: in a document with a
    smaller ``doc_id``, or before it in the same one.  What is left is joined by single
    spaces.  All runs are judged on the texts as given.

    A null or empty text has no words and gives an empty text.  Rows without a ``doc_id``
    are left whole.  Rows that repeat a ``doc_id`` count as one document and each get the
    result; if their texts differ, places found in one of them go from all.  Other columns
    are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"a passage has {PERIOD} words at least")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = with_first(named.mapInArrow(_anchors(window), "anchor long, doc_id long, place int"), "anchor", ["doc_id", "place"])
    around = TableStore(documents.sparkSession).put("around", anchors.groupBy("doc_id").agg(F.collect_set("place").alias("places")))

    def with_places(places: DataFrame) -> DataFrame:
        """All texts with the places of each; both uses share one shuffle of the texts."""
        return texts.join(places, "doc_id", "left").withColumn("places", F.coalesce("places", F.array().cast("array<int>")))

    windows = with_places(around).mapInArrow(_windows(window), "passage long, doc_id long, place int")
    later = with_first(windows, "passage", ["doc_id", "place"]).where("struct(doc_id, place) > first")
    gone = later.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return with_places(gone).mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, text string")
