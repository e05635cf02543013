"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period: words that many places apart are equal.  A run that
holds four periods covers four neighbouring multiples of its period, whose words are all equal.
So for each period only the multiples of that period are looked at, about n ln n places for
n words, and only where four in a row agree is the run measured.

Measuring asks how far the words from two places on agree.  For that, suffixes are sorted only at
places that a difference cover picks, about a fifth of all: two places reach such sorted places
together after fewer than 31 words, which are compared one by one.  From there the answer is
a minimum over neighbours in sorted order, taken from a sparse table.  The same structure over
the words in reverse gives the way back.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.llm.words import Words, chunks, separator_table

#: A perfect difference cover: its differences modulo the period give every residue.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

#: Shortest run in words, and in periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4


def _steps() -> np.ndarray:
    """For residues a and b, the fewest words after which both places are in the cover."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    a, b, step = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
    return np.argmax(inside[a + step] & inside[b + step], axis=2)


class CommonPrefixes:
    """How many items agree from two places of ``items`` on.

    No item is 0 and the last one is unlike all others, so that agreement ends before the end.
    """

    def __init__(self, items: np.ndarray):
        size = len(items)
        self.items = np.concatenate([items, np.zeros(2 * PERIOD, items.dtype)])
        self.steps = _steps()
        places = np.flatnonzero(np.isin(np.arange(size) % PERIOD, COVER))
        number = np.full(size + PERIOD, len(places))  # of each sampled place; those past the end share one
        number[places] = np.arange(len(places))
        # Ranks by the first 31 items, then by twice as many each time, until all differ.
        _, rank = np.unique(self._heads(places), return_inverse=True)
        ranks, width = [np.append(rank + 1, 0)], PERIOD
        while ranks[-1].max() < len(places):
            ahead = ranks[-1][number[np.minimum(places + width, size)]]
            _, rank = np.unique(ranks[-1][:-1] * (len(places) + 1) + ahead, return_inverse=True)
            ranks.append(np.append(rank + 1, 0))
            width *= 2
        order = np.argsort(ranks[-1][:-1])
        self.rank = np.zeros(size + PERIOD, np.int64)
        self.rank[places[order]] = np.arange(len(order))
        # Agreement of neighbours in that order: whole ranked stretches first, then the last items.
        left, right = places[order[:-1]], places[order[1:]]
        ahead = np.zeros(len(left), np.int64)
        for rank in reversed(ranks):
            width_here = np.where(rank[number[np.minimum(left + ahead, size)]] == rank[number[np.minimum(right + ahead, size)]], width, 0)
            ahead += width_here
            width //= 2
        ahead += self._compare(left + ahead, right + ahead, np.full(len(left), PERIOD))
        self.least = [ahead]
        while 2 ** len(self.least) <= len(ahead):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _heads(self, places: np.ndarray) -> np.ndarray:
        """The first 31 items from each place on, as bytes that sort like the items."""
        heads = np.lib.stride_tricks.sliding_window_view(self.items, PERIOD)[places].astype(">u4")
        return heads.view(f"S{4 * PERIOD}").ravel()

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Items that agree from a and b on, ``limit`` at most and 31 in any case."""
        same, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for step in range(PERIOD):
            going = going[limit[going] > step]
            going = going[self.items[a[going] + step] == self.items[b[going] + step]]
            if not len(going):
                break
            same[going] += 1
        return same

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        step = self.steps[a % PERIOD, b % PERIOD]
        same = self._compare(a, b, step)
        on = np.flatnonzero(same == step)
        ranks = self.rank[a[on] + step[on]], self.rank[b[on] + step[on]]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here = level == k
            same[on[here]] += np.minimum(self.least[k][low[here]], self.least[k][high[here] - 2**k])
        return same


def _equal_multiples(items: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the items at neighbouring multiples of a period agree, at least four in a row.

    Returns the period, the first and the last but one multiple of each such row.
    """
    found = [np.zeros((3, 0), np.int64)]
    for period in range(1, longest // LEAST_PERIODS + 1):
        grid = items[::period]
        same = grid[1:] == grid[:-1]
        four = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(four):
            new = np.flatnonzero(np.diff(four, prepend=-2) > 1)
            last = np.append(four[new[1:] - 1], four[-1]) + LEAST_PERIODS - 2
            found.append(np.stack([np.full(len(new), period), four[new] * period, last * period]))
    return tuple(np.concatenate(found, axis=1))


def periodic_runs(items: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``items``, one row each: start, length and smallest period, in order of start and period.

    ``longest`` bounds the length of a run.  The last item must be unlike all others.
    """
    period, place, last = _equal_multiples(items, longest)
    runs = [np.zeros((3, 0), np.int64)]
    if len(period):
        size = len(items)
        forwards = CommonPrefixes(items)
        backwards = CommonPrefixes(np.append(items[-2::-1], items[-1]))
    while len(period):
        end = place + period + forwards(place, place + period)
        # In reverse, item i stands at size - 2 - i.
        start = place - backwards(size - 1 - place - period, size - 1 - place)
        runs.append(np.stack([start, end - start, period]))
        # Go on at the first multiple of the period whose pair isn't inside the run.
        place = -(-(end - period) // period) * period
        more = place <= last
        period, place, last = period[more], place[more], last[more]
    start, length, period = np.concatenate(runs, axis=1)
    whole = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[whole], length[whole], period[whole]
    # A run is found for multiples of its period too; the smallest one counts.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    first = np.append(True, (np.diff(start) > 0) | (np.diff(length) > 0))[: len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort([period, start])
    return np.stack([start, length, period])[:, order].T


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words = Words(batch.column("text"), separator_table())
        n_texts, text = len(words.counts), words.text_of_word()
        # Between texts, and after the last, stands an item that occurs once.
        distinct, codes = np.unique(words.hashes(), return_inverse=True)
        place = np.arange(len(text)) + text
        items = np.zeros(len(text) + n_texts, np.uint32)
        items[place] = codes + 1
        items[words.first[1:] + np.arange(n_texts)] = len(distinct) + 1 + np.arange(n_texts)
        start, length, period = periodic_runs(items, int(words.counts.max())).T
        owner = np.searchsorted(words.first[1:] + np.arange(n_texts), start)
        start = start - owner  # as a number of a word of the chunk
        repeats = np.bincount(start + period, minlength=len(text) + 1) - np.bincount(start + length, minlength=len(text) + 1)
        runs = pa.StructArray.from_arrays([pa.array(a.astype(np.int64)) for a in (start - words.first[owner], length, period)], ["start", "length", "period"])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": words.counts.astype(np.int64),
            "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n_texts + 1)), pa.int32()), runs),
            "text": words.joined(np.cumsum(repeats)[: len(text)] == 0),
        })


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """The runs of each text, and the text with each run cut to its first period.

    Returns ``doc_id, n_words, runs, text``.  Words are separated by white space, compared as they
    are and numbered from 0.  A run has ``start``, ``length`` and ``period`` in words; it holds six
    words and four periods at least, and can't be made longer.  A word stays in ``text`` unless
    some run holds it after that run's first period; the words left are joined by single spaces.

    A null or empty text has no words, no runs and an empty text.  Texts of any length are worked
    on as a whole.  Repeated rows each get the result, and other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    runs = "array<struct<start:bigint,length:bigint,period:bigint>>"
    return texts.mapInArrow(_find, f"doc_id {kind}, n_words bigint, runs {runs}, text string")
