"""Group words with their misspelt or older forms: words that differ by one letter and are much rarer.

Words that differ by one inserted, deleted or replaced letter agree in their first or in their last
half.  So words are dealt by each half, and each dealt part has a bit-sliced index: for every position
and letter, one bit per word that has this letter there.  All words of the part are then read letter
by letter against the index.  Two rows of bits per word say which words agree so far without error
and with one; shifted positions tell inserted and deleted letters from replaced ones.  One
operation handles 64 words at a time, and no pairs are written.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickrank.sources.storage import TableStore

#: Letters that words consist of, and the shortest and rarest words that are compared.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5

#: A form is at least this many times as frequent as its variant.
FORM_FACTOR = 5

#: Words that are dealt to one part on average, and 64-bit groups that are worked on at once.
PART_WORDS = 4_096
SLAB = 500_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences; only A to Z are lower-cased."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("run"))
    # Runs are counted as they are written first, so that each different one is lower-cased once.
    counted = runs.where(F.length("run") >= least_letters).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = counted.groupBy(F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


class _Index:
    """For a position and letters, the words of a part that have the letter there, as rows of bits."""

    def __init__(self, letters: np.ndarray):
        self.alphabet, codes = np.unique(letters, return_inverse=True)
        self.codes = codes.reshape(letters.shape)
        self.size = -(-len(letters) // 64)
        self.slices: dict[int, np.ndarray] = {}

    def bits(self, chosen: np.ndarray) -> np.ndarray:
        """Rows of truth values, one value for each word of the part, as bits."""
        packed = np.packbits(chosen, axis=-1, bitorder="little")
        whole = np.zeros((*packed.shape[:-1], self.size * 8), np.uint8)
        whole[..., : packed.shape[-1]] = packed
        return whole.view(np.uint64)

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        if not 0 <= position < self.codes.shape[1]:
            return np.zeros((1, self.size), np.uint64)
        if position not in self.slices:
            self.slices.pop(position - 3, None)  # three neighbouring positions are in use
            self.slices[position] = self.bits(self.codes[:, position] == np.arange(len(self.alphabet))[:, None])
        return self.slices[position][letters]


def _near(part: pd.DataFrame) -> pd.DataFrame:
    """For each word of a part: how many near words it has there, and the most frequent one.

    Each pair is told by the length of its shorter word, ``base``.  The part dealt by first halves
    has the pairs whose first halves agree, the one dealt by last halves has the others.
    """
    base, by_first = int(part["base"].iloc[0]), bool(part["by_first"].iloc[0])
    part = part.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    words = part["word"].to_numpy()
    index = _Index(np.array(words, f"<U{base + 1}").view(np.uint32).reshape(len(words), base + 1))
    longer = part["word"].str.len().to_numpy() > base
    with_length = {base: index.bits(~longer), base + 1: index.bits(longer)}
    found = []
    for length in (base, base + 1):
        chosen = np.flatnonzero(longer == (length > base))
        for slab in np.split(chosen, range(SLAB // index.size + 1, len(chosen), SLAB // index.size + 1)):
            exact = np.full((len(slab), index.size), ~np.uint64(0))
            replaced, inserted, deleted = (np.zeros_like(exact) for _ in range(3))
            for i in range(length):
                letters = index.codes[slab, i]
                here = index.at(i, letters)
                deleted = (deleted & index.at(i - 1, letters)) | exact
                inserted = (inserted | exact) & index.at(i + 1, letters)
                replaced = (replaced & here) | (exact & ~here)
                exact = exact & here
                if i + 1 == base // 2:
                    same_half = exact
            near = (replaced & with_length[base] | (inserted | exact) & with_length[base + 1]) if length == base else deleted & with_length[base]
            near &= same_half if by_first else ~same_half
            count = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
            some = np.flatnonzero(count)
            # Words stand in order of frequency, so the first bit is that of the best one.
            block = np.argmax(near[some] != 0, axis=1)
            bits = near[some, block]
            best = block * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            found.append(pd.DataFrame({"word": words[slab[some]], "n_near": count[some], "form": words[best], "form_n": part["n"].to_numpy()[best]}))
    return pd.concat(found)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``word, n_near, form, form_n``, the last two of its most frequent near word.

    ``words`` has each ``word`` once, with its count ``n``.  Of near words with equal counts the
    first in the order of code points is taken.  A part holds at least all words of about the same
    length that share half of their letters.
    """
    parts = max(1, math.ceil(words.count() / PART_WORDS))
    length = F.length("word")
    halves = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("base")).where("base > 1").select(
        "*", F.explode(F.array(F.lit(True), F.lit(False))).alias("by_first")
    )
    half = F.when(F.col("by_first"), F.expr("left(word, base div 2)")).otherwise(F.expr("right(word, base - base div 2)"))
    dealt = halves.withColumn("part", F.pmod(F.xxhash64(half), F.lit(parts)))
    found = dealt.groupBy("base", "by_first", "part").applyInPandas(_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def group_variants(documents: DataFrame) -> DataFrame:
    """Each frequent enough word of the texts with the form it is a variant of.

    Returns ``word, form, root, n, n_near, form_n``: the word's count, the number of near words, and
    the most frequent near word with its count if that is five times the word's or more, else null.
    ``root`` is where the forms of forms end, or the word itself.

    Null and empty texts have no words, repeated rows count each time, texts of any length are
    read as a whole, and other columns are ignored.
    """
    store = TableStore(documents.sparkSession)
    words = store.put("words", count_words(documents))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= FORM_FACTOR * F.col("n")
    found = store.put("forms", near.select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")
    ))
    # Counts grow by the factor with each form, which bounds the way to the root.  Each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps, taken = math.floor(math.log(most, FORM_FACTOR) + 1), 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while taken < steps:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store.put(f"roots_{taken}", roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        taken *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
