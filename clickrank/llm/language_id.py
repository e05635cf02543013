"""Language identification by cross-parsing.

For each language, a suffix automaton of labelled text knows every string in it.  A text is
parsed against it into phrases: each the longest match with the labelled text, begun where the
last one ended.  Text in the automaton's language has long phrases, so few of them.  A phrase
is worth the logarithm of the labelled text's length, the cost of pointing into it, which makes
languages with more and less labelled text comparable.  The cheapest language wins.

With a restart in place of every missing transition, an automaton is one table of next states.
Stretches of many texts then step through the tables of all languages at once.  The table has
columns for the most frequent letters; transitions by all others are few and kept in a sorted list.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickrank.llm.characters import code_points
from clickrank.llm.words import chunks

#: Labelled texts that are read per language, and characters taken from the middle of each.
TEXTS = 40
CHARS = 600

#: Characters that are read of all languages together; with over a hundred languages, each gets fewer texts.
LEARNED = 2_400_000

#: Letters with a column of their own in the table of next states, and entries of that table, at most.
LETTERS = 120
ENTRIES = 60_000_000

#: Characters that are parsed in one go; a longer text is parsed in stretches and summed up.
STRETCH = 256

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # by code point: 0 not a letter, 1 unknown letter, others from 2
    table: np.ndarray  # next state * 2 + 1 if a phrase ended, by state and code
    rare_keys: np.ndarray  # state * 2**21 + code of transitions by codes without a column, sorted
    rare_targets: np.ndarray  # their next states * 2
    roots: np.ndarray
    costs: np.ndarray


def _suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


def _normalised(points: np.ndarray, first: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of letters, with one blank for what stands between them; and where texts begin."""
    found = codes[np.minimum(points, len(codes) - 1)]
    letter = found > 0
    after_letter = np.append(False, letter[:-1])[: len(letter)]
    after_letter[first[:-1][first[:-1] < len(letter)]] = False
    keep = letter | after_letter
    begins = np.concatenate([[0], np.cumsum(keep)])[first]
    return found[keep], begins


def learn_languages(labelled: DataFrame, texts: int = TEXTS, chars: int = CHARS, learned: int = LEARNED) -> LanguageModel:
    """Fit a model of all languages on a bounded sample of ``text, lang`` rows.

    Per language, ``texts`` rows are drawn by a hash of their text, and up to ``chars``
    characters from the middle of each are learned, but no more than about ``learned`` of all
    languages together.  Rows without text or language are left out.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    rows = rows.where("text RLIKE '\\\\p{L}' AND lang IS NOT NULL")
    share = learned // max(1, rows.agg(F.count_distinct("lang")).first()[0])
    texts = max(1, min(texts, share // chars))
    chars = max(1, min(chars, share // texts))
    middle = F.greatest(F.lit(1), ((F.length("text") - chars) / 2).cast("int"))
    drawn = (
        rows.select("lang", F.xxhash64("text").alias("draw"), F.substring("text", middle, F.lit(chars)).alias("text"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
        .where(F.col("n") <= texts)
        .orderBy("lang", "n")
        .collect()
    )
    by_language: dict[str, str] = {}
    for row in drawn:
        by_language[row.lang] = by_language.get(row.lang, "") + row.text.lower() + " "
    letters, counts = np.unique([c for text in by_language.values() for c in text if c.isalpha()], return_counts=True)
    common = {c: 2 + i for i, c in enumerate(letters[np.argsort(-counts, kind="stable")])}
    codes = np.zeros(0x110000, np.int32)
    for point in range(0x110000):
        if (character := chr(point)).isalpha():
            codes[point] = common.get(character.lower(), 1)
    # An automaton has fewer than two states for each character.
    width = min(len(common), LETTERS, ENTRIES // (2 * sum(map(len, by_language.values())) + 1)) + 2
    rare: dict[int, int] = {}
    tables, roots, costs, base = [], [], [], 0
    for text in by_language.values():
        points = np.array([ord(c) for c in text], np.uint32)
        known, _ = _normalised(points, np.array([0, len(points)]), codes)
        moves = _suffix_automaton(known.tolist())
        restart = np.array([base + moves[0].get(code, 0) for code in range(width)], np.int32) * 2 + 1
        table = np.tile(restart, (len(moves), 1))
        for state, targets in enumerate(moves):
            for code, target in targets.items():
                if code < width:
                    table[state, code] = (base + target) * 2
                else:
                    rare[(base + state) << 21 | code] = (base + target) * 2
        tables.append(table)
        roots.append(base)
        costs.append(np.log(2.0 + len(known)))
        base += len(moves)
    table = np.concatenate(tables) if tables else np.zeros((0, width), np.int32)
    keys = np.array(sorted(rare), np.int64)
    targets = np.array([rare[key] for key in keys.tolist()], np.int64)
    return LanguageModel(list(by_language), codes, table, keys, targets, np.array(roots, np.int64), np.array(costs))


def _rare_steps(model: LanguageModel, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Next states, as in the table, by codes without a column."""

    def look_up(at: np.ndarray, missing: np.ndarray) -> np.ndarray:
        keys = at << 21 | codes
        place = np.minimum(np.searchsorted(model.rare_keys, keys), len(model.rare_keys) - 1)
        return np.where(model.rare_keys[place] == keys, model.rare_targets[place], missing)

    roots = np.broadcast_to(model.roots[:, None], states.shape)
    return look_up(states >> 1, look_up(roots, roots * 2) | 1)


def _phrases(model: LanguageModel, codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Phrases of each text in each language."""
    size = np.diff(begins)
    pieces = -(-size // STRETCH)
    text = np.repeat(np.arange(len(size)), pieces)
    place = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = begins[text] + place * STRETCH
    length = np.minimum(STRETCH, begins[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, text = start[order], length[order], text[order]
    width, flat = model.table.shape[1], model.table.ravel()
    states = np.repeat(model.roots[:, None] * 2, len(text), axis=1)
    ended = np.ones(states.shape, np.int64)  # the last phrase ends with the stretch
    for step in range(int(length.max(initial=0))):
        active = int(np.searchsorted(-length, -step, side="left"))
        if not active:
            break
        code = codes[start[:active] + step]
        rare = np.flatnonzero(code >= width)
        rare_states = _rare_steps(model, states[:, rare], code[rare]) if len(rare) else None
        states[:, :active] = flat[(states[:, :active] >> 1) * width + np.minimum(code, width - 1)]
        if rare_states is not None:
            states[:, rare] = rare_states
        ended[:, :active] += states[:, :active] & 1
    return np.stack([np.bincount(text, row, minlength=len(size)) for row in ended], axis=1)


def _identify(model: Broadcast, carry: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in chunks(batches):
            points, first = code_points(batch.column("text"))
            codes, begins = _normalised(points, first, known.codes)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            some = np.diff(begins) > 0
            if known.languages and some.any():
                costs = _phrases(known, codes, begins) * known.costs
                best = np.where(some, costs.argmin(axis=1), best)
                lowest = np.sort(costs, axis=1)[:, :2]
                second = lowest[:, 1] if len(known.languages) > 1 else np.inf
                score = np.where(some, 1 - lowest[:, 0] / np.maximum(second, 1e-9), 0.0)
            yield pa.record_batch({name: batch.column(name) for name in carry} | {
                "lang_pred": pa.array(names[best], pa.string()),
                "score": score,
            })

    return run


def identify_language(documents: DataFrame, model: LanguageModel, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns of each document with ``lang_pred`` and ``score``.

    Only ``text`` is looked at, all of it.  ``score`` is how much cheaper the best language is
    than the next, from 0 (a tie, given to the language whose name comes first) to 1.  A text
    that is null or has no letter gets ``und`` and 0, as does any text if no language was
    learned.  ``carry`` must not name a result column; other columns are ignored.
    """
    if {"lang_pred", "score"} & set(carry):
        raise ValueError("a carried column is named like a result")
    texts = documents.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys([*carry, "text"]))
    kinds = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in carry]
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_identify(sent, list(carry)), ", ".join([*kinds, "lang_pred string", "score double"]))
