"""Sample segmentations of texts into vocabulary pieces, and put texts together again.

All segmentations of a word into pieces form a lattice.  Forward filtering sums up the weight
of all ways to each place in it; backward sampling then walks from the end to the start and
draws each piece with its exact share of that weight.  Draws depend on the row's key and the
place in the text only, so a rerun on any cluster gives the same pieces.

The lattice of a distinct word is built once for a few megabytes of text, and all words of
these texts walk back at the same time.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.characters import code_points
from clickrank.llm.words import chunks, mix

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 1 << 22
_SPACE = 32


@dataclass
class Pieces:
    """A vocabulary.  A character without a piece of its own is written as the pieces of its bytes."""

    texts: list[bytes]  # by id: the UTF-8 bytes that a piece stands for
    hashes: np.ndarray  # of pieces that are not single bytes, sorted
    ids: np.ndarray
    slots: np.ndarray  # by the low bits of a hash: 1 where a piece may be, 2 where the start of one may be
    weights: np.ndarray  # by id
    bytes: np.ndarray  # ids of the 256 byte pieces
    longest: int


def _prefix_hashes(piece: str) -> np.ndarray:
    """Hashes of the first 1, 2, ... characters; the last is that of the whole piece."""
    value, hashes = 0, []
    for character in piece:
        value = (value * int(_FACTOR) + ord(character) + 1) % 2**64
        hashes.append(value)
    return mix(np.array(hashes, np.uint64))


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a SentencePiece model with byte pieces; by default the one in ``TOKENIZER_DIR``.

    Models of merges score a piece by its rank.  Its weight is that of a word of this rank in
    ordinary text, one over the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts, by_hash, in_bytes = [], {}, np.zeros(256, np.int64)
    size = model.get_piece_size()
    weights, longest, slots = np.zeros(size), 1, np.zeros(_SLOTS, np.uint8)
    for i in range(size):
        name, special = model.id_to_piece(i), model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        if model.is_byte(i):
            in_bytes[int(name[3:5], 16)] = i
            texts.append(bytes([int(name[3:5], 16)]))
            continue
        piece = name.replace("▁", " ")
        texts.append(b"" if special else piece.encode())
        if not special:
            hashes = _prefix_hashes(piece)
            by_hash[int(hashes[-1])] = i
            slots[(hashes % np.uint64(_SLOTS)).astype(np.int64)] |= 2
            slots[int(hashes[-1]) % _SLOTS] |= 1
            longest = max(longest, len(piece))
            weights[i] = 1 / (2 - model.get_score(i)) / np.log(size)
    hashes = np.array(sorted(by_hash), np.uint64)
    return Pieces(texts, hashes, np.array([by_hash[int(h)] for h in hashes], np.int64), slots, weights, in_bytes, longest)


def _lattices(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, known: Pieces) -> tuple[np.ndarray, ...]:
    """Forward filtering of distinct words, which come in order of falling size.

    A node is a place after a character of a word: those after first characters come first,
    in the words' order, then those after second characters, and so on.  Returns the first
    node of each place, the first edge that ends in each node, and of each edge its share with
    those before it at the same node, its length and its piece.  Weights are summed up as
    logarithms, as those of long words are too small for plain numbers.
    """
    most = int(sizes[0])
    active = np.searchsorted(-sizes, -np.arange(most + 1), side="left")  # words that go on after so many characters
    base = np.concatenate([[0], np.cumsum(active)])
    place = np.repeat(np.arange(most + 1, dtype=np.int32), active)
    word = np.arange(base[-1], dtype=np.int64) - base[place]
    at = starts[word] + place
    room = sizes[word] - place
    hashes = np.zeros(len(at), np.uint64)
    ends, lengths, ids = [], [], []
    here = np.arange(len(at))
    for length in range(1, known.longest + 1):
        here = here[room[here] >= length]
        if not len(here):
            break
        grown = hashes[here] * _FACTOR + points[at[here] + (length - 1)].astype(np.uint64) + np.uint64(1)
        hashes[here] = grown
        values = mix(grown)
        slots = known.slots[values & np.uint64(_SLOTS - 1)]
        maybe = np.flatnonzero(slots & 1)
        found = np.minimum(np.searchsorted(known.hashes, values[maybe]), len(known.hashes) - 1)
        hit = known.hashes[found] == values[maybe]
        maybe, piece = maybe[hit], known.ids[found[hit]]
        if length == 1:  # without a piece: its bytes, told by a number beyond all ids
            alone = len(known.texts) + points[at].astype(np.int64)
            alone[maybe] = piece
            maybe, piece = here, alone
        begin = here[maybe]
        ends.append(base[place[begin] + (length - 1)] + word[begin])
        lengths.append(np.full(len(maybe), length))
        ids.append(piece)
        here = here[slots >= 2]
    end, length, piece = np.concatenate(ends), np.concatenate(lengths), np.concatenate(ids)
    order = np.argsort(end * (known.longest + 1) + length)
    end, length, piece = end[order], length[order], piece[order]
    share = np.log(np.where(piece < len(known.texts), known.weights[np.minimum(piece, len(known.texts) - 1)], 1e-6))
    first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
    ways = np.zeros(len(at))  # to each node
    for step in range(most):
        low, high = first[base[step]], first[base[step + 1]] if base[step + 1] < len(first) else len(end)
        before = step - length[low:high]
        inner = np.flatnonzero(before >= 0)
        share[low + inner] += ways[base[before[inner]] + end[low + inner] - base[step]]
        begin = first[base[step] : base[step + 1]] - low
        top = np.maximum.reduceat(share[low:high], begin)
        ways[base[step] : base[step + 1]] = top + np.log(np.add.reduceat(np.exp(share[low:high] - top[end[low:high] - base[step]]), begin))
    upto = np.cumsum(np.exp(share - ways[end]))
    upto -= np.repeat(np.append(0.0, upto[first[1:] - 1]), np.diff(np.append(first, len(end))))
    upto[np.append(first[1:], len(end)) - 1] = 1.0
    return base, first, upto, length, piece


def _segment(points: np.ndarray, first: np.ndarray, seeds: np.ndarray, known: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Sampled pieces of all texts in order, and how many each text has."""
    total = len(points)
    if not total:
        return np.zeros(0, np.int64), np.zeros(len(first) - 1, np.int64)
    begins = points == _SPACE
    begins[first[:-1][first[:-1] < total]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.append(starts, total))
    hashes = np.zeros(len(starts), np.uint64)
    here = np.arange(len(starts))
    for place in range(int(sizes.max())):
        here = here[sizes[here] > place]
        if not len(here):
            break
        hashes[here] = hashes[here] * _FACTOR + points[starts[here] + place].astype(np.uint64) + np.uint64(1)
    _, example, word = np.unique(mix(hashes + sizes.astype(np.uint64)), return_index=True, return_inverse=True)
    order = np.argsort(-sizes[example], kind="stable")
    example, rank = example[order], np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    word = rank[word]
    base, first_edge, upto, lengths, pieces = _lattices(points, starts[example], sizes[example], known)
    text = np.searchsorted(first, starts, side="right") - 1
    chosen = np.full(total, -1, np.int64)
    left, here = sizes.copy(), np.arange(len(starts))
    while len(here):
        end = starts[here] + left[here]
        random = mix(seeds[text[here]] ^ mix((end - first[text[here]]).astype(np.uint64)))
        draw = (random >> np.uint64(12)) * 2.0**-52
        edge = first_edge[base[left[here] - 1] + word[here]]
        later = np.flatnonzero(draw >= upto[edge])
        while len(later):
            edge[later] += 1
            later = later[draw[later] >= upto[edge[later]]]
        left[here] -= lengths[edge]
        chosen[starts[here] + left[here]] = pieces[edge]
        here = here[left[here] > 0]
    places = np.flatnonzero(chosen >= 0)
    chosen = chosen[places]
    text = np.searchsorted(first, places, side="right") - 1
    alone = chosen >= len(known.texts)
    value = np.where(alone, chosen - len(known.texts), 0)
    n_bytes = np.where(alone, 1 + (value >= 0x80) + (value >= 0x800) + (value >= 0x10000), 1)
    out = np.repeat(chosen, n_bytes)
    spelled = b"".join(chr(v).encode("utf-8", "replace") for v in value[alone].tolist())
    out[np.repeat(alone, n_bytes)] = known.bytes[np.frombuffer(spelled, np.uint8)]
    return out, np.bincount(text, n_bytes, minlength=len(first) - 1).astype(np.int64)


def _encode(pieces: Broadcast, seed: int, carry: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            missing = batch.column("text").is_null()
            texts = pc.binary_join_element_wise(" ", pc.fill_null(batch.column("text"), ""), "")
            points, first = code_points(texts)
            keys = batch.column("row_seed").to_numpy(zero_copy_only=False).view(np.uint64)
            ids, counts = _segment(points, first, mix(keys + np.uint64(seed)), pieces.value)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
            yield pa.record_batch({name: batch.column(name) for name in carry} | {
                "pieces": pc.if_else(missing, pa.scalar(None, lists.type), lists),
            })

    return run


def _decode(pieces: Broadcast, carry: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(pieces.value.texts, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part.column("pieces")
                spelled = known.take(lists.flatten())
                data = spelled.buffers()[2]
                ends = np.frombuffer(spelled.buffers()[1], np.int32)[: len(spelled) + 1]
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                offsets = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
                texts = pa.StringArray.from_buffers(len(lists), pa.py_buffer(offsets), data if data is not None else pa.py_buffer(b""))
                texts = pc.utf8_slice_codeunits(texts, 1)  # without the space put before each text
                yield pa.record_batch({name: part.column(name) for name in carry} | {
                    "text": pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts),
                })

    return run


def _kinds(rows: DataFrame, carry: tuple[str, ...]) -> list[str]:
    return [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in carry]


def sample_pieces(documents: DataFrame, pieces: Pieces, key: Column | None = None, seed: int = 0, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns of each row with ``pieces``, a sampled segmentation of ``text``.

    ``key`` names the row (``doc_id`` by default); equal keys, seeds and texts give equal pieces.
    A space is put before each text, as SentencePiece does, and pieces don't reach over the
    start of a word.  A null text has null pieces.  ``carry`` must not name ``pieces``; other
    columns are ignored.
    """
    if "pieces" in carry:
        raise ValueError("a carried column is named like a result")
    key = F.col("doc_id") if key is None else key
    rows = documents.withColumn("text", F.col("text").cast("string")).select(*dict.fromkeys([*carry, "text"]), F.xxhash64(key).alias("row_seed"))
    function = _encode(documents.sparkSession.sparkContext.broadcast(pieces), seed, list(carry))
    return rows.mapInArrow(function, ", ".join([*_kinds(rows, carry), "pieces array<int>"]))


def join_pieces(rows: DataFrame, pieces: Pieces, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the ``carry`` columns with ``text``, which ``pieces`` stand for.  Null stays null."""
    rows = rows.select(*dict.fromkeys([*carry, "pieces"]))
    function = _decode(rows.sparkSession.sparkContext.broadcast(pieces), list(carry))
    return rows.mapInArrow(function, ", ".join([*_kinds(rows, carry), "text string"]))
