"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two sets of shingles link when their Jaccard similarity reaches a threshold.  Candidates
come from partition-and-enumerate signatures:

* Sets are compared within bands of size.  A set signs for its own band and for the band
  that holds the largest set it could still be similar to, so any similar pair meets in one.
* A band divides all shingles among cells by hash.  Similar sets differ in at most d shingles,
  hence in at most d cells, where d follows from the threshold and the set's size.  A set with
  more than d filled cells shares one of them, contents and all, with every similar set, and
  taking cells in a fixed order, one of its first d + 1.  These are its signatures.
* A set that fills d cells or fewer signs once more with twice the cells, until it fills
  enough.  A pair meets at the first try that suffices for either of them.
* Shingles of very common lines would bring unlike documents together, so the first try
  leaves them out.  Sets never differ more for that, so nothing is lost, whichever shingles
  are left out; a set with little else fills too few cells and tries again with all of them.

Documents with equal sets count once.  Those that share a signature are tested against the
first of them, which makes classes.  Where a signature still holds several classes, their
documents are tested against each other: in pairs, or where they are many in blocks.

Most pairs are told apart by sketches: counts of a set's shingles by hash, a byte per count.
Two sets differ in at least as many shingles as their counts do, so no similar pair is lost.
Texts are fetched for the pairs that are left.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.components import connected_components
from clickrank.llm.repeats import with_first
from clickrank.llm.words import Words, as_signed, chunks, mix, separator_table
from clickrank.operators.joins import broadcast_if_small
from clickrank.sources.storage import TableStore

#: Words in a shingle.
WIDTH = 5

#: Smallest similarity of linked documents, in percent.
SIMILARITY = 75

#: So many of the most common shingles are left out of the first try.  They are sent to every
#: task (8 bytes each).  The number bears on speed only, never on the result.
COMMON = 1_000_000

#: Documents from which on a signature's documents are compared in blocks, not in pairs.
LARGE = 32

#: Documents in a block.
BLOCK = 256

#: Shingles that are counted together; of those, one in fewer than COMMON_AT documents isn't common.
COUNTED = 2_000_000
COMMON_AT = 3

#: Rows that pass between Spark and Python at once.  Two texts each, so they take memory on both sides.
BATCH_ROWS = 1_000

#: Bytes of text that are worked on together.  All arrays of a task grow with it.
CHUNK = 500_000


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text numbers, hashes, and set sizes.

    A text of fewer words than a shingle has all its words as its only shingle.
    """
    words = Words(texts, separator_table(), lower=True)
    hashes = words.hashes()
    starts, shingles = words.windows(hashes, width)
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    owner = np.concatenate([words.text_of_word()[starts], short])
    shingles = np.concatenate([shingles, words.whole_text_hashes(hashes)[short]])
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1]))[: len(owner)]
    owner, shingles = owner[new], shingles[new]
    return owner, shingles, np.bincount(owner, minlength=len(texts))


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes, 1).astype(np.float64))[1] - 1


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """True for values that are in the sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _counts(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """In how many documents a shingle is, summed up over millions of shingles at a time."""

    def count(sets):
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        use = n >= COMMON_AT
        return pa.record_batch({"shingle": as_signed(shingles[use]), "n": n[use].astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = [], 0
        for batch in chunks(batches, size=CHUNK):
            sets.append(_sets(batch.column("text"), width)[1])
            size += len(sets[-1])
            if size >= COUNTED:
                yield count(sets)
                sets, size = [], 0
        if sets:
            yield count(sets)

    return run


def _common_shingles(texts: DataFrame, width: int) -> np.ndarray:
    counted = texts.select("text").mapInArrow(_counts(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counted.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toArrow()
    return np.sort(most.column(0).to_numpy().view(np.uint64))


def _signatures(similarity: int, width: int, common: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    spare = 1.25  # cells for each difference that a set of the band's largest size may have

    def sign(owner, shingles, rare, sizes, band, texts):
        """Signatures of the texts that are marked, each in the band given for it."""
        most = sizes * (100 - similarity) // similarity
        doubled = 0
        while texts.any():
            cells = np.ceil(spare * 2.0 ** (band + 1) * (100 - similarity) / similarity).astype(np.int64) << doubled
            cells = np.where(texts, np.maximum(cells, 1), 0)
            first = np.concatenate([[0], np.cumsum(cells)])
            use = texts[owner] if doubled else texts[owner] & rare
            own, values = owner[use], shingles[use]
            seed = mix((band.astype(np.uint64) << np.uint64(8)) + np.uint64(doubled + 1))
            cell = (mix(values ^ seed[own]) % cells[own].astype(np.uint64)).astype(np.int64) + first[own]
            contents = np.zeros(first[-1], np.uint64)
            np.add.at(contents, cell, mix(values + np.uint64(doubled)))
            filled = np.flatnonzero(np.bincount(cell, minlength=first[-1]))
            text = np.searchsorted(first, filled, side="right") - 1
            n_filled = np.bincount(text, minlength=len(sizes))
            rank = np.arange(len(filled)) - np.repeat(np.cumsum(n_filled) - n_filled, n_filled)
            signs = rank <= most[text]
            text, filled = text[signs], filled[signs]
            yield text, mix(contents[filled] ^ mix(seed[text] + (filled - first[text]).astype(np.uint64)))
            texts = texts & (n_filled <= most)
            doubled += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK):
            owner, shingles, sizes = _sets(batch.column("text"), width)
            rare = ~_among(shingles, common.value)
            low, high = _band(sizes), _band(sizes * 100 // similarity)
            for band, texts in ((low, sizes > 0), (high, (sizes > 0) & (high > low))):
                for text, signatures in sign(owner, shingles, rare, sizes, band, texts):
                    yield pa.record_batch({
                        "signature": as_signed(signatures),
                        "doc_id": batch.column("doc_id").take(pa.array(text)),
                    })

    return run


def _sketches(owner: np.ndarray, shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Shingles of each set counted by hash in a power of two of bytes, about one for three shingles."""
    cells = np.int64(1) << np.maximum(_band(sizes) - 1, 3).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(cells)])
    cell = first[owner] + (shingles & (cells[owner] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(cell, minlength=first[-1]), 255).astype(np.uint8)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(counts)])


def _least_difference(a: bytes, b: bytes) -> int:
    """Sets with these sketches differ in so many shingles or more."""
    short, long = sorted((np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)), key=len)
    folded = long.reshape(-1, len(short)).sum(axis=0)
    return int(np.abs(np.minimum(folded, 255) - short).sum())


def _maybe_similar(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose sizes and sketches don't rule out that they are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch.column(f"n_shingles_{side}").to_numpy() for side in "ab"]
            sketches = zip(*[batch.column(f"sketch_{side}").to_pylist() for side in "ab"], strict=True)
            apart = np.fromiter((_least_difference(a, b) for a, b in sketches), np.int64, batch.num_rows)
            apart = np.maximum(apart, np.abs(sizes[0] - sizes[1]))
            maybe = (100 + similarity) * apart <= (100 - similarity) * (sizes[0] + sizes[1])
            yield batch.select(["a", "b"]).filter(pa.array(maybe))

    return run


def _with_both(pairs: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Stored pairs ``a, b`` of ids with the columns of both rows, named ``<column>_a`` and ``<column>_b``.

    Rows are dealt by pair, so one that is in very many pairs doesn't make a large task.
    """
    pairs = broadcast_if_small(pairs)
    a, b = (
        rows.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]).join(pairs, side)
        for side in "ab"
    )
    return a.join(b, ["a", "b"])


def _sizes(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, size=CHUNK):
            owner, shingles, sizes = _sets(batch.column("text"), width)
            contents = np.zeros(len(sizes), np.uint64)
            np.add.at(contents, owner, mix(shingles))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": sizes.astype(np.int64),
                "contents": as_signed(mix(contents + sizes.astype(np.uint64))),
                "sketch": _sketches(owner, shingles, sizes),
            })

    return run


def _similar(similarity: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose texts are similar enough, counted on their whole sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text_a", CHUNK):
            owner_a, shingles_a, sizes_a = _sets(batch.column("text_a"), width)
            owner_b, shingles_b, sizes_b = _sets(batch.column("text_b"), width)
            owner, shingles = np.concatenate([owner_a, owner_b]), np.concatenate([shingles_a, shingles_b])
            order = np.lexsort((shingles, owner))
            owner, shingles = owner[order], shingles[order]
            both = (owner[1:] == owner[:-1]) & (shingles[1:] == shingles[:-1])
            common = np.bincount(owner[1:][both], minlength=batch.num_rows)
            alike = (common > 0) & (100 * common >= similarity * (sizes_a + sizes_b - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    return run


def _joined_blocks(similarity: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Link each document of two blocks with the first that similar documents lead to."""
    columns = 8192  # shingles whose documents are laid out as a matrix at a time

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = [_sets(side.column("text").combine_chunks(), width) for side in (left, right)]
        shared = np.intersect1d(sides[0][1], sides[1][1])
        sizes = sides[0][2][:, None] + sides[1][2][None, :]
        common = np.zeros(sizes.shape, np.float64)
        for start in range(0, len(shared), columns):
            part = shared[start : start + columns]
            matrices = []
            for owner, shingles, counts in sides:
                use = _among(shingles, part)
                matrices.append(np.zeros((len(counts), len(part)), np.float32))
                matrices[-1][owner[use], np.searchsorted(part, shingles[use])] = 1
            common += matrices[0] @ matrices[1].T
        alike = (common > 0) & (100 * common >= similarity * (sizes - common))
        ids = [side.column("doc_id").to_numpy() for side in (left, right)]
        far = np.iinfo(np.int64).max
        first_left, first_right = ids[0], ids[1]
        while True:
            reached = np.minimum(first_right, np.where(alike, first_left[:, None], far).min(axis=0, initial=far))
            back = np.minimum(first_left, np.where(alike, reached[None, :], far).min(axis=1, initial=far))
            if (reached == first_right).all() and (back == first_left).all():
                break
            first_left, first_right = back, reached
        a, b = np.concatenate(ids), np.concatenate([first_left, first_right])
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return run


def _linked_in_crowds(crowds: DataFrame, texts: DataFrame, similarity: int, width: int) -> DataFrame:
    """Links among the documents of each ``hub``, found by comparing blocks of them.

    A document is copied once per block, and a pair of blocks gives a link per document at most.
    """
    counts = crowds.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = crowds.join(counts, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).join(texts, "doc_id")
    left = dealt.select("hub", F.col("block").alias("one"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("two"), "doc_id", "text")
    right = dealt.select("hub", F.explode(F.sequence(F.lit(0), "block")).alias("one"), F.col("block").alias("two"), "doc_id", "text")
    keys = ["hub", "one", "two"]
    return left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys)).applyInArrow(_joined_blocks(similarity, width), "a long, b long")


def near_duplicate_classes(documents: DataFrame, similarity: int = SIMILARITY, width: int = WIDTH) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    Words are separated by white space, with A-Z lower-cased.  Documents link when their
    sets of distinct ``width``-word shingles have a Jaccard similarity of ``similarity``
    percent or more; a document of fewer words has them all as its only shingle.
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.

    A null or empty text, or one of white space, has no shingles and no links.  A row without
    ``doc_id`` has no links, and a null component.  Rows that repeat a ``doc_id`` count as one
    document, linked where any of their texts links, and are all returned.  Other columns are
    ignored.
    """
    with _small_batches(documents.sparkSession):
        return _classes(documents, similarity, width)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Have Spark pass ``BATCH_ROWS`` rows at once to Python meanwhile."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _classes(documents: DataFrame, similarity: int, width: int) -> DataFrame:
    """``near_duplicate_classes``; all steps in Python end before it returns."""
    store = TableStore(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    common = documents.sparkSession.sparkContext.broadcast(_common_shingles(named, width))
    signed = named.mapInArrow(_signatures(similarity, width, common), "signature long, doc_id long")
    sets = store.put("sets", texts.mapInArrow(_sizes(width), "doc_id long, n_shingles long, contents long, sketch binary"))
    equal = with_first(sets.where("n_shingles > 0"), "contents", ["doc_id"]).where("doc_id <> first.doc_id")
    copies = store.put("copies", equal.select("doc_id", F.col("first.doc_id").alias("original")).distinct())
    originals = (
        with_first(signed, "signature", ["doc_id"])
        .join(broadcast_if_small(copies), "doc_id", "left")
        .select("signature", F.coalesce("original", "doc_id").alias("doc_id"))
        .distinct()
    )
    groups = store.put("groups", with_first(originals, "signature", ["doc_id"]).select("signature", "doc_id", F.col("first.doc_id").alias("hub")))

    def linked(name: str, pairs: DataFrame) -> DataFrame:
        """Similar pairs.  Sketches are compared first, then texts."""
        sketched = _with_both(store.put(f"{name}_pairs", pairs), sets, ["n_shingles", "sketch"])
        near = store.put(f"{name}_near", sketched.mapInArrow(_maybe_similar(similarity), "a long, b long").distinct())
        return _with_both(near, named, ["text"]).select("a", "b", "text_a", "text_b").mapInArrow(_similar(similarity, width), "a long, b long")

    hubs = groups.where("doc_id <> hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    classes = connected_components(store.put("to_hubs", linked("hub", hubs)), store, "classes")
    labelled = (
        groups.where("doc_id <> hub")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("signature", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    several = (
        labelled.groupBy("signature")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
    )
    opened = store.put("opened", labelled.join(several.select("signature", "hub", "n"), "signature"))
    small = opened.where(F.col("n") < LARGE)
    across = (
        small.select("signature", F.col("doc_id").alias("a"), "component")
        .join(small.select("signature", F.col("doc_id").alias("b"), F.col("component").alias("other")), "signature")
        .where("component < other")
        .select("a", "b")
        .distinct()
    )
    crowds = store.put("crowds", opened.where(F.col("n") >= LARGE).select("hub", "doc_id").distinct())
    members = store.put("members", named.join(broadcast_if_small(crowds.select("doc_id").distinct()), "doc_id", "left_semi"))
    links = store.put("links", linked("across", across).unionByName(_linked_in_crowds(crowds, members, similarity, width)))
    found = classes.toDF("a", "b").unionByName(links).unionByName(copies.toDF("a", "b"))
    components = connected_components(found, store, "components")
    return sets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
