"""Personal data in texts: fixed patterns, and identifiers learned from their surroundings.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.  These seeds then
teach where identifiers stand: a lexical pattern is the word before and the word after, where
any number counts as one and the same word, and so does the edge of a text.  Values
and patterns form a graph, and scores go to and fro: a pattern is as good as the values seen in
it, a value as the patterns it is seen in.  Good patterns mark values of any form that hold a
digit, such as account numbers no fixed pattern knows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.expressions import in_blocks, let
from clickrank.sources.storage import TableStore

# Matches start where a run of their characters starts or the last match ended, and runs are
# never given back, so long runs take linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: What is searched for: four fixed patterns, and what surroundings tell.
KINDS = ["email", "ip", "card", "phone", "identifier"]

#: A value: whatever holds a digit between white space.
CANDIDATE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"

#: A value without the punctuation around it.
CORE = r"[\p{L}0-9](?:\S*[\p{L}0-9])?+"

#: The first word of what follows a value, or the first digit of a number.
NEXT = r"^[^\p{L}0-9]*+(\p{L}++|[0-9])"

SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"

#: Scores go to and fro so many times.
TURNS = 3

#: A pattern is trusted from this score on, if it was seen with so many different seeds.
SCORE = 0.8
SEEDS = 5


def _nearest(gap: Column) -> Column:
    """The first word of ``gap`` in lower case, ``0`` for a number, empty for none."""
    return F.regexp_replace(F.lower(F.regexp_extract(gap, NEXT, 1)), "^[0-9]$", "0")


def spans(text: Column, pattern: str, hint: Column) -> Column:
    """All matches as ``start, end, value, before, after``; ``hint`` must hold for any match.

    Places are in code points.  ``before`` (spelled backwards) and ``after`` are the nearest words.
    """
    none = F.array().cast(f"array<{SPAN}>")

    def places(found: Column, gaps: Column) -> Column:
        begin = F.struct(F.lit(0).alias("end"), none.alias("spans"))

        def step(state: Column, match: Column) -> Column:
            start = state["end"] + match["gap"]
            end = start + F.length(match["value"])
            span = F.struct(start.alias("start"), end.alias("end"), *[match[c].alias(c) for c in ("value", "before", "after")])
            return F.struct(end.alias("end"), F.array_append(state["spans"], span).alias("spans"))

        def block_step(state: Column, block: Column) -> Column:
            here = F.aggregate(block, F.struct(state["end"].alias("end"), none.alias("spans")), step)
            return let(here, lambda found: F.struct(found["end"].alias("end"), F.concat(state["spans"], found["spans"]).alias("spans")))

        def beside(gap: Column, edge: Column) -> Column:
            # Between two matches there may be no word: then the other match is the neighbour.
            return let(_nearest(gap), lambda word: F.when((word == "") & ~edge, "0").otherwise(word))

        before = F.transform(gaps, lambda gap, i: F.struct(F.length(gap).alias("gap"), beside(F.reverse(gap), i == 0).alias("before")))
        after = F.transform(gaps, lambda gap, i: beside(gap, i == F.size(gaps) - 1))
        pairs = F.zip_with(
            F.arrays_zip(found.alias("value"), F.slice(after, 2, F.size(found)).alias("after")),
            F.slice(before, 1, F.size(found)),
            lambda match, gap: F.struct(match["value"].alias("value"), match["after"].alias("after"), gap["gap"].alias("gap"), gap["before"].alias("before")),
        )
        return let(pairs, lambda matches: F.aggregate(in_blocks(matches), begin, block_step, lambda state: state["spans"]))

    matches = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: places(found, gaps))).otherwise(none),
    )
    return F.when(hint, matches).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def fixed_spans(text: Column) -> dict[str, Column]:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers, by kind."""
    digit = text.rlike("[0-9]")

    def small(part: Column) -> Column:
        return part.rlike("^0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")

    return {
        "email": spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(spans(text, IP, digit), lambda s: F.forall(F.split(s["value"], r"\."), small)),
        "card": F.filter(spans(text, CARD, digit), lambda s: let(_digits(s["value"]), lambda d: F.length(d).between(16, 19) & _passes_luhn(d))),
        "phone": F.filter(spans(text, PHONE, F.contains(text, F.lit("+"))), lambda s: F.length(_digits(s["value"])).between(8, 15)),
    }


def _instances(known: Column, candidates: Column) -> Column:
    """Known spans and the values that touch none of them, each with its pattern."""

    def core(s: Column) -> Column:
        def trimmed(value: Column) -> Column:
            start = s["start"] + F.instr(s["value"], value) - 1
            return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), s["before"].alias("before"), s["after"].alias("after"))

        return let(F.regexp_extract(s["value"], CORE, 0), trimmed)

    def seen(seed: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.concat_ws(" ", s["before"], s["after"]).alias("pattern"),
            F.xxhash64(s["value"]).alias("value"),
            F.lit(seed).alias("seed"),
        )

    others = F.filter(F.transform(candidates, core), lambda c: ~F.exists(known, lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"])))
    return F.concat(F.transform(known, seen(True)), F.transform(others, seen(False)))


def _learned(found: DataFrame) -> DataFrame:
    """Spans of values in trusted patterns, by ``row``: the kind ``identifier``."""
    seen = found.where(F.size("instances") > 0).select("row", F.inline("instances"))
    edges = seen.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    scores = edges.select("value", F.col("seed").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(TURNS):
        patterns = edges.join(scores, "value").groupBy("pattern").agg(F.avg("score").alias("of_pattern"), F.sum("seed").alias("seeds"))
        scores = edges.join(patterns, "pattern").groupBy("value").agg(F.greatest(F.max("seed"), F.avg("of_pattern")).alias("score"))
    trusted = patterns.where((F.col("of_pattern") >= SCORE) & (F.col("seeds") >= SEEDS)).select("pattern")
    return (
        seen.where("NOT seed").join(trusted, "pattern").groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("identifiers"))
    )


def _searched(documents: DataFrame, columns: list[str]) -> DataFrame:
    """Each row's ``columns`` as the struct ``document``, and its spans by kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kinds = fixed_spans(text)
    found = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
        *[column.alias(kind) for kind, column in kinds.items()],
        spans(text, CANDIDATE, text.rlike("[0-9]")).alias("candidates"),
    )
    short = [F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind) for kind in kinds]
    # Rows are numbered in the stored table, where the numbers stay the same.
    found = found.select("document", *short, _instances(F.concat(*kinds), F.col("candidates")).alias("instances"), F.monotonically_increasing_id().alias("row"))
    found = TableStore(documents.sparkSession).put("found", found)
    identifiers = F.coalesce(F.array_sort("identifiers"), F.array().cast("array<struct<start:int,end:int>>")).alias("identifier")
    return found.join(_learned(found), "row", "left").select("document", *kinds, identifiers)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return ``doc_id, email, ip, card, phone, identifier``: lists of spans, in order.

    Spans have ``start`` and ``end`` in code points, the end exclusive.  Kinds are searched each
    for itself.  Null and empty texts have none.  Every row is searched for itself, whatever its
    ``doc_id``; what surroundings teach is learned from all rows.  Other columns are ignored.
    """
    return _searched(documents, ["doc_id"]).select("document.doc_id", *KINDS)


def mask_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with all that ``find_personal_data`` finds in ``text`` replaced by ``[kind]``."""
    found = _searched(documents, documents.columns)
    text = F.col("document.text").cast("string")
    masked = _masked(text, {kind: F.col(kind) for kind in KINDS}).alias("text")
    return found.select(*[masked if c == "text" else F.col(f"document.`{c}`") for c in documents.columns])


def mask_personal_data(text: Column) -> Column:
    """``text`` with its fixed-pattern personal data replaced by ``[kind]``."""
    return _masked(text, fixed_spans(text))


def _masked(text: Column, spans_by_kind: dict[str, Column]) -> Column:
    """``text`` with the given spans replaced by ``[kind]``."""

    def named(kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    joined = F.array_sort(F.concat(*[named(kind, found) for kind, found in spans_by_kind.items()]))

    def step_in(part: Column, offset: Column) -> Callable[[Column, Column], Column]:
        """Add a span and the text before it; ``part`` is the text from ``offset`` on."""

        def step(state: Column, s: Column) -> Column:
            before = F.substring(part, state["at"] - offset + 1, s["start"] - state["at"])
            return F.when(s["start"] < state["at"], F.struct(state["text"].alias("text"), F.greatest(state["at"], s["end"]).alias("at"))).otherwise(
                F.struct(F.concat(state["text"], before, F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))
            )

        return step

    def block_step(state: Column, block: Column) -> Column:
        # Each block of spans works on its own part of the text, however long the whole is.
        part = F.substring(text, state["at"] + 1, F.greatest(F.array_max(F.transform(block, lambda s: s["end"])) - state["at"], F.lit(0)))
        begin = F.struct(F.lit("").alias("text"), state["at"].alias("at"))
        here = let(part, lambda known: F.aggregate(block, begin, step_in(known, state["at"])))
        return let(here, lambda found: F.struct(F.concat(state["text"], found["text"]).alias("text"), found["at"].alias("at")))

    def masked(found: Column) -> Column:
        start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

        def rest(state: Column) -> Column:
            return F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))

        return F.when(F.size(found) > 0, F.aggregate(in_blocks(found), start, block_step, rest)).otherwise(text)

    return let(joined, masked)
