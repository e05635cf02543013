"""Learned quality rules: a decision list over statistics of a text.

Sequential covering learns the list from labelled texts.  A rule is a conjunction of
thresholds; it grows by the threshold that singles out bad texts best, is pruned on texts held
back from growing, and the texts it covers are set aside before the next one.  Thresholds are
quantiles, so learning needs only counts of labelled texts per combination of intervals, which
Spark sums up over all of them.  The list becomes one conditional expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickrank.llm.expressions import WORD, let

#: What rules look at, as SQL over the counts of text_statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "repeated_words": "n_repeat_words / nullif(n_words, 0)",
    "repeated_lines": "n_dup_lines / nullif(n_lines, 0)",
    "upper_case": "n_upper / nullif(word_chars, 0)",
    "word_length": "word_chars / nullif(n_words, 0)",
}

#: Intervals per feature, and their share of texts at the upper end, where junk is.
QUANTILES = [0.05, 0.5, 0.7, 0.8, 0.85, 0.9, 0.95, 0.98]

#: A rule must be right about this share of the texts held back, and cover so many to grow from.
PRECISION = 0.97
SUPPORT = 5
MOST_RULES = 20


@dataclass(frozen=True)
class Rule:
    """Reject a text if each ``(feature, above, threshold)`` holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def expression(self) -> Column:
        tests = [F.expr(FEATURES[f]) > F.lit(t) if above else F.expr(FEATURES[f]) <= F.lit(t) for f, above, t in self.conditions]
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return F.coalesce(result, F.lit(False))


def _repeated_words(words: Column) -> Column:
    """Words in runs of three that the text has twice or more.

    Runs are sorted by hash, so equal ones stand together; then their places are sorted and the
    words that each adds to those before are counted.
    """
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )

    def twice(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda r, k: F.coalesce(r["h"] == F.get(ordered, k + 1)["h"], F.lit(False)) | F.coalesce(r["h"] == F.get(ordered, k - 1)["h"], F.lit(False)),
        )
        places = F.array_sort(F.transform(same, lambda r: r["i"]))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(
            places,
            start,
            lambda s, p: F.struct((s["n"] + F.least(F.lit(3), p - s["last"])).cast("long").alias("n"), p.alias("last")),
            lambda s: s["n"],
        )

    return let(F.sort_array(runs), twice)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and counts of each text; a null text has none of anything.

    ``n_dup_lines`` are lines with a word that equal an earlier line.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    def line_counts(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    def without(characters: str) -> Column:
        return F.length(text).cast("long") - F.length(F.translate(text, characters, ""))

    return documents.select(
        "doc_id",
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), counts).alias("w"),
        let(lines, line_counts).alias("l"),
        without(" \t\n\x0b\x0c\r").alias("n_spaces"),
        F.length(text).cast("long").alias("n_chars"),
        without("#*$%&|<>").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
    ).select("doc_id", "w.*", (F.col("n_chars") - F.col("n_spaces")).alias("word_chars"), "n_symbols", "l.*", "n_upper")


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rules that reject texts with ``quality`` 0 in ``labels`` (``doc_id, quality``).

    All labelled texts with a word count.  Without any, there are no rules.
    """
    values = [F.expr(sql).cast("double").alias(name) for name, sql in FEATURES.items()]
    rows = statistics.where("n_words > 0").join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id").select("doc_id", "quality", *values)
    cuts = rows.agg(*[F.percentile_approx(name, QUANTILES, 10_000).alias(name) for name in FEATURES]).first().asDict()
    if any(found is None for found in cuts.values()):
        return []
    cuts = {name: sorted(set(found)) for name, found in cuts.items()}
    intervals = [sum([(F.col(name) > cut).cast("int") for cut in cuts[name]], F.lit(0)).alias(name) for name in FEATURES]
    held_back = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back")
    cells = rows.select(*intervals, held_back, (F.col("quality") == 0).cast("int").alias("bad")).groupBy(*FEATURES, "held_back")
    table = [row.asDict() for row in cells.agg(F.sum("bad").alias("bad"), F.count(F.lit(1)).alias("n")).collect()]

    def covers(rule, cell):
        return all((cell[f] > k) == above for f, above, k in rule)

    def measure(rule, held):
        found = [c for c in table if c["held_back"] == held and covers(rule, c)]
        return sum(c["bad"] for c in found), sum(c["n"] for c in found)

    def value(rule, held):
        bad, n = measure(rule, held)
        return (2 * bad - n) / n if n else -1.0

    choices = [(f, above, k) for f in FEATURES for k in range(len(cuts[f])) for above in (True, False)]
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        rule: list = []
        bad, n = measure(rule, False)
        while bad < n:
            grown = [(b**2 / m if m else 0, b, m, c) for c in choices for b, m in [measure([*rule, c], False)] if b >= SUPPORT and m < n]
            better = max(((score * b / m, b, m, c) for score, b, m, c in grown if b / m > bad / n), default=None, key=lambda x: (x[0], str(x[3])))
            if not better:
                break
            rule.append(better[3])
            bad, n = better[1:3]
        while len(rule) > 1 and value(rule[:-1], True) >= value(rule, True):
            rule.pop()
        (bad, n), (held_bad, held_n) = measure(rule, False), measure(rule, True)
        if not rule or bad < SUPPORT or bad + held_bad < PRECISION * (n + held_n):
            break
        rules.append(Rule(tuple((f, above, float(cuts[f][k])) for f, above, k in rule)))
        table = [c for c in table if not covers(rule, c)]
    return rules


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule``, the number of the first rule that rejects a text (null if none does), and ``base_failed``.

    ``base_failed`` marks texts under 50 words, or with over half of them in repeated runs.
    """
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        first = F.when(rule.expression(), F.lit(number)).otherwise(first)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.withColumns({"base_failed": failed, "rule": F.when(F.col("n_words") > 0, first)})
