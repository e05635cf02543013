"""Comma-separated text: ingest of raw files, typed reads, exports and hand-in files.

Conventions of every file written here: a header line, fields quoted when
they hold a comma or quote (inner quotes doubled), NULL as an empty unquoted
field, '' as a quoted empty field, and white space kept as it is.  Reads use
the same conventions, so a written table reads back unchanged.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickrank.operators.joins import broadcast_if_small
from clickrank.operators.numbering import add_row_index, add_scan_index, take_first

# Marker that never occurs in data: with it, only an empty unquoted field reads as NULL.
_NO_NULL_TEXT = "\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",  # quoted text may hold line breaks
    "escape": '"',
    "nullValue": _NO_NULL_TEXT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPORT_SCHEMA = "table string, status string, rows bigint, error string"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV files into ``path``, replacing old output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def append_csv(df: DataFrame, path: str) -> None:
    """Add ``df`` as more header CSV files to ``path``."""
    df.write.mode("append").options(**WRITE_OPTIONS).csv(path)


# ---------------------------------------------------------------- records

def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files with their place, and whether a line opens or closes a text that holds line breaks.

    Such a line has an odd number of quotes.  Without doubled quotes, which are part of a text, the
    last quote of an opening line starts a field and the first one of a closing line ends one.
    A lone quote elsewhere is an ordinary character.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    around_fields = F.replace("value", F.lit('""'))
    odd = quotes % 2 == 1
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (odd & around_fields.rlike(r'(^|,)"[^"]*$')).alias("opens"),
        (odd & around_fields.rlike(r'^[^"]*"\r?(,|$)')).alias("closes"),
    )


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Data records of CSV files, lines joined where a quoted text goes on, with their place and without headers.

    ``blocks`` counts the opening and closing lines of each block of a file.  With the counts of
    the blocks before it, each block tells by itself which of its lines lie inside a text.
    """
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "block", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("offset"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    turns = F.col("opens") | F.col("closes")
    before = F.col("offset") + F.coalesce(F.sum(turns.cast("int")).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = lines.join(broadcast_if_small(offsets), ["file", "block"]).select(
        "file", "block", "line", "value", "opens", "closes",
        before.alias("before"),
        ((F.col("block") == 0) & (F.row_number().over(in_block) == 1)).alias("header"),
    )
    inside = F.col("before") % 2 == 1
    misplaced = turns & F.when(inside, ~F.col("closes")).otherwise(~F.col("opens"))
    placed = placed.withColumn("value", F.when(misplaced, F.raise_error(F.concat(F.lit("misplaced quote in the line: "), "value"))).otherwise(F.col("value")))
    place = ["file", "block", "line"]
    whole = placed.where(~turns & ~inside).select(*place, "header", "value")
    parts = placed.where(turns | inside).groupBy("file", F.floor(F.col("before") / 2).alias("text")).agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("parts"), F.max("header").alias("header")
    )
    joined = parts.select(
        "file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["line"].alias("line"), "header",
        F.array_join(F.col("parts.value"), "\n").alias("value"),
    )
    return whole.unionByName(joined).where(~F.col("header")).select(*place, F.regexp_replace("value", r"\r$", "").alias("value"))


def _data_records(spark: SparkSession, path: str) -> DataFrame | None:
    """``_records`` of CSV files if quoted texts hold line breaks, else None: each line is a record.

    A file whose last quoted text isn't closed fails, as all its later lines would belong to that text.
    """
    lines = _lines(spark, path)
    blocks = lines.groupBy("file", "block").agg(
        F.sum((F.col("opens") | F.col("closes")).cast("int")).alias("turns"), F.max(F.col("value").rlike(r"\r(?!$)")).alias("returns")
    )
    files = blocks.groupBy("file").agg(F.sum("turns").alias("turns"), F.max("returns").alias("returns"))
    found = files.agg(
        F.max((F.col("turns") > 0) | F.col("returns")).alias("joined"), F.min(F.when(F.col("turns") % 2 == 1, F.col("file"))).alias("unclosed")
    ).first()
    if found.unclosed:
        raise ValueError(f"{found.unclosed}: a quoted text is not closed")
    return _records(lines, blocks) if found.joined else None


_PLACE = ("file", "block", "line")


def _open_csv(
    spark: SparkSession, path: str, options: dict[str, str], schema: T.StructType | None = None, max_rows: int | None = None
) -> DataFrame:
    """Read header CSV files in blocks, by many tasks, whether or not quoted texts hold line breaks."""
    records = _data_records(spark, path)
    reader = spark.read.options(**{**READ_OPTIONS, "multiLine": "false", "columnPruning": "false", **options})
    if schema is not None:
        reader = reader.schema(schema)
    if records is None:
        df = reader.csv(path)
        return df if max_rows is None else add_scan_index(df, name="_line").where(F.col("_line") < max_rows).drop("_line")
    if max_rows is not None:
        records = take_first(records, max_rows, [F.col(c) for c in _PLACE])
    texts = getattr(records.select("value")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(reader.option("header", "false")._jreader.csv(texts), spark)


def read_csv_in_order(spark: SparkSession, path: str, schema: T.StructType, name: str = "line_number") -> DataFrame:
    """As ``read_csv`` for one file, with the number of each record in the file, from 1, as first column."""
    records = _data_records(spark, path)
    if records is None:
        return add_scan_index(read_csv(spark, path, schema), name=name, start=1)
    options = {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine")} | {"mode": "FAILFAST"}
    parsed = F.from_csv("value", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), options)
    return add_row_index(records, [F.col(c) for c in _PLACE], name=name, start=1).select(name, parsed.alias("r")).select(name, "r.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV with a declared schema; a line that does not fit fails the read."""
    return _open_csv(spark, path, {"mode": "FAILFAST"}, schema)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV without a declared schema: every column as text, named by the header."""
    named = spark.read.options(**READ_OPTIONS).csv(path).schema
    return _open_csv(spark, path, {"columnPruning": "true"}, named)


def read_csv_checked(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Read header CSV with a declared schema and return (rows, rejected lines).

    Rejected lines are those that do not fit the schema: too few or too many
    fields, or text that is not of the column's type.
    """
    with_corrupt = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    raw = _open_csv(spark, path, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}, with_corrupt)
    # The hash names every column, so each line is parsed in full even when a
    # query needs only a count, and Spark accepts the corrupt-record filter.
    parsed = F.xxhash64(*[f.name for f in schema.fields]) >= F.lit(-(2**63))
    good = raw.where(F.col("_corrupt_record").isNull() & parsed).select(*[f.name for f in schema.fields])
    bad = raw.where(F.col("_corrupt_record").isNotNull() & parsed).select(F.col("_corrupt_record").alias("line"))
    return good, bad


def read_csv_reported(spark: SparkSession, path: str, schema: T.StructType, report: str) -> DataFrame:
    """The rows of ``read_csv_checked``; rejected lines and their number are stored in the folder ``report``."""
    good, bad = read_csv_checked(spark, path, schema)
    bad.write.mode("overwrite").parquet(f"{report}/lines")
    rejected = spark.read.parquet(f"{report}/lines").agg(F.lit(table_name(path)).alias("table"), F.count(F.lit(1)).alias("rejected"))
    rejected.write.mode("overwrite").parquet(f"{report}/counts")
    return good


# ---------------------------------------------------------------- raw files

def table_name(path: str) -> str:
    """Table name of a raw file: its base name up to the first dot, lower-cased."""
    return os.path.basename(path.rstrip("/")).split(".")[0].lower()


def header_names(spark: SparkSession, path: str) -> list[str]:
    """The column names of a header CSV file exactly as written in its first line."""
    first = spark.read.options(**{**READ_OPTIONS, "header": "false"}).csv(path).limit(1).collect()
    if not first:
        raise ValueError(f"{path}: the file is empty")
    return [("" if v is None else v) for v in first[0]]


def lowered_names(names: list[str]) -> list[str]:
    """Names in lower case; fail when two become equal."""
    lowered = [n.lower() for n in names]
    clashes = sorted({n for n in lowered if lowered.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after lower-casing: {', '.join(clashes)}")
    return lowered


def lowercase_columns(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rename columns to lower case; fail when two names become equal."""
    return df.toDF(*lowered_names(list(df.columns if names is None else names)))


def scan_csv(spark: SparkSession, path: str, max_rows: int | None = None, sampling_ratio: float = 1.0) -> DataFrame:
    """Read a raw header CSV file with inferred types and lower-cased column names.

    With ``max_rows`` only the first rows of the file, in file order, are kept.
    Any line that cannot be parsed fails the read.
    """
    names = header_names(spark, path)
    options = {"inferSchema": "true", "samplingRatio": str(sampling_ratio), "mode": "FAILFAST", "enforceSchema": "false"}
    df = _open_csv(spark, path, options, max_rows=max_rows)
    if len(df.columns) != len(names):
        raise ValueError(f"{path}: header has {len(names)} names but {len(df.columns)} columns were read")
    return lowercase_columns(df, names)


def ingest_files(
    spark: SparkSession, paths: Iterable[str], destination: str, max_rows: int | None = None
) -> DataFrame:
    """Load each raw file into a table ``destination/<name>`` and report the outcome.

    A file that cannot be read or parsed fails alone and the rest still load.
    Each loaded table replaces any earlier table of that name entirely.
    Returns one row per file: table, status ('loaded' or 'failed'), rows, error.
    """
    report = []
    for path in paths:
        name = table_name(path)
        target = f"{destination.rstrip('/')}/{name}"
        try:
            scan_csv(spark, path, max_rows).write.mode("overwrite").parquet(target)
            rows = spark.read.parquet(target).count()
            report.append((name, "loaded", rows, None))
        except Exception as exc:  # a bad file is reported, the others still load
            report.append((name, "failed", 0, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def header_report(spark: SparkSession, paths: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """The lower-cased column names of each file, and the files that have none.

    The first table has one row per file and header position: table, position, column_name.
    A file that cannot be read, or whose lower-cased names collide, is in the second instead:
    table, error.
    """
    rows, failed = [], []
    for path in paths:
        try:
            names = lowered_names(header_names(spark, path))
        except Exception as exc:  # a bad file is reported, the others are still listed
            failed.append((table_name(path), f"{type(exc).__name__}: {exc}"))
            continue
        rows.extend((table_name(path), i + 1, n) for i, n in enumerate(names))
    return (
        spark.createDataFrame(rows, "table string, position int, column_name string"),
        spark.createDataFrame(failed, "table string, error string"),
    )


def write_single_csv(df: DataFrame, path: str, order: list[str] | None = None) -> str:
    """Write ``df`` as one CSV file with one header line, ordered by ``order`` if given.

    The rows are range-partitioned and sorted by many tasks into ordered part
    files without headers (or written as they are dealt); the parts are then appended, in order, to one file
    through the Hadoop file system, after a single header line.  Returns the
    file's path.
    """
    spark = df.sparkSession
    parts = f"{path.rstrip('/')}.parts"
    if order:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    (
        df.write.mode("overwrite")
        .options(**{**WRITE_OPTIONS, "header": "false"})
        .csv(parts)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    part_dir = jvm.org.apache.hadoop.fs.Path(parts)
    statuses = [s for s in fs.listStatus(part_dir) if s.getPath().getName().startswith("part-")]
    statuses.sort(key=lambda s: s.getPath().getName())
    out = fs.create(target, True)
    try:
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        for status in statuses:
            stream = fs.open(status.getPath())
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    fs.delete(part_dir, True)
    return path


def table_summary(spark: SparkSession, paths: Iterable[str], destination: str) -> DataFrame:
    """Load raw files as tables and describe them: table, rows, columns (names joined by ',')."""
    report = ingest_files(spark, paths, destination).collect()
    rows = []
    for r in report:
        if r.status != "loaded":
            continue
        columns = spark.read.parquet(f"{destination.rstrip('/')}/{r.table}").columns
        rows.append((r.table, r.rows, ",".join(columns)))
    return spark.createDataFrame(rows, "table string, rows bigint, columns string")
