"""The operators of this package applied to the corpus tables of a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.chat_format import format_conversations, read_conversations, text_part
from clickrank.llm.decontaminate import benchmark_hits
from clickrank.llm.language_id import identify_language, learn_languages
from clickrank.llm.license_scan import find_licenses
from clickrank.llm.near_duplicates import near_duplicate_classes
from clickrank.llm.page_text import extract_pages
from clickrank.llm.passage_dedup import remove_repeated_passages
from clickrank.llm.periodic_runs import find_periodic_runs
from clickrank.llm.personal_data import find_personal_data
from clickrank.llm.piece_sampling import join_pieces, load_pieces, sample_pieces
from clickrank.llm.quality_rules import judge, learn_rules, text_statistics
from clickrank.llm.token_files import read_token_files, write_token_files
from clickrank.sources.storage import TableStore


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Sizes and digests of conversations (``conv_id, turn, role, text``), read back from their formatted texts."""
    formatted = format_conversations(turns.withColumn("parts", text_part(F.col("text"))))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(formatted).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents, and whether base limits and learned rules keep them."""
    statistics = TableStore(spark).put("statistics", text_statistics(_table(spark, folder, "documents")))
    judged = judge(statistics, learn_rules(statistics, _table(spark, folder, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    kinds = ["email", "ip", "card", "phone"]

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def written(*names: str) -> Column:
        return F.array_join(F.concat(*map(listed, names)), ",")

    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(*kinds), 256).alias("base_sha256"),
        written(*kinds, "identifier").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark windows, and the items they are from."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return find_licenses(_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document when passages that occurred before are taken out."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and whether its pieces give the text back."""
    pieces = load_pieces()
    documents = _table(spark, folder, "documents")
    sampled = sample_pieces(documents.withColumn("digest", F.sha2("text", 256)), pieces, carry=("doc_id", "digest"))
    joined = join_pieces(sampled, pieces, carry=("doc_id", "digest", "pieces"))
    return joined.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).eqNullSafe(F.col("digest")).alias("lossless"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = learn_languages(documents.where("NOT held_out"))
    return identify_language(documents, model, carry=("doc_id", "held_out"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all its runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = find_periodic_runs(documents).withColumn("longest", longest)
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Places and checksums of the token ids of all documents, read back from the files that hold them."""
    path = TableStore(spark).path("token_files")
    write_token_files(_table(spark, folder, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
