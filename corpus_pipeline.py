"""Clean a corpus of documents in stages, each written as Parquet and read again.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the columns
of ``documents``; the last returns them as pieces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.decontaminate import benchmark_hits
from clickrank.llm.language_id import UNDETERMINED, identify_language, learn_languages
from clickrank.llm.near_duplicates import near_duplicate_classes
from clickrank.llm.personal_data import mask_documents
from clickrank.llm.piece_sampling import load_pieces, sample_pieces
from clickrank.sources.storage import TableStore


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those that are null or have no letter."""
    model = learn_languages(docs)
    if not model.languages:  # no document is labelled
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model, carry=tuple(docs.columns))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), carry=tuple(docs.columns))
    return found.where(F.size("hit_words") == 0).select(*docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, learned identifiers too, by the name of its kind, and count the characters anew."""
    masked = mask_documents(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write each text as sampled pieces of a public vocabulary."""
    return sample_pieces(docs, load_pieces(), carry=("doc_id", "lang", "source"))


STAGES = [
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("personal data", mask_personal),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    store = TableStore(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = store.put(f"stage_{number}", stage(spark, docs, folder))
    return docs
