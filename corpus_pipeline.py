"""Prepare the documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps, with the
columns of the documents table; the last one returns packed sequences. Stages
are written as Parquet and read back, so a later one never recomputes an
earlier one.

Ids may be missing or repeated. So the stages tell rows apart by their place in the
files, and apply what they find to exactly the row it was found in. Only what they find is
saved beside their results, never another copy of the texts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, packing, secrets, simhash
from strata.llm.tables import read_table, saved, send_few_texts
from strata.operators.joins import is_small

# Numbers of rows within a file take so many bits.
_ROW_BITS = 36
# Workers still hold memory from the stages before, so packing keeps fewer words than it would alone.
CACHED_WORDS = 400_000
# So many row numbers take some 200 MB in each executor.
BROADCAST_ROWS = 5_000_000


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique number for each row that is the same whenever ``docs`` is read; returns the new column's name.

    Rows read from files are numbered by file and place. Others are written once, which fixes their places.
    """
    row, name = unused_name(docs, "row_number"), unused_name(docs, "row_file")
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        placed = docs.select("*", path.alias(name), place.alias(row))
    except AnalysisException:
        docs = saved(docs, "documents")
        placed = docs.select("*", path.alias(name), place.alias(row))
    # One row for each file, which the driver lists anyway to read them.
    files = saved(docs.select(path.alias(name)).distinct().coalesce(1).withColumn("number", F.monotonically_increasing_id()),
                  "files").select(name, F.shiftleft("number", _ROW_BITS).alias("first"))
    files = files.withColumnRenamed("first", unused_name(docs, "first_row"))
    joined = placed.join(F.broadcast(files), name)
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns], (F.col(files.columns[1]) + F.col(row)).alias(row)), row


def without(rows: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``rows`` but those numbered in ``dropped``; whole texts are shuffled only if these are too many to broadcast."""
    return rows.join(F.broadcast(dropped) if is_small(dropped, BROADCAST_ROWS) else dropped, row, "left_anti")


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set each document's language to the one its text is in; texts without a language go."""
    send_few_texts(spark)
    found = language.identify_languages(docs, language.learn_from_labels(docs), kept_in="document")
    found = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates only one document with the smallest id stays; a missing id comes last."""
    send_few_texts(spark)
    rows, row = numbered(docs)
    found = simhash.near_duplicates(rows, row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    members = rows.select(row, "doc_id").join(found, row)
    first = members.groupBy("component_id").agg(F.min_by(row, order).alias("first"))
    others = members.join(first, "component_id").where(F.col(row) != F.col("first")).select(row)
    return without(rows, saved(others, "near-duplicates"), row).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark question, also a re-parameterised one, go."""
    rows, row = numbered(docs)
    leaks = decontamination.find_leaks(rows.select(F.col(row).alias("doc_id"), "text"),
                                       read_table(spark, folder, "benchmark"))
    leaks = saved(leaks.select(F.col("doc_id").alias(row)).distinct(), "leaking-documents")
    return without(rows, leaks, row).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Live-looking credentials are masked in the texts; every document stays."""
    send_few_texts(spark)
    rows, row = numbered(docs)
    found = secrets.find_secrets(rows, row).where(F.exists("secrets", lambda s: s["live"]))
    return secrets.redact(rows, saved(found, "live-secrets"), id_col=row).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    send_few_texts(spark)
    return packing.pack_documents(docs, packing.tokenizer_path(), cached_words=CACHED_WORDS)


STAGES = [
    ("language", keep_readable),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
