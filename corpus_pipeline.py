"""Turns a folder's documents into token records for training.

Junk, near copies and benchmark passages go, the sources are mixed to their target
weights, and the mix is written as token records. Every stage takes the session, the
documents that the stage before it kept, and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linger.llm import decontaminate, jobs, mixing, quality, simhash
from linger.llm.shipping import ship_package
from linger.settings import work_dir

# Bits of a document's number that hold its place in a file; the others hold the file's number.
FILE_ROW_BITS = 40


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    ship_package(spark)
    return quality.keep_prose(docs)


def _numbered(docs: DataFrame, work: str) -> DataFrame:
    """The documents as ``doc``, each with a number in ``row``, by file and place in the file.

    The number stays the same if another read cuts the files into other splits, so stored
    documents are read again and not copied. Those that are not rows of files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"])
    except AnalysisException:
        docs.write.parquet(f"{work}/documents")
        docs = docs.sparkSession.read.parquet(f"{work}/documents")
        place = docs.metadataColumn("_metadata")
    names = docs.select(place["file_path"].alias("file")).distinct()
    names.select("file", F.row_number().over(Window.orderBy("file")).cast("long").alias("number")).write.parquet(f"{work}/files")
    files = F.broadcast(docs.sparkSession.read.parquet(f"{work}/files"))
    rows = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("at"))
    return rows.join(files, "file").select((F.shiftleft("number", FILE_ROW_BITS) + F.col("at")).alias("row"), "doc")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: the one with the smallest id.

    Of rows that share this id the first in the table stays. A row without an id stays
    only if no row of its group has one, and then the first.
    """
    ship_package(spark)
    # Ids may be missing or repeated, so rows are grouped and dropped by their number.
    work = work_dir(spark, "simhash")
    rows = _numbered(docs, work)
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), work, id_column="row")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which a passage of a benchmark item occurs."""
    return decontaminate.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row each time the mix takes a document, with its ``place`` in the mix.

    The document at which a source meets its target is taken whole or not at all,
    whichever ends nearer to the target.
    """
    # The mix is planned on numbered rows without their texts, which are joined once.
    work = work_dir(spark, "mix")
    rows = _numbered(docs, work)
    sized = rows.select("row", "doc.doc_id", "doc.source", mixing.count_words(F.col("doc.text")).alias("size"))
    taken = mixing.mix_sources(sized, work).where("taken > 0 AND 2 * taken >= size").select("row", "place")
    return rows.join(taken, "row").select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "place"), "place")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token records in the order of its places; returns their offset index."""
    ship_package(spark)
    return jobs.token_index(docs, "place")


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each result written before the next stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    work = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
