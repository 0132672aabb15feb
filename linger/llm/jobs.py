"""Ready-made jobs over the stored corpus tables of a folder.

Each takes the session and the folder and returns one row per document, page or
conversation. Intermediate tables and archives go below the session's shared
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linger.llm import decontaminate, manifest, mixing, periods, pieces, quality, recompression, repeats, secrets, simhash, token_records, warc
from linger.llm.shipping import ship_package
from linger.settings import work_dir

# A tokenizer file of the folder named by TOKENIZER_DIR, and the id that ends a document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One stored table; also makes this package available to the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition, which travels to the executors as text."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the verified archives hold."""
    work = work_dir(spark, "warc")
    warc.write_archive(read(spark, data_dir, "pages"), f"{work}/archive", work)
    return warc.read_archive(spark, f"{work}/archive", work).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and list each one's place in the token stream."""
    return token_index(read(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "offset", "n_bytes"
    )


def token_index(docs: DataFrame, order_column: str | None = None) -> DataFrame:
    """Token records of ``docs`` in a new folder, by id or by ``order_column``, as their offset index."""
    spark = docs.sparkSession
    work = work_dir(spark, "tokens")
    token_records.write_token_records(docs, f"{work}/records", tokenizer_json(), END_ID, order_column=order_column)
    return token_records.index_token_records(spark, f"{work}/records", f"{work}/index")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds and the places of all."""
    strong = F.filter("spans", lambda s: s["strong"])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        _sha256(secrets.span_list(strong)).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats text found elsewhere, and a digest of the rest."""
    rest = repeats.remove_repeats(read(spark, data_dir, "documents"), work_dir(spark, "repeats"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and in which slots, joined by commas."""
    sizes = read(spark, data_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(sizes, work_dir(spark, "mix")).groupBy("doc_id").agg(
        *(F.first(c).alias(c) for c in ("size", "source_size", "target")), F.sum("taken").alias("taken"),
        F.array_join(F.array_sort(F.collect_list("slot")), ",").alias("slot"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.judge(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), work_dir(spark, "simhash"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to passages of benchmark items."""
    found = decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), work_dir(spark, "overlap"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return pieces.count_pieces(read(spark, data_dir, "documents"), tokenizer_json())


def documents_without_known_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one has in a passage, and a digest of the rest."""
    rest = recompression.drop_repeats(read(spark, data_dir, "documents"), work_dir(spark, "passages"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the longest, and digests of all and of the text without them."""
    longest = F.array_sort("runs", lambda a, b: F.when(a["length"] != b["length"], b["length"] - a["length"])
                           .when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    first = F.try_element_at(longest, F.lit(1))
    return periods.collapse_runs(docs).select("doc_id", "runs", "kept", first.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        _sha256(listed).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def manifest_check(docs: DataFrame, received_text: Column) -> DataFrame:
    """Check every document, with ``received_text`` in place of its text, against the manifest of all."""
    def digest(text: Column) -> Column:
        return manifest.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), digest(received_text).alias("received"))
    return manifest.check_rows(rows, work_dir(docs.sparkSession, "manifest"))
