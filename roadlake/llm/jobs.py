"""The corpus jobs: each takes a session and a folder of tables, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import (
    byte_pairs,
    decontamination,
    html_text,
    importance,
    languages,
    near_duplicates,
    quality_network,
    quality_rules,
    repeated_bytes,
    repeated_passages,
    spans,
    web_archives,
)
from roadlake.sources.tables import read_table
from roadlake.workspace import new_folder


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are cut."""
    cut = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cut.select("row.doc_id", "n_words", "n_removed", _digest(words).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a benchmark item, and the items concerned."""
    found = decontamination.contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        "contaminated",
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, and digests of its tokens and of the text decoded from them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_pairs.decode(byte_pairs.encode(documents).drop("text"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text and whether the certified quality rules keep it."""
    rated = quality_rules.rate_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return rated.select("doc_id", *quality_rules.MEASURES[:5], "base_failed", "kept", "lang", "n_upper")


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once 100-byte strings that start earlier are cut."""
    cut = repeated_bytes.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of each document and the smallest id among its near duplicates."""
    groups = near_duplicates.shingle_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    doc_id = F.when(F.col("doc_id") != spans.NO_ID, F.col("doc_id"))
    return groups.select(doc_id.alias("doc_id"), "n_shingles", "component_id")


def _remainder(divisor: int) -> Column:
    """Splits documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a model fitted on two of three folds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    model = languages.train(documents.where(~held_out))
    found = languages.identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by a network trained on four of five folds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    network = quality_network.train(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    rated = quality_network.rate(documents.withColumn("held_out", held_out), network)
    return rated.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    pages = html_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the tenth drawn for it."""
    documents, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    ranked = importance.rank_documents(importance.weigh_documents(documents, target))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's capture, read back from the archives that hold them."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    files = web_archives.write_archives(pages, new_folder(spark, "web-archives"))
    captures = web_archives.assemble(web_archives.read_archives(files))
    notes = F.str_to_map(F.col("metadata")[0]["text"], F.lit("\r\n"), F.lit(": "))
    return captures.select(
        notes["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        notes["original-page-id"].cast("long").alias("refers_to"),
    )
