"""The corpus operators as functions of ``(spark, base_dir)`` over stored tables.

Tables are Parquet: ``documents`` (doc_id, text, lang, ...), ``embeddings``
(vec_id, embedding, label), and ``pages`` (page_id, url, html).  Tokenizer files lie in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvigil.llm import (
    byte_bpe,
    embedding_dedup,
    language_id,
    license_scan,
    minhash_dedup,
    packing,
    quality_rules,
    substring_dedup,
    token_counts,
    url_filters,
    vector_codes,
    warc,
)
from shopvigil.llm.components import checkpointed
from shopvigil.session import scratch_path

#: Host, start of the path, and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _words_alone(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 13-word passages that an earlier one has, as digests."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_passages(docs, window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2(_words_alone(F.col("text")), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written to web archives and read back, with repeated payloads as revisits."""
    folder = scratch_path(spark, "warc")
    warc.write_warc(_table(spark, base_dir, "pages"), folder, date="2026-03-02T00:00:00Z")
    response = F.col("response")
    stored = response["record_type"] == "response"
    pages = checkpointed(warc.assemble_captures(warc.read_warc(spark, folder)).select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.when(stored, F.octet_length(response["payload"])).otherwise(response["payload_bytes"]).alias("payload_bytes"),
        F.when(stored, F.sha1(response["payload"])).otherwise(response["payload_digest"]).alias("payload_digest"),
        response["record_type"].alias("record_type"), response["target_uri"].alias("url"),
        response["record_id"].alias("record"), response["refers_to"].alias("original")))
    # A revisit names the record that holds its payload.
    holders = pages.where("original is null").select(F.col("record").alias("original"),
                                                    F.col("page_id").alias("refers_to"))
    revisits = pages.where("original is not null").join(holders, "original", "left")
    first = pages.where("original is null").withColumn("refers_to", F.lit(None).cast("long"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return first.select(columns).unionByName(revisits.select(columns))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return embedding_dedup.near_vectors(_table(spark, base_dir, "embeddings"), cosine=0.95)


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return minhash_dedup.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3,
                                         percent=85)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens, as checksums."""
    packed = packing.pack_documents(_table(spark, base_dir, "documents"),
                                    tokenizer_file("word_bpe_49k.json"), end_id=2, length=4096)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 4096 tokens."""
    counted = token_counts.count_tokens(_table(spark, base_dir, "documents"),
                                        tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang",
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out"))
    model = language_id.train(docs.where("not held_out"))
    return (language_id.identify_languages(docs.drop("lang"), model)
            .select("doc_id", "held_out", "lang_pred", "score"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents encoded by byte-level BPE and decoded again, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(_table(spark, base_dir, "documents"), ranks)
    return byte_bpe.decode_texts(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the URL rules on each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(_table(spark, base_dir, "pages"), rules)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of each document, and whether the rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def coded_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors as codes of 16 bytes, with the error of each and of all with its label."""
    coded = vector_codes.encode_vectors(_table(spark, base_dir, "embeddings"), parts=16, entries=64, rounds=2)
    if coded is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    rows = checkpointed(coded.rows.select("vec_id", "label", "code", "error"))
    by_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    scanned = license_scan.scan_licenses(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
