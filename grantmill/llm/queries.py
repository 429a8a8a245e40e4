"""Queries that run each operator on a full table from a source directory, with its standard settings.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``. Large outputs
are reduced to counts and digests so that two runs can be compared row by row.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2, try_sum, when

from grantmill.llm.bpe import BytePairCodec, encode_and_decode
from grantmill.llm.clustering import cluster_vectors
from grantmill.llm.corpus import in_fold, read_table, store, select_texts
from grantmill.llm.decontamination import find_contamination
from grantmill.llm.exact_dedup import group_exact_duplicates
from grantmill.llm.jaccard_join import group_near_duplicates
from grantmill.llm.language_id import identify_languages, train_language_model
from grantmill.llm.language_model import score_texts
from grantmill.llm.licence_notices import BASE_NOTICES, LICENCE_NOTICES
from grantmill.llm.licences import scan_licences
from grantmill.llm.sentence_dedup import remove_repeated_sentences
from grantmill.llm.sharding import link_exact_duplicates, shard_by_links
from grantmill.llm.suffix_dedup import remove_repeated_bytes
from grantmill.llm.vector_codes import encode_vectors, learn_codebooks
from grantmill.llm.web_archives import read_packages, resolve_revisits, write_packages
from grantmill.operators.joins import left_join
from grantmill.sources.scratch import resolve_output_folder


def load_word_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the BPE tokenizer with end-of-word markers from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def repeated_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text without duplicate sentence runs, and the number of bytes and spans removed."""
    deduped = remove_repeated_sentences(read_table(spark, source_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_bytes", "n_removed", "bigint(size(removed)) AS n_spans", "text"
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partition the documents into 16 shards balanced by row count, co-locating identical texts.

    ``size`` (the text's byte length plus one for a separator) and ``text_crc32`` let a reader verify a shard; for a
    null text they are 1 and 0. ``grown_shard`` is null because balanced shards must be reassigned when the shard count
    changes. Rows with the same ``doc_id`` are all returned and share one slot.
    """
    docs = read_table(spark, source_dir, "documents")
    sizes = select_texts(docs).selectExpr(
        "doc_id", "octet_length(text) + 1L AS size", "crc32(binary(text)) AS text_crc32"
    )
    return sizes.join(
        shard_by_links(docs, link_exact_duplicates(docs), 16), "doc_id"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and which member is retained."""
    return group_exact_duplicates(read_table(spark, source_dir, "documents")).drop(
        "text_hash"
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    return score_texts(
        read_table(spark, source_dir, "documents"), held_out=in_fold(2, 7)
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_and_decode(
        read_table(spark, source_dir, "documents"), load_word_codec(tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each one's full payload size, digest and revisit target."""
    archive_dir = resolve_output_folder(spark, output_dir).path
    write_packages(read_table(spark, source_dir, "pages"), archive_dir)
    records = read_packages(spark, archive_dir).selectExpr(
        "record_type",
        "record_id",
        "refers_to",
        "bigint(headers['warc-page-id']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return resolve_revisits(
        store(records), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_bytes(
        read_table(spark, source_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and a contamination flag.

    The longest verbatim match is reported with its starting word and benchmark item.
    """
    overlap = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        *("longest_match", "match_word", "match_item"),
    )


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group: the connected component of texts sharing 75% of their shingles."""
    return group_near_duplicates(read_table(spark, source_dir, "documents")).drop(
        "text_hash"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the labels of three of four folds."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fit"
    )


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's licence labels, and the count and first and last position of the three base phrases."""
    scanned = scan_licences(
        read_table(spark, source_dir, "documents"), (*BASE_NOTICES, *LICENCE_NOTICES)
    )
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.notice < len(BASE_NOTICES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.word)) AS first_word",
        "bigint(array_max(base.word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with its distance, the inertias and a digest of its centroid."""
    clustered = cluster_vectors(read_table(spark, source_dir, "embeddings"))
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, quantization error, total error for its ``label`` and codebook digest.

    Rows with a null label form one group.
    """
    embeddings = read_table(spark, source_dir, "embeddings")
    codebooks = learn_codebooks(embeddings)
    encoded = store(encode_vectors(embeddings, codebooks, label=col("label")))
    label_errors = encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel())).encode()
    ).hexdigest()
    return left_join(encoded, label_errors, ["label"], null_safe=True).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )
