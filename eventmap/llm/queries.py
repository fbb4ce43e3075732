"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.llm import alignment, bpe, decontaminate, lm, neardup, quality, secrets, sharding, substrings, wavelet
from eventmap.plans.tables import table
from eventmap.session import new_run_dir


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into 16 shards of equal row counts.

    Only the id, size and checksum of a document travel with its place.
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.into_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong spans,
    and all spans, those of linked credential parts included."""
    found = secrets.find_secrets(table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    strong = F.filter("secrets", lambda s: s["kind"].isin(*secrets.STRONG))
    return found.select(
        "doc_id",
        *[secrets.count_of("secrets", kind).alias(f"n_{kind}") for kind in secrets.STRONG],
        F.sha2(secrets.listed(strong), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"))


def vocabulary(ranks: str = "byte_bpe_multi_50k.tiktoken") -> dict[bytes, int]:
    """A rank file, in the folder TOKENIZER_DIR unless a path is given."""
    return bpe.read_ranks(os.path.join(os.environ.get("TOKENIZER_DIR", ""), ranks))


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file, in the folder TOKENIZER_DIR unless a path is given."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary(), digests_only=True)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs, digests_only=True)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 percent of their word pairs."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return neardup.near_duplicates(docs, width=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of the rules for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(docs).drop("text")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models of six sevenths of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm.score(docs, held_out, vocabulary())


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how well
    all documents support those links."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return alignment.link_support(docs, tokenizer_file("byte_bpe_50k.json").decode(),
                                  tokenizer_file("piece_bpe_32k.model"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, in order, to searchable compressed
    files, and describe each document as read back from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    shards = wavelet.write(docs, tokenizer_file("byte_bpe_50k.json").decode(), new_run_dir(spark, "token-files"))
    return wavelet.read(shards, docs.schema["doc_id"].dataType).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
