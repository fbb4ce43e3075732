"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmap.llm import bpe, decontaminate, neardup, quality, secrets
from eventmap.llm.common import written
from eventmap.llm.queries import vocabulary
from eventmap.plans.tables import table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    groups = neardup.near_duplicates(docs.select("doc_id", "text"))
    dropped = written(groups.where("not kept").select("doc_id"), "duplicates")
    return docs.join(dropped, "doc_id", "anti")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets blotted out; addresses stay."""
    found = secrets.find_secrets(docs, "doc_id")
    hidden = F.filter("secrets", lambda s: s["kind"] != "endpoint")
    text = secrets.redacted(F.col("text"), hidden)
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*[changed[c].alias(c) if c in changed else c for c in docs.columns])


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the decoded text."""
    return bpe.encode(docs, vocabulary()).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_scan),
    ("byte-level BPE", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
