"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per distinct text: the digest
and the id of the document that stays for it.  A batch of documents is reduced to one row per digest,
anti-joined with the index (a sort-merge join that needs no shuffle of the index) and what is new is
appended.  A text that the index knows keeps its first document for good; among new copies the largest
id stays.  Running a batch again changes nothing and returns the same rows.

Texts count as equal when they are identical after lower-casing A to Z.  Defined results: a null text
counts as empty; a null id yields to any other and stays only where no copy has an id; rows that repeat
both id and text are one document delivered twice and are all marked alike; an empty batch gives an
empty result.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import shared_dir


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only.  Pure ASCII text takes the faster general function, which does the same there."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))), 256))


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Name of the index table over ``path``, which is created when the session doesn't know it yet.

    An index keeps its number of buckets for life, so name the same number in every session.  It defaults
    to the session's shuffle partitions, with which appending needs no shuffle beyond the grouping.
    """
    name = f"digest_index_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'")
    return name


def dedup_batch(docs: DataFrame, index: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index; return per document the id that stays for its text.

    Columns: the id, ``keep_id``, ``group_size`` (rows of the batch with this text), ``kept`` and
    ``digest``.  The texts are read once; from there on only ids and digests move.
    """
    spark = docs.sparkSession
    digests = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")).checkpoint()
    groups = digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    new = groups.join(spark.table(index), "digest", "left_anti")
    new.select("digest", "keep_id").write.insertInto(index)
    spark.catalog.refreshTable(index)
    # Written out, so that the join below shuffles both sides and a text with very many copies can be split.
    stays = groups.drop("keep_id").join(spark.table(index), "digest").checkpoint()
    return (digests.join(stays, "digest")
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def new_index_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/digest_index/{uuid.uuid4().hex}"


def _named(docs: DataFrame, names: DataFrame, how: str) -> DataFrame:
    """The rows whose ``doc_id`` and text ``digest`` are in ``names``, or are not: these two and the whole ``row``."""
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.struct("*").alias("row")).alias("d")
    return rows.join(names.alias("n"), F.expr("d.doc_id <=> n.doc_id AND d.digest = n.digest"), how)


def _written(names: DataFrame) -> DataFrame:
    """``names`` as a table, whose size the planner knows: while it is small, no text is shuffled to join it."""
    path = f"{shared_dir(names.sparkSession)}/named_documents/{uuid.uuid4().hex}"
    names.write.parquet(path)
    return names.sparkSession.read.parquet(path)


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` and text ``digest`` are not in ``dropped``, with their own columns."""
    return _named(docs, _written(dropped.select("doc_id", "digest").distinct()), "left_anti").select("row.*")


def keep_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents marked ``kept``, with their own columns; those that repeat both id and text come once.

    ``rows`` has ``doc_id``, text ``digest`` and ``kept`` of every document.  Only the rows to drop and the
    repeated ones are joined with the texts.
    """
    special = _written(rows.groupBy("doc_id", "digest").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
                       .where("NOT kept OR n > 1"))
    single = _named(docs, special, "left_anti")
    repeated = special.where("kept")
    if not repeated.isEmpty():
        single = single.union(_named(docs, repeated, "left_semi").dropDuplicates(["doc_id", "digest"]))
    return single.select("row.*")


def keep_one_copy(docs: DataFrame, index: str | None = None) -> DataFrame:
    """The documents that stay, with their own columns."""
    spark = docs.sparkSession
    return keep_rows(docs, dedup_batch(docs, index or open_index(spark, new_index_path(spark))))


def copies_report(docs: DataFrame, index: str) -> DataFrame:
    """Every document with the copy that stays for it and the digest in hex."""
    found = dedup_batch(docs, index)
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def copies_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicate the whole of ``documents`` as the first batch of a new index."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return copies_report(docs, open_index(spark, new_index_path(spark)))


#: What ``copies_report_job`` returns, in DuckDB.
COPIES_REPORT_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
    FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM d
"""
