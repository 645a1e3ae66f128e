"""How differently the sources of a corpus use words, exactly.

Words are runs of letters (A to Z in any case, and every character beyond ASCII).  Each language keeps the words that
at least :data:`LEAST_DOCUMENTS` of its documents have.  A group is the documents of one source in one language; its
share of a word is smoothed and held in whole billionths, and the distance of two shares p and q is
``(p - q)^2 / (p + q)``, rounded down.

The sum of distances over all words depends only on how many words have which pair of counts in two groups.  These
joint tables come from matrix products: a block of words is a matrix with one column for each (group, count) that
occurs, 1 where the word has that count in that group.  The matrix's transpose times itself holds the number of words for every
pair of columns.  Blocks are added up, and each entry is priced once.  Words of like frequency share a block, so a
block has few columns.

Defined results: null text, language and source count as empty text; a source without words still has its groups;
a language without kept words gives distances of 0 and no single words; repeated rows are documents of their own; an
empty table gives an empty result.  Texts are counted in pieces, so their length doesn't matter.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.topk import top_k_per_group

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Words of a block: its matrix stays within some tens of megabytes.
BLOCK_TERMS = 512
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_GAP = re.compile(rb"[^a-z\x80-\xff]")
_PIECE = 1 << 20
#: A task passes its counts on when it holds this many, so its memory is bounded.
_MOST_COUNTS = 500_000

COUNTS = "lang string, source string, term string, count long, documents long"
JOINT = "lang string, source_a int, count_a long, source_b int, count_b long, terms long"


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The text's words in order, some at a time."""
    text, start = text.lower(), 0
    while len(text) - start > _PIECE:
        gap = _GAP.search(text, start + _PIECE)
        end = gap.start() if gap else len(text)
        yield _TERM.findall(text, start, end)
        start = end
    yield _TERM.findall(text, start)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each group's words, and in how many documents they are."""
    groups: defaultdict = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts, documents = groups[lang, source]
            own: set = set()
            for terms in text_terms(text):
                counts.update(terms)
                own.update(terms)
            documents.update(own)
            if sum(len(counts) for counts, _ in groups.values()) > _MOST_COUNTS:
                yield from map(_group_counts, groups.items())
                groups.clear()
    yield from map(_group_counts, groups.items())


def _group_counts(group: tuple) -> pa.RecordBatch:
    (lang, source), (counts, documents) = group
    terms = pa.array(counts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(terms)), pa.repeat(pa.scalar(source), len(terms)), terms,
         pa.array(counts.values(), pa.int64()), pa.array(map(documents.__getitem__, counts), pa.int64())],
        ["lang", "source", "term", "count", "documents"])


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each kept word of a language with its ``count`` there and its count in every source that has it."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")],
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    per_source = (texts.mapInArrow(_count_terms, COUNTS).repartition("lang", "term")
                  .groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    return (per_source.groupBy("lang", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"),
                 F.collect_list(F.struct("source", "count")).alias("sources"))
            .where(F.col("documents") >= least_documents))


def _joint_counts(batches: Iterator[pa.RecordBatch], block_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        counts = batch.column("counts")
        for start in range(0, len(langs), block_terms):
            here = langs[start:start + block_terms]
            for lang in np.unique(here):
                rows = start + np.flatnonzero(here == lang)
                block = counts.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), -1)
                yield _block_joint_counts(lang, block)


def _block_joint_counts(lang: str, counts: np.ndarray) -> pa.RecordBatch:
    """Numbers of words for every pair of (source, count) columns, of a matrix of words by sources."""
    terms, sources = counts.shape
    columns, source_of, count_of = np.empty_like(counts), [], []
    for s in range(sources):
        levels, place = np.unique(counts[:, s], return_inverse=True)
        columns[:, s] = place + sum(map(len, count_of))
        source_of.append(np.full(len(levels), s))
        count_of.append(levels)
    source_of, count_of = np.concatenate(source_of), np.concatenate(count_of)
    ones = np.zeros((terms, len(count_of)), np.float32)  # sums up to the block's size are exact
    ones[np.arange(terms)[:, None], columns] = 1
    product = ones.T @ ones
    a, b = np.nonzero(product)
    other = source_of[a] < source_of[b]
    a, b = a[other], b[other]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(a), pa.string()), pa.array(source_of[a].astype(np.int32)), pa.array(count_of[a]),
         pa.array(source_of[b].astype(np.int32)), pa.array(count_of[b]), pa.array(product[a, b].astype(np.int64))],
        ["lang", "source_a", "count_a", "source_b", "count_b", "terms"])


def share(count: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in billionths; decimals keep it exact at any count."""
    whole = [c.cast("decimal(28,0)") for c in (count, total, terms)]
    return F.lit(1) + F.call_function("div", (whole[0] + 2) * 1_000_000_000, whole[1] + whole[2] * 2)


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _language_table(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Per language its sources in order, their numbers of kept words' occurrences, and all of it together."""
    groups = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    found = words.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(
        F.sum("s.count").alias("total"))
    totals = (groups.join(found, ["lang", "source"], "left").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("groups")))
    kept = words.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("count").alias("lang_total"))
    return totals.join(kept, "lang", "left").select(
        "lang", F.col("groups.source").alias("names"), F.col("groups.total").alias("totals"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("kept", "lang_total")]).checkpoint()


def joint_tables(words: DataFrame, languages: DataFrame) -> DataFrame:
    """For two sources of a language (as places in its list) and a count in each: how many kept words have them."""
    by_source = F.map_from_entries("sources")
    counts = F.transform("names", lambda name: F.coalesce(F.try_element_at(by_source, name), F.lit(0)))
    rows = (words.join(languages.select("lang", "names"), "lang").select("lang", "count", "term", counts.alias("counts"))
            .repartitionByRange("lang", "count", "term").sortWithinPartitions("lang", "count").select("lang", "counts"))
    return (rows.mapInArrow(partial(_joint_counts, block_terms=BLOCK_TERMS), JOINT).repartition("lang", "source_a", "source_b")
            .groupBy("lang", "source_a", "source_b", "count_a", "count_b").agg(F.sum("terms").alias("terms")))


def source_pairs(words: DataFrame, languages: DataFrame) -> DataFrame:
    """The distance between any two sources of a language, in both directions."""
    key = ["lang", "source_a", "source_b"]
    pairs = (languages.select("lang", "names", "totals", "kept", F.posexplode("names").alias("i", "source"))
             .select("*", F.posexplode("names").alias("j", "item")).where("i <> j")
             .withColumns({"source_a": F.least("i", "j"), "source_b": F.greatest("i", "j")}))
    totals = [F.get("totals", f"source_{s}").alias(f"total_{s}") for s in "ab"]
    p, q = (share(F.col(f"count_{s}"), F.col(f"total_{s}"), F.col("kept")) for s in "ab")
    priced = (joint_tables(words, languages).join(pairs.where("i < j").select(*key, *totals, "kept"), key)
              .groupBy(*key).agg(F.sum(F.col("terms") * distance(p, q)).alias("value")))
    return pairs.join(priced, key, "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def source_terms(words: DataFrame, languages: DataFrame) -> DataFrame:
    """Words that a source uses more than its language does, with the distance of the two shares."""
    totals = languages.select("lang", "kept", "lang_total", F.explode(F.arrays_zip("names", "totals")).alias("g")).select(
        "lang", "kept", "lang_total", F.col("g.names").alias("source"), F.col("g.totals").alias("total"))
    own = words.select("lang", "term", F.col("count").alias("lang_count"), F.explode("sources").alias("s")).select(
        "lang", "term", "lang_count", "s.source", "s.count")
    shares = own.join(totals, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("count"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("kept")).alias("q"))
    return shares.where("p > q").select("lang", "source", "item", distance(F.col("p"), F.col("q")).alias("value"))


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: every other source by distance (``pair``), and its most telling words (``term``)."""
    words = term_counts(docs, least_documents).checkpoint()
    languages = _language_table(docs, words)
    order = [F.col("value").desc(), F.col("item")]
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    pairs = source_pairs(words, languages).withColumn("rank", ranked)
    terms = top_k_per_group(source_terms(words, languages), ["lang", "source"], order, top_terms, salt_col="item")
    columns = ["item", "value", "rank"]
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), *columns)
            .union(terms.select("lang", "source", F.lit("term").alias("part"), *columns)))


def audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the sources of ``documents``."""
    return audit(spark.read.parquet(f"{tables_dir}/documents.parquet"))
