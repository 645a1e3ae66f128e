import os

import duckdb
import pytest

from pitwall.llm import exact_dedup
from tests.llm.docs import documents


@pytest.fixture
def index(spark):
    return exact_dedup.open_index(spark, exact_dedup.new_index_path(spark), buckets=3)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    want = con.execute(exact_dedup.COPIES_REPORT_SQL).fetchall()
    got = exact_dedup.copies_report_job(spark, folder).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_only_ascii_case_is_evened_out(spark, index):
    docs = documents(spark, [(1, "Straße É"), (2, "sTRAßE É"), (3, "straße é"), (4, None), (5, ""), (6, "x" * 200_000)])
    kept = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.dedup_batch(docs, index).collect()}
    assert kept == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True),
                    6: (6, 1, True)}


def test_index_remembers_earlier_batches(spark, index):
    first = documents(spark, [(1, "a"), (2, "A"), (3, "b")])
    again = documents(spark, [(9, "a"), (8, "c"), (None, "c"), (None, "d")])
    assert {r.doc_id for r in exact_dedup.dedup_batch(first, index).where("kept").collect()} == {2, 3}
    kept = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.dedup_batch(again, index).collect()}
    assert kept == {(9, 2, False), (8, 8, True), (None, 8, False), (None, None, True)}
    rerun = exact_dedup.dedup_batch(first, index)
    assert {r.doc_id for r in rerun.where("kept").collect()} == {2, 3}
    assert spark.table(index).count() == 4
    assert exact_dedup.dedup_batch(first.limit(0), index).count() == 0


def test_documents_keep_their_columns(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (2, "A"), (3, None)])
    left = exact_dedup.keep_one_copy(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect()) == sorted(docs.where("doc_id > 1").distinct().collect())
