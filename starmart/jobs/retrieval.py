"""Jobs of the question front end: the context corpus and retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import shared_folder
from starmart.operators import quantised, retrieval
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_source


def context_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DDL, documentation and example SQL as one deduplicated corpus."""
    return retrieval.context_corpus(read_source(spark, tables_dir, "context_items"))


def _inputs(spark: SparkSession, tables_dir: str):
    items = read_source(spark, tables_dir, "context_items")
    questions = read_source(spark, tables_dir, "questions").select("question_id", "embedding")
    return questions, retrieval.retrieval_candidates(items)


def context_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest corpus items of each kind for every question, exactly."""
    questions, candidates = _inputs(spark, tables_dir)
    return retrieval.exact_top_k(questions, candidates, k=10)


def context_top_k_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten near corpus items of each kind for every question, found by compressed vectors."""
    questions, candidates = _inputs(spark, tables_dir)
    candidates = Warehouse(spark, f"{shared_folder(spark)}/starmart").stored(candidates, "candidates")
    return quantised.compressed_top_k(questions, candidates, k=10)


# Expected-result SQL (DuckDB) over the source tables.
CONTEXT_CORPUS_SQL = """SELECT sha256(content) || '-' || kind AS id, kind, content, min(entry_id) AS first_entry_id,
  count(*) AS copies FROM context_items GROUP BY kind, content"""

CONTEXT_TOP_K_SQL = """WITH cand AS (
  SELECT c.entry_id, c.kind, c.embedding FROM context_items c
  JOIN (SELECT kind, content, min(entry_id) AS entry_id FROM context_items WHERE embedding IS NOT NULL
        GROUP BY kind, content) b USING (kind, content, entry_id)),
scored AS (
  SELECT q.question_id, c.kind, c.entry_id,
    list_sum(list_transform(list_zip(q.embedding, c.embedding),
      lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ** 2)) AS distance
  FROM questions q, cand c WHERE q.embedding IS NOT NULL)
SELECT question_id, kind, CAST(rn AS INT) AS rank, entry_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id, kind ORDER BY distance, entry_id) AS rn FROM scored)
WHERE rn <= 10"""
