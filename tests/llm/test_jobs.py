"""The jobs over a folder of tables: their columns, their held-out rows, untidy rows and empty tables."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlake.llm import (
    decontamination, embedding_dedup, graph_search, hard_negatives, language_id, language_model, main_text, near_dedup, packing,
    quality, token_alignment, token_counts, web_archive,
)

# Job, the first columns that it returns, and the table with one row for each of its own, if there is one.
JOBS = {
    "packing": (packing.packed_documents, "doc_id long, piece int, start long, length long", None),
    "near_dedup": (near_dedup.document_groups, "doc_id long, n_shingles long, component_id long, kept boolean", "documents"),
    "language_model": (language_model.document_scores, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double", "documents"),
    "language_id": (language_id.document_languages, "doc_id long, held_out boolean, lang_pred string, score double", "documents"),
    "token_counts": (token_counts.document_token_counts, "doc_id long, n_tokens long", "documents"),
    "web_archive": (web_archive.archived_pages, "page_id long", "pages"),
    "main_text": (main_text.page_texts, "page_id long, url string, text string, n_chars long", "pages"),
    "quality": (quality.document_quality, "doc_id long, held_out boolean, score double, predicted int", "documents"),
    "decontamination": (decontamination.leaked_documents, "doc_id long, item_id long", None),
    "embedding_dedup": (embedding_dedup.vector_groups, "vec_id long, n_links long, component_id long, kept boolean", "embeddings"),
    "hard_negatives": (hard_negatives.vector_hard_negatives, "anchor_id long, positive_id long, rank int, negative_id long, "
                       "positive_score long, negative_score long", None),
    "graph_search": (graph_search.vector_neighbours, "query_id long, rank int, vec_id long, score double", None),
    "token_alignment": (token_alignment.document_alignments, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                        "n_best long, count_sum long, groups_sha256 string", "documents"),
}
TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
HELD_OUT = {"language_model": (7, 2), "language_id": (4, 2), "quality": (5, 0)}


@pytest.fixture(scope="module")
def roots(spark, data_root, tmp_path_factory):
    """A few rows of each table with untidy ones among them, and the same tables without rows."""
    few, none = (str(tmp_path_factory.mktemp(name)) for name in ("few", "none"))
    for name in TABLES:
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        key = table.columns[0]
        rows = table.where(F.col(key) < 90)
        if name in ("documents", "pages", "embeddings"):
            blank = [F.lit(10_000).cast(f.dataType) if f.name == key else F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema]
            rows = rows.union(table.limit(1).select(*blank))
        if name == "documents":
            text = F.when(F.col(key) == 3, "").when(F.col(key) == 4, F.repeat(F.col("text"), 40)).when(F.col(key) == 5, "½ ①").otherwise(F.col("text"))
            rows = rows.withColumn("text", text)
        rows.coalesce(2).write.parquet(f"{few}/{name}.parquet")
        table.limit(0).write.parquet(f"{none}/{name}.parquet")
    return few, none


@pytest.mark.parametrize("name", sorted(JOBS))
def test_columns_rows_and_empty_tables(spark, roots, name):
    job, columns, source = JOBS[name]
    found = job(spark, roots[0])
    kinds = {"bigint": "long"}
    got = [f"{f.name} {kinds.get(f.dataType.simpleString(), f.dataType.simpleString())}" for f in found.schema]
    assert set(columns.split(", ")) <= set(got)
    rows = found.collect()
    if source:
        table = spark.read.parquet(f"{roots[0]}/{source}.parquet")
        assert sorted(r[0] for r in rows) == sorted(r[0] for r in table.select(table.columns[0]).collect())
    if name in HELD_OUT:
        modulus, rest = HELD_OUT[name]
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % modulus == rest) for r in rows)
    if name == "language_id":
        assert {r.doc_id for r in rows if r.lang_pred == "und"} >= {3, 5, 10_000}
    if name == "quality":
        assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    assert job(spark, roots[1]).count() == 0


def test_the_pipeline_packs_what_its_stages_keep(spark, roots):
    packed = corpus_pipeline.run(spark, roots[0])
    docs = spark.read.parquet(f"{roots[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, roots[0])
        assert kept.columns == docs.columns
        docs = kept
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert corpus_pipeline.run(spark, roots[1]).count() == 0


def test_added_tokens_are_packed_as_such(spark):
    from tokenizers import Tokenizer

    text = "one <|endoftext|> two<|endoftext|>"
    folder = os.environ["TOKENIZER_DIR"]
    want = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    packed, = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    raw = b"".join(i.to_bytes(4, "little") for i in [*want, 0])
    assert (packed.length, packed.ids_crc32) == (len(want) + 1, zlib.crc32(raw))
