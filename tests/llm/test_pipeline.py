"""Tests for the corpus pipeline. The documents and the addresses in them are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gablemart.llm.jobs import PACKING_TOKENIZER
from gablemart.llm.token_ids import resolve_tokenizer_path
from gablemart.session import create_report_df
from gablemart.storage.workspace import materialize
from tests.llm import samples

QUESTION = samples.generate_text(500, 15)


def make_pipeline_input(spark, rows: list[tuple]):
    docs_df = samples.make_documents_df(
        spark, rows, "score", "rejected", "spans", "component_id"
    )
    lang = F.when(F.col("doc_id") < 60, "ta")
    return docs_df.withColumns({"lang": lang, "n_chars": F.length("text").cast("long")})


def write_benchmark(spark, data_dir) -> str:
    benchmark_df = create_report_df(spark, [(1, QUESTION)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_filters_or_redacts_bad_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_docs = {
        doc_id: samples.generate_text(doc_id, 900) for doc_id in range(10, 60)
    }
    bad_docs = {
        60: clean_docs[10],
        61: clean_docs[11].upper() + " el",
        62: samples.generate_text(62, 80, "zü sch wa by gd"),
        63: f"{samples.generate_text(63, 80)} {QUESTION}",
        64: None,
        65: f"{samples.generate_text(65, 200)} ann@mail.example",
    }
    rows = [*clean_docs.items(), *bad_docs.items(), (12, clean_docs[12])]
    make_pipeline_input(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    ids_by_doc = {}
    packed_df = corpus_pipeline.run(spark, write_benchmark(spark, tmp_path))
    for chunk in packed_df.sort("start").collect():
        ids_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert texts == clean_docs | {
        65: bad_docs[65].replace("ann@mail.example", "[EMAIL]")
    }


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    rows = samples.make_edge_case_rows([samples.generate_text(9, 50) + " 192.0.2.1"])
    docs_df = materialize(make_pipeline_input(spark, rows))
    data_dir = write_benchmark(spark, tmp_path)
    results = {
        name: stage(spark, docs_df, data_dir) for name, stage in corpus_pipeline.STAGES
    }
    id_counts = Counter(doc_id for doc_id, _ in rows)
    first_chunks = results.pop("packing").filter("start = 0").collect()
    assert Counter(chunk.doc_id for chunk in first_chunks) == id_counts

    dropped_ids = {}
    for name, result_df in results.items():
        output_rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes
        assert all(row[2:-2] == tuple(docs_df.columns[2:-2]) for row in output_rows)
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )
        dropped_ids[name] = set(id_counts - Counter(row.doc_id for row in output_rows))
    assert dropped_ids.pop("language_id") >= {1, 2, 3}
    assert dropped_ids.pop("simhash_near_dedup") == {0, 2, 3}
    assert not any(dropped_ids.values())


def test_empty_corpus(spark, tmp_path):
    make_pipeline_input(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, write_benchmark(spark, tmp_path)).collect() == []


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, tmp_path, out_dir, monkeypatch
):
    make_pipeline_input(spark, [(1, "one"), (2, "two")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    conditions = iter(["doc_id = 2", "boolean(raise_error('stopped'))", "true"])

    def stub_stage(spark, docs_df, sf_dir):
        return docs_df.filter(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
    assert corpus_pipeline.run(spark, str(tmp_path), out_dir).select(
        "text"
    ).collect() == [("two",)]
