import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    random_text,
    write_corpus_tables,
)
from wellcycle.llm import frames, queries, queries_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.pages_without_boilerplate: queries_sql.PAGES_WITHOUT_BOILERPLATE,
    queries.near_copy_groups: queries_sql.NEAR_COPY_GROUPS,
    queries.exact_copy_groups: queries_sql.EXACT_COPY_GROUPS,
}
JVM_ONLY_QUERIES = (queries.benchmark_contamination, queries.pages_without_boilerplate)
ALL_QUERIES = (
    *SQL_BY_QUERY,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.token_file_index,
    queries.document_languages,
    queries.document_licenses,
    queries.source_mixture,
    queries.document_shards,
    queries.whitened_embeddings,
    queries.benchmark_like_documents,
)


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, monkeypatch, capsys, query):
    folder = f"{data_dir}/sf0.001"
    materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda df, *args, **kwargs: df.explain() or materialize(df, *args, **kwargs),
    )
    result_df = query(spark, folder)
    result_df.explain()
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        assert_same_rows(result_df, pa.table(connection.sql(SQL_BY_QUERY[query])))
    plans = capsys.readouterr().out
    forbidden_nodes = (
        "Cartesian",
        "NestedLoop",
        *(("Python", "Arrow", "Pandas", "RDD") if query in JVM_ONLY_QUERIES else ()),
    )
    assert "FileScan" in plans and not [
        node for node in forbidden_nodes if node in plans
    ]


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "folds", "fold", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", 4, 2, 0.99),
        (queries.toxicity_scores, "labels", "toxic", "predicted", 5, 0, 0.95),
    ],
)
def test_held_out_accuracy(
    spark, data_dir, query, table, label, prediction, folds, fold, accuracy
):
    labels_by_id = read_column_by_id(f"{data_dir}/sf0.01", table, label)
    rows = query(spark, f"{data_dir}/sf0.01").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in rows
    )
    is_correct = [
        row[prediction] == labels_by_id[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert sum(is_correct) >= accuracy * len(is_correct) > 0


def test_token_checksums(spark, data_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_dir))
    expected = []
    start = 0
    for position, (doc_id, text) in enumerate(
        sorted(read_column_by_id(f"{data_dir}/sf0.001", "documents", "text").items())
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids)),
                position,
            )
        )
        start += len(ids)
    assert (
        sorted(queries.token_file_index(spark, f"{data_dir}/sf0.001").collect())
        == expected
    )


def test_each_pipeline_stage_produces_expected_documents(
    spark, configure, tokenizer_dir, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    sources = ["hot"] * 7 + ["a", "b", None]
    benchmark_text = random_text(25, "item", "de")
    clean = [
        (i, random_text(60, i, lang), lang, sources[i % 10])
        for i, lang in enumerate(["en", "de", "fr"] * 80)
    ]
    clean += [(240, random_text(50_000, 0), None, "a")]
    without_words = [
        (300, None, "en", "a"),
        (301, "", "en", "a"),
        (302, "12 34", None, None),
    ]
    duplicates = [
        (310, clean[6][1].upper()),
        (311, apply_random_edits(clean[8][1], 1, 0)),
        clean[9],
        (None, random_text(30, "no id")),
    ]
    contaminated = [(320, f"{random_text(200, 320, 'de')} {benchmark_text}", "de", "b")]
    folder = write_corpus_tables(tmp_path, benchmark=[(1, benchmark_text)])
    input_df = stage_df = make_df(
        spark, clean + without_words + duplicates + contaminated
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.columns == input_df.columns
        stage(spark, stage_df, folder).write.parquet(f"{folder}/{name}")
        stage_df = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage.append(pq.read_table(f"{folder}/{name}")["doc_id"].to_pylist())

    for actual_ids, expected_rows in zip(
        ids_by_stage, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert Counter(actual_ids) == Counter(row[0] for row in expected_rows)
    source_counts = Counter(clean[doc_id][3] for doc_id in ids_by_stage[3])
    assert source_counts == {"hot": 126, "a": 25, "b": 24, None: 24}
    assert (
        [row.doc_id for row in stage_df.orderBy("start").collect()]
        == ids_by_stage[3]
        != sorted(ids_by_stage[3])
    )


def test_source_mixture_uses_target_weights_table(spark, tmp_path):
    folder = write_corpus_tables(
        tmp_path, [(i, "", "en", source) for i, source in enumerate("abc" * 30)]
    )
    pq.write_table(
        pa.table({"source": ["a", "b"], "weight": [0.75, 0.25]}),
        tmp_path / "source_weights.parquet",
    )
    selected = queries.source_mixture(spark, folder).where("selected").collect()
    assert Counter(row.source for row in selected) == {"a": 30, "b": 10}


def test_in_memory_rows_are_tokenized_in_id_order(spark, tokenizer_dir):
    index_df = corpus_pipeline.write_tokens(
        spark, make_df(spark, [(2, "b"), (1, None)]), "unused"
    )
    assert sorted(index_df.select("doc_id", "start", "n_tokens").collect()) == [
        (1, 0, 1),
        (2, 1, 2),
    ]


def test_pipeline_runs_on_empty_tables(spark, tokenizer_dir, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).collect() == []
