"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the last
return a subset of their input rows with the same schema. Run it with ``python corpus_pipeline.py TABLES TOKENS``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wellcycle.llm.decontamination import drop_contaminated
from wellcycle.llm.frames import stage
from wellcycle.llm.jaccard import drop_near_duplicates
from wellcycle.llm.language import drop_unidentified, fit_language_model
from wellcycle.llm.mixing import mix_sources
from wellcycle.llm.queries import (
    EOS_ID,
    read_corpus_table,
    get_target_weights,
    compute_token_checksums,
    resolve_tokenizer_path,
)
from wellcycle.llm.token_files import write_token_files
from wellcycle.scratch import new_scratch_path, scratch_scope
from wellcycle.session import start_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled rows and keep documents whose top language meets the 0.5 threshold.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a row; if every ``lang`` is
    null, only the null and letterless texts are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs), min_score=0.5)


def deduplicate_near_matches(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard similarity threshold of 0.8).

    Exact duplicates and repeated rows are also removed. Rows with a null id are dropped; texts with no words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, and rows with a null id."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_by_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources by their target weights, drop the excess documents and return rows in interleaved order.

    Weights come from the ``source_weights`` table. If it is missing, only a source that exceeds a third of the corpus
    is downsampled. Rows with a null source are treated as one additional source. Rows with a null id are dropped.
    """
    return mix_sources(docs, get_target_weights(spark, sf_dir, docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write token files in the input's storage order and return one row per document, read back from those files.

    Input that is not file-backed is written in id order. A null text is encoded as a single EOS token. Rows with a
    null id are dropped.
    """
    token_folder = token_folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, token_folder, resolve_tokenizer_path(), EOS_ID, order=None)
    return compute_token_checksums(spark, token_folder)


STAGES = [
    ("language_id", filter_by_language),
    ("ngram_jaccard_join", deduplicate_near_matches),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_by_source_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table and return the token file index.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back by the next stage.
    Token files are written to ``token_folder``, which defaults to a new path in the scratch directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (output_name, output_fn) = STAGES
    with scratch_scope(spark):
        for name, stage_fn in filter_stages:
            with scratch_scope(spark):
                docs = stage(stage_fn(spark, docs, sf_dir), name, outlive_scope=True)
        return stage(
            output_fn(spark, docs, sf_dir, token_folder),
            output_name,
            outlive_scope=True,
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token files for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    arguments = parser.parse_args()
    index = run(start_session("corpus pipeline"), arguments.tables, arguments.tokens)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
