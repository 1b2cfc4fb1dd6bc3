"""Predefined queries that run each corpus operator on a full table from a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcycle.files import HadoopFileSystem
from wellcycle.llm.boilerplate import drop_site_boilerplate
from wellcycle.llm.decontamination import contamination_report
from wellcycle.llm.exact_dedup import group_exact_duplicates
from wellcycle.llm.importance import sample_by_importance
from wellcycle.llm.jaccard import jaccard_components
from wellcycle.llm.language import fit_language_model, identify_language
from wellcycle.llm.licenses import scan_licenses
from wellcycle.llm.mixing import compute_capped_weights, build_pfair_schedule
from wellcycle.llm.sharding import read_shards, rendezvous_shard, write_shards
from wellcycle.llm.token_files import read_token_files, write_token_files
from wellcycle.llm.toxicity import fit_toxicity_model, score_toxicity
from wellcycle.llm.url_filter import UrlRule, label_pages_by_content, classify_urls
from wellcycle.llm.webpages import extract_url_host, extract_visible_text
from wellcycle.llm.whitening import identity_error, filter_valid_vectors, whiten
from wellcycle.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_ID = 1
N_SHARDS = 40
# Estimated size of a record in bytes, excluding its text.
RECORD_OVERHEAD = 16
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels``, ``benchmark`` or ``embeddings`` from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(folder, TOKENIZER_FILE)


def compute_token_checksums(spark: SparkSession, token_folder: str) -> DataFrame:
    """Read token files and return each document's start offset, token count, CRC32 of its 32-bit ids, and position."""
    return read_token_files(spark, token_folder, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "position",
    )


def get_target_weights(
    spark: SparkSession, folder: str, documents: DataFrame
) -> DataFrame:
    """Read ``source_weights`` (``source``, ``weight``) if it exists, or fall back to ``compute_capped_weights``."""
    has_weights = HadoopFileSystem(spark, folder).exists(
        f"{folder}/source_weights.parquet"
    )
    return (
        read_corpus_table(spark, folder, "source_weights")
        if has_weights
        else compute_capped_weights(documents)
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(documents, benchmark)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the labels of a 20% holdout set."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text and drop lines repeated on more than 5% of the same host's pages."""
    pages = read_corpus_table(spark, folder, "pages")
    return drop_site_boilerplate(
        pages.select(
            "page_id",
            extract_url_host("url").alias("host"),
            extract_visible_text("html").alias("text"),
        )
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_corpus_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a content classifier's results for its host."""
    pages, documents, labels = (
        read_corpus_table(spark, folder, name)
        for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages,
        label_pages_by_content(
            pages, documents, labels, max_examples=10_000, n_trees=10
        ),
        URL_RULES,
    )


def token_file_index(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return per-document metadata."""
    token_folder = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        token_folder,
        resolve_tokenizer_path(tokenizer_dir),
        EOS_ID,
    )
    return compute_token_checksums(spark, token_folder)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document using a model trained with 25% of the documents held out."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = identify_language(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's most restrictive license, if any, along with all licenses detected in it."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "license",
        "category",
        "size(notices) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
        "coalesce(array_max(notices.containment), 0D) AS containment",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a stream that mixes sources according to ``get_target_weights``."""
    documents = read_corpus_table(spark, folder, "documents")
    return build_pfair_schedule(documents, get_target_weights(spark, folder, documents))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as the one to keep."""
    return group_exact_duplicates(
        read_corpus_table(spark, folder, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to 40 shards by id, read them back, and return each one's metadata and shard if resharded to 41."""
    shard_folder = new_scratch_path(spark, "shards")
    write_shards(read_corpus_table(spark, folder, "documents"), shard_folder, N_SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return read_shards(spark, shard_folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each valid embedding to integers and return its first eight whitened components.

    ``deviation`` is the vector's exact squared distance from the mean, multiplied by the square of the vector count
    ``n``. It is null on 64-bit overflow.
    """
    embeddings = filter_valid_vectors(read_corpus_table(spark, folder, "embeddings"))
    quantize_sql = (
        "transform(embedding, c -> try_add(floor(1024 * double(c)), 100000)) AS x"
    )
    model, whitened_df = whiten(
        embeddings.selectExpr("vec_id", quantize_sql), n_components=8, column="x"
    )
    n = F.lit(model.n).cast("long")
    sums = F.lit(model.sums).try_cast("array<long>")
    scaled_diffs = F.zip_with(
        "x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    with_deviation = whitened_df.select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(identity_error(whitened_df, len(model.variances))).alias(
            "identity_error"
        ),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and sample 25% of those with at least 20 words."""
    documents, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    sampled = sample_by_importance(documents, benchmark, share=0.25, seed=7)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")
