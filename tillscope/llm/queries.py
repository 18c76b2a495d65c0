"""Queries that apply the operators, with their production settings, to the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from tillscope.llm.decontamination import flag_contamination
from tillscope.llm.hilbert_search import nearest_neighbours
from tillscope.llm.packing import chunk_documents, pack_pieces
from tillscope.llm.quality import fit_quality_model
from tillscope.llm.simhash import simhash_groups
from tillscope.llm.substrings import remove_repeats
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.tokens import DocumentEncoder
from tillscope.llm.toxicity import ToxicityModel, fit_toxicity
from tillscope.llm.training import Examples, sample_examples
from tillscope.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tillscope.llm.words import normalize_whitespace
from tillscope.sources.scratch import output_folder

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_NAME = "word_bpe_49k.json"

SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 0, 1
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
N_NEIGHBOURS, QUERY_ID_STEP = 20, 20
TOXICITY_THRESHOLD, QUALITY_THRESHOLD = 0.3, 0.5

# Maps each label to its number of folds and the fold held out from training.
FOLDS = {"toxic": (4, 2), "quality": (3, 1)}

# Action, host and path of each URL rule.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# DuckDB SQL equivalent of ``page_verdicts`` for pages without aliases.
PAGE_RULES_SQL = f"""
WITH rules(action, domain, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path,
       arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(action, length(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, stored as a single Parquet file or a directory of them."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _load_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> DocumentEncoder:
    path = tokenizer_file or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_NAME
    )
    return DocumentEncoder.from_file(spark, path, end_id)


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` a sequence and offset. A checksum replaces its token ids to avoid shuffling them."""
    pieces = chunk_documents(
        docs,
        _load_encoder(docs.sparkSession, tokenizer_file, PACKED_END_ID),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of every document piece in training sequences of at most 2048 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_file)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's location, length and checksum."""
    token_dir = output_folder(spark, out_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, _load_encoder(spark, tokenizer_file, STORED_END_ID), token_dir
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on the URL rules and the page's aliases."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def _training_examples(spark: SparkSession, data_dir: str, label: str) -> Examples:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out(label))
    return sample_examples(
        read_corpus_table(spark, data_dir, "documents"), labels, label
    )


def _predict_labels(
    docs: DataFrame, label: str, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on a bounded sample of the labelled documents that are not held out."""
    return fit_toxicity(_training_examples(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    score = toxicity_model(spark, data_dir).score()
    return _predict_labels(
        read_corpus_table(spark, data_dir, "documents"),
        "toxic",
        score,
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    score = fit_quality_model(_training_examples(spark, data_dir, "quality")).score()
    return _predict_labels(
        read_corpus_table(spark, data_dir, "documents"),
        "quality",
        score,
        QUALITY_THRESHOLD,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters, and identify the item."""
    return flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and return word counts and a hash of each remaining text."""
    deduplicated_df = remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, N_NEIGHBOURS
    )
