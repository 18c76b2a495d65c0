"""Five-stage pipeline that turns raw documents into packed training sequences. Part of ``tillscope.llm``.

Each stage takes the Spark session, the previous stage's output and the data directory, from which it may read
``labels`` or ``benchmark``. All stages except the last preserve their input columns, regardless of column names.
Every stage processes texts without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillscope.llm.decontamination import drop_contaminated
from tillscope.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    packing_plan,
    toxicity_model,
)
from tillscope.llm.simhash import drop_near_duplicates
from tillscope.llm.substrings import remove_repeats
from tillscope.session import build_session
from tillscope.sources.scratch import release_shuffles, scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the data directory's labelled documents.

    Rows are scored on text only, so duplicate rows get the same result and nulls in other columns have no effect.
    Null text is treated as empty, and a score equal to the threshold counts as toxic.
    """
    return docs.filter(toxicity_model(spark, sf_dir).score() < TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the smallest id (nulls last) per near-duplicate group.

    Duplicate rows fall into the same group, as do all null and empty texts.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in documents with smaller ids, and update ``n_chars`` for modified texts.

    No rows are dropped, including duplicates and rows whose text becomes empty. Rows with a null text or id are
    unchanged, and rows that share an id are not deduplicated against each other.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        )
    return remove_repeats(docs).select(row.alias("row")).select("row.*")


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units.

    Rows are checked independently, including duplicates and rows with a shared or null id. Null and empty texts
    are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the
    end-of-document token.
    """
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_items),
    ("best_fit_packing", packed),
]


def _run_first_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    if n_stages == 0:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage = STAGES[n_stages - 1]
    with scratch_scope() as materialize:
        output_df = materialize(
            stage(spark, _run_first_stages(spark, sf_dir, n_stages - 1), sf_dir), name
        )
    release_shuffles(spark)
    return output_df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory.

    Each stage's output is materialized as Parquet and deleted once the next stage has written its own output.
    """
    return _run_first_stages(spark, sf_dir, len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out_dir)
