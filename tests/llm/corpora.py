"""Small test corpora. All texts, insults and chat turns in this package are synthetic."""

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key version copy cut spans start fingerprint score length ids host path rule address slot kind message point "
    "rank window _salt"
).split() + ["with.dot"]

# Null, empty, blank and very short texts, unusual whitespace and characters, and extreme ids.
EDGE_CASE_TEXTS = [
    (-(2**63), None),
    (-7, ""),
    (-6, " \t\r\n\x0b\x0c"),
    (-5, "One"),
    (-4, "\tÉÉ two\n"),
    (
        -3,
        "no\N{NO-BREAK SPACE}break \x00 \x1c\x85 \N{GRINNING FACE}\N{IDEOGRAPHIC FULL STOP} 漢字 ß İ 5€",
    ),
    (2**63 - 1, "x" * 5000),
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random nonsense words with no long repeated sequences."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names that an operator must ignore or pass through."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with conflicting columns added."""
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    texts: Iterable[str | None], end_id: int, tokenizer_name: str = "word_bpe_49k.json"
) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
