"""Test detection of verbatim benchmark items and their template variants. The questions are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillscope.llm import decontamination
from tillscope.llm.decontamination import drop_contaminated, flag_contamination
from tillscope.llm.queries import benchmark_contamination
from tillscope.llm.templates import LITERAL, NAME, NUMBER, UNIT, build_templates

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and pays {} for a basket. Then {} joins her for the way home. "
    "How many {} has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "$4.50", "Bob", "miles", "Alice"
)
SHORT_QUESTION = "name the largest moon of the planet"
BENCHMARK_ITEMS = [
    (8, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (9, SHORT_QUESTION),
    (10, "What is 2 + 2?"),
    (11, None),
    (12, ""),
]

VERBATIM_TEXTS = [
    ORIGINAL_QUESTION,
    ORIGINAL_QUESTION.upper(),
    ORIGINAL_QUESTION.lower().replace(" ", " |\n"),
    ORIGINAL_QUESTION.title(),
    ORIGINAL_QUESTION[:76],
]
TEMPLATE_VARIANTS = [
    QUESTION_TEMPLATE.format(
        "Priya", "1,250", "meters", "€12", "Tom", "meters", "Priya"
    ),
    QUESTION_TEMPLATE.format(
        "Mary Ann", "twenty-five", "km", "£3", "Alice", "km", "Mary Ann"
    ),
]
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Priya", 5, "km", "$9", "Tom", "km", "Nora"),
    QUESTION_TEMPLATE.format("Priya", 5, "km", "$9", "Priya", "km", "Priya"),
    QUESTION_TEMPLATE.format("Priya", 5, "km", "$9", "Tom", "hours", "Priya"),
    "Alice walks 3 miles to the market and pays nothing at all.",
    "What is 2 + 2?",
]


def benchmark(spark, items: list[tuple]):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def best_matches(spark, items: list[str], texts: list[str]) -> list[tuple | None]:
    """Return ``(item index, coverage, verbatim)`` for each text, or None if the text is not contaminated."""
    flags_df = flag_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, list(enumerate(items)))
    )
    return [
        (row.item_id, row.coverage, row.verbatim) if row.contaminated else None
        for row in sorted(flags_df.collect())
    ]


def test_numbers_names_and_units_become_typed_slots():
    plain, templated = build_templates(
        pa.array(["Then Mary Ann ran 1,200.5km, for $3", ".5 Bob", "Ann"])
    )
    assert templated.kinds.tolist() == [
        LITERAL,
        NAME,
        LITERAL,
        NUMBER,
        UNIT,
        LITERAL,
        UNIT,
        NUMBER,
        NUMBER,
        NAME,
        NAME,
    ]
    assert templated.bounds.tolist() == [0, 8, 10, 11] and plain.bounds.tolist() == [
        0,
        9,
        11,
        12,
    ]


@pytest.mark.parametrize("filter_bits", [2**20, 64])
def test_flags_only_verbatim_matches_and_consistent_variants(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(8)
    texts = [
        f"{random_text(rng, 20)} Question: {text} Answer {random_text(rng, 9)}"
        for text in [*VERBATIM_TEXTS, *TEMPLATE_VARIANTS, *CLEAN_TEXTS]
    ]
    actual = sorted(
        flag_contamination(
            documents(spark, enumerate(texts)), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
    )
    expected = [(True, 7, True)] * len(VERBATIM_TEXTS) + [(True, 7, False)] * len(
        TEMPLATE_VARIANTS
    )
    expected += [(False, None, None)] * len(CLEAN_TEXTS)
    assert [(row.contaminated, row.item_id, row.verbatim) for row in actual] == expected
    assert [row.coverage == 1 for row in actual[:7]] == [
        True,
        True,
        True,
        True,
        False,
        True,
        True,
    ]


def test_slot_heavy_items_match_as_templates(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who was faster?"
    )
    numbers, other_numbers = (
        ", ".join(map(str, range(start, start + 14))) for start in (1, 50)
    )
    items = [
        "Tom drives 120 miles in 2 hours. What is his average speed?",
        race_template.format("Tom", 5, 30, "Ann", 8, 50),
        "Convert 5 km, 300 m and 20 cm to 2 miles",
        f"What is the median of {numbers}?",
        "2, 3, 5, 7, 11, 13",
        "Tom ran 5 km in 30 minutes, Ann swam 2 km in 50 minutes, Joe rode 9 km in 20 minutes. Who won the race?",
    ]
    expected = {
        "Bob drives 90 miles in 3 hours. What is his average speed?": (0, 1, False),
        race_template.format("Raj", 7, 41, "Mia", 9, 62): (1, 1, False),
        "Convert 7 kg, 250 g and 9 mg to 4 pounds": (2, 1, False),
        "2, 3, 5, 7, 11, 13": (4, 1, True),
        "Raj ran 6 km in 31 minutes, Mia swam 3 km in 55 minutes, Leo rode 8 km": (
            5,
            18 / 25,
            False,
        ),
        race_template.format("Raj", 7, 41, "Raj", 9, 62): None,
        "Bob naps 90 minutes in 3 hours. What is his average speed?": None,
        f"a table of {other_numbers}": None,
    }
    assert best_matches(
        spark, items, [f"we read: {text} and so on" for text in expected]
    ) == list(expected.values())


def test_multi_token_replacement_fills_single_slot(spark):
    bakery_template = "the old baker on the corner sold exactly {} loaves to {} before the shop of {} closed for good"
    ferry_template = "when the ferry left at {} with {} on board, how late was it?"
    items = [
        bakery_template.format(3, "Tom", "Ann"),
        ferry_template.format("3:30", "Dr. Lee"),
    ]
    numbers = ["1/2", "3:30", "2 1/2", "1 / 2", "½", "1½"]
    names = ["Mr. Smith", "Dr. J. K. Rao", "O'Brien"]
    expected = {
        **{
            bakery_template.format(number, "Tom", "Ann"): (0, 1, False)
            for number in numbers
        },
        **{
            bakery_template.format(3, name, "Mrs. Smith"): (0, 1, False)
            for name in names
        },
        ferry_template.format(4, "Mia"): (1, 1, False),
        ferry_template.format("4 : 15", "Mr.\nSmith"): (1, 1, False),
        bakery_template.format(3, "Mr. Smith", "Mr. Smith"): None,
        ferry_template.format(4, "Mia. Leo"): None,
    }
    assert best_matches(spark, items, list(expected)) == list(expected.values())


def test_short_items_match_only_full_lines_or_texts_and_count_is_logged(spark, caplog):
    items = ["What is 2 + 2?", "Photosynthesis", SHORT_QUESTION, "What is 2 + 2?", ""]
    expected = {
        "What is 2 + 2?": (0, 1, True),
        "a quiz\r\n  WHAT is 2+2\r\nthe end": (0, 1, True),
        "What is\n2 + 2?": (0, 1, True),
        "topics\n\nphotosynthesis\n": (1, 1, True),
        "What is 3 + 5?": None,
        "So what is 2 + 2?": None,
        "a note\nPhotosynthesis needs light": None,
        "\n": None,
    }
    assert best_matches(spark, items, list(expected)) == list(expected.values())
    assert "2 short benchmark items" in caplog.text


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    rng = random.Random(9)
    null_id_item = random_text(rng, 20)
    split_item_rows = [(4, SHORT_QUESTION[:16]), (5, SHORT_QUESTION[17:])]
    clean_rows = [
        *EDGE_CASE_TEXTS,
        (1, "same id but clean"),
        (None, "clean"),
        *split_item_rows,
    ]
    contaminated_rows = [
        (1, SHORT_QUESTION),
        (1, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (2, f"{random_text(rng, 450_000)} {TEMPLATE_VARIANTS[0]}"),
        (3, null_id_item),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    items = benchmark(spark, [*BENCHMARK_ITEMS, (None, null_id_item)])
    flag_counts = Counter(row[:2] for row in flag_contamination(docs, items).collect())
    assert flag_counts == Counter(
        [(doc_id, False) for doc_id, _ in clean_rows]
        + [(doc_id, True) for doc_id, _ in contaminated_rows]
    )
    assert Counter(drop_contaminated(docs, items).collect()) == Counter(
        documents(spark, clean_rows).collect()
    )


def test_flags_sample_documents_containing_benchmark_items(spark, larger_sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.lower().replace(".", " ").replace(",", " ").split()
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_table_rows(larger_sample_dir, "benchmark", "text")
        )
    )
    docs = read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams) for doc_id, text in docs
    }
    assert (
        dict(
            row[:2]
            for row in benchmark_contamination(spark, larger_sample_dir).collect()
        )
        == expected
    )


def test_handles_empty_inputs(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        not flag_contamination(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )
