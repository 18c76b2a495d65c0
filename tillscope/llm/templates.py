"""Convert texts to templates: lowercased tokens with typed placeholders (slots) for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import lengths_to_bounds, to_byte_buffers, ranges, to_binary
from tillscope.llm.words import Words, hash_strings, is_alphanumeric, is_between

LITERAL, NUMBER, NAME, UNIT = range(4)

# English numerals.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
FRACTION_SIGNS = "¼½¾⅐⅑⅒⅓⅔⅕⅖⅗⅘⅙⅚⅛⅜⅝⅞"

# Abbreviated titles. Their trailing period is part of a name, not a sentence boundary.
TITLES = "mr mrs ms mx dr prof rev fr capt col gen lt sgt gov sen rep pres hon mme mlle".split()

# Units of length, mass, volume, time, currency and ratio. Each name also matches with a plural "s".
UNIT_NAMES = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile "
    "milligram gram kilo kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon "
    "second minute hour day week month year cent dollar euro yen rupee peso degree percent"
).split()
UNIT_ABBREVIATIONS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l sec min h hr hrs mph kph usd eur gbp".split()
UNIT_SIGNS = "$%£¥€"

# Common sentence-initial English words, which are not classified as names even when capitalised.
SENTENCE_OPENERS = (
    "a after all an and as at before but by calculate can compute determine did do does during each every find for "
    "from given he her his how i if in is it its let later next no now of on out over she since so solve some suppose "
    "that the their then there these they this to today we what when where which while who why with yesterday you"
).split()


@dataclass(frozen=True)
class Template:
    """Tokens for a batch of texts, where text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``.

    ``values`` holds hashes of the lowercased tokens. ``kinds`` marks each token as a literal or a typed slot.
    ``line_bounds`` holds the token offsets of all line and text boundaries.
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    line_bounds: np.ndarray

    @property
    def symbols(self) -> np.ndarray:
        """Per-token keys for template matching: the value for a literal and the kind for a slot."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize into words, numbers (with separators), and unit and fraction signs. Other punctuation is dropped."""
    data, text_bounds = to_byte_buffers(texts)
    in_token = is_alphanumeric(data)
    is_digit = is_between(data, "0", "9")
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    separators = between_digits[np.isin(data[between_digits], list(b".,"))]
    separators = separators[
        ~np.isin(separators, text_bounds) & ~np.isin(separators + 1, text_bounds)
    ]
    in_token[separators] = is_digit[separators] = True
    breaks = [np.flatnonzero(is_digit[1:] != is_digit[:-1]) + 1]
    for sign in (
        np.frombuffer(sign.encode(), np.uint8) for sign in UNIT_SIGNS + FRACTION_SIGNS
    ):
        spans = np.flatnonzero(data == sign[0])[:, None] + np.arange(len(sign))
        spans = spans[(data[spans] == sign).all(axis=1)]
        in_token[spans] = True
        breaks += [spans[:, 0], spans[:, -1] + 1]
    return Words.from_runs(data, text_bounds, in_token, np.concatenate(breaks))


def _classify_tokens(vocabulary: pa.Array, lowered: pa.Array) -> np.ndarray:
    def is_in(*word_lists: list[str]) -> pa.Array:
        return pc.is_in(
            lowered,
            pa.array([word for words in word_lists for word in words], lowered.type),
        )

    conditions = [
        pc.or_(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(lowered, 0, 1)),
            is_in(NUMBER_WORDS, list(FRACTION_SIGNS)),
        ),
        is_in(
            UNIT_NAMES,
            [f"{name}s" for name in UNIT_NAMES],
            UNIT_ABBREVIATIONS,
            list(UNIT_SIGNS),
        ),
        pc.and_not(pc.utf8_is_title(vocabulary), is_in(SENTENCE_OPENERS)),
    ]
    masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
    return np.select(masks, [NUMBER, UNIT, NAME], LITERAL).astype(np.uint8)


def _slot_continuation_indices(
    words: Words, kinds: np.ndarray, is_title: np.ndarray
) -> np.ndarray:
    """Return the indices of words that share a slot with the next word."""
    indices = np.flatnonzero((kinds[:-1] == kinds[1:]) & (kinds[1:] != LITERAL))
    indices = indices[~np.isin(indices + 1, words.bounds)]
    ends = words.ends[indices]
    gap_widths = words.starts[indices + 1] - ends
    gaps = to_binary(
        words.data[ranges(ends, gap_widths)], lengths_to_bounds(gap_widths)
    ).cast(pa.large_string())
    separators = pc.ascii_trim_whitespace(gaps)

    def is_in(texts: pa.Array, *choices: str) -> np.ndarray:
        return pc.is_in(texts, pa.array(choices, texts.type)).to_numpy(
            zero_copy_only=False
        )

    is_abbreviated = is_title[indices] | (ends - words.starts[indices] == 1)
    in_number = (kinds[indices] == NUMBER) & (
        (gap_widths == 0) | is_in(separators, "/", "\N{FRACTION SLASH}", ":")
    )
    in_name = (kinds[indices] == NAME) & (
        is_in(gaps, "'", "’") | (is_abbreviated & is_in(separators, "."))
    )
    return indices[is_in(gaps, " ", "-") | in_number | in_name]


def build_templates(texts: pa.Array) -> tuple[Template, Template]:
    """Build two templates for the texts: one with only literals, and one with a slot for each number, name and unit.

    Capitalised words are treated as names. Words of the same kind separated only by a space or hyphen, such as
    "twenty-five" or "Mary Ann", are merged into one slot. So are fractions, times, and names with a title, initial or
    apostrophe, such as "1/2", "3:30" or "Mr. O'Brien". A slot's value combines the hashes of its last word and any
    title, so Mr. Smith and Mrs. Smith remain distinct.
    """
    words = _tokenize(texts)
    codes, vocabulary = words.coded()
    lowered = pc.utf8_lower(vocabulary)
    values = hash_strings(lowered)[codes]
    kinds = _classify_tokens(vocabulary, lowered)[codes]
    is_title = pc.is_in(lowered, pa.array(TITLES, lowered.type)).to_numpy(
        zero_copy_only=False
    )[codes]

    merged = _slot_continuation_indices(words, kinds, is_title)
    slot_values = np.delete(values, merged)
    title_indices = merged[is_title[merged]]
    np.add.at(
        slot_values,
        title_indices - merged.searchsorted(title_indices),
        values[title_indices],
    )
    line_ends = np.flatnonzero(is_between(words.data, "\n", "\r"))
    bounds = words.bounds, np.union1d(
        words.bounds, words.starts.searchsorted(line_ends)
    )
    slotted = Template(
        slot_values,
        np.delete(kinds, merged),
        *(offsets - merged.searchsorted(offsets) for offsets in bounds),
    )
    return Template(values, np.full_like(kinds, LITERAL), *bounds), slotted
