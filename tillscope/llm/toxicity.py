"""Toxicity classifier trained to be insensitive to identity terms.

The model is logistic. A word's score is the sum of its feature weights (the whole word and its prefixes), and a
passage's score is the sum over its distinct words. A text takes its maximum passage score and all weights are
non-negative, so benign text cannot mask toxic content.

In labelled data, some identity terms appear mostly in abusive text, so a naive classifier learns that the terms
themselves are toxic. To counter this, training swaps the identity terms in labelled sentences and penalises any
resulting change in score (counterfactual logit pairing; Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillscope.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffers,
    parent_indices,
    ranges,
    run_bounds,
)
from tillscope.llm.tasks import slices_by_size, make_text_udf, text_slices
from tillscope.llm.training import Adam, Examples, sigmoid
from tillscope.llm.words import Words, is_alphanumeric, sanitize_text

# Interchangeable identity terms, keyed by a neutral term with the same grammatical form.
IDENTITY_TERMS = {
    "local": (
        "african american arab asian atheist bisexual black blind buddhist catholic chinese christian deaf disabled "
        "elderly european female foreign gay heterosexual hindu hispanic homosexual immigrant indian indigenous "
        "japanese jewish latino lesbian male mexican muslim nonbinary protestant queer sikh straight trans "
        "transgender white"
    ).split(),
    "people": (
        "africans americans arabs asians atheists boys buddhists catholics christians europeans foreigners gays girls "
        "hindus immigrants indians jews latinos lesbians men mexicans muslims protestants refugees sikhs women"
    ).split(),
    "person": "boy foreigner girl jew man refugee woman".split(),
}

# Weight of a counterfactual pair's squared logit difference, relative to the log loss of one example.
COUNTERFACTUAL_WEIGHT = 1.0

MAX_FEATURES = 2000

# Sliding window stride in words. Each passage is twice this long.
_HALF_PASSAGE = 64
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_MIN_WORDS_PER_PREFIX = 3
_SWAPS_PER_SENTENCE = 3
_WORDS_PER_BATCH = 2**17
_L1, _L2, _PRICE_POWER = 0.05, 0.2, 3
_RATE, _STEPS = 0.2, 200

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


@dataclass(frozen=True)
class _Terms:
    """Dictionary-encoded lowercase words of a batch of texts. ``bounds`` holds each text's offsets into ``codes``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Terms":
        codes, vocabularies, lengths = [], [], []
        for batch_slice in text_slices(texts) or [slice(0)]:
            data, text_bounds = to_byte_buffers(texts[batch_slice])
            words = Words.from_runs(data, text_bounds, is_alphanumeric(data))
            batch_codes, vocabulary = words.coded()
            codes.append(batch_codes + sum(map(len, vocabularies)))
            vocabularies.append(pc.utf8_lower(vocabulary))
            lengths.append(np.diff(words.bounds))
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        return cls(
            merged.indices.to_numpy()[np.concatenate(codes)],
            merged.dictionary,
            lengths_to_bounds(np.hstack(lengths)),
        )

    def occurrences(
        self, vocab_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text indices and positions in ``codes`` for the words selected by ``vocab_mask``."""
        for batch_slice in slices_by_size(np.diff(self.bounds), _WORDS_PER_BATCH):
            start, end = self.bounds[[batch_slice.start, batch_slice.stop]]
            positions = start + np.flatnonzero(vocab_mask[self.codes[start:end]])
            yield np.searchsorted(self.bounds, positions, side="right") - 1, positions

    def features(self) -> Iterator[pa.Array]:
        """Yield one array per feature type, aligned with the vocabulary, with nulls where a word is too short."""
        words = self.vocabulary
        lengths = pc.utf8_length(self.vocabulary)
        yield pc.binary_replace_slice(words, 0, 0, "=")
        for length in _PREFIX_LENGTHS:
            yield pc.if_else(
                pc.greater_equal(lengths, length),
                pc.utf8_slice_codeunits(words, 0, length),
                None,
            )


class _Passages:
    """Overlapping text passages, each stored as its distinct words that match at least one of the given features."""

    def __init__(self, terms: _Terms, features: Sequence[str]) -> None:
        names = pa.array(features, pa.large_string())
        feature_ids = np.column_stack(
            [
                pc.index_in(arr, names).fill_null(-1).to_numpy()
                for arr in terms.features()
            ]
        )
        has_feature = (feature_ids >= 0).any(axis=1)
        self._holders, feature_types = np.nonzero(feature_ids[has_feature] >= 0)
        self._features = feature_ids[has_feature][self._holders, feature_types]
        self._n_features = len(features)
        self._n_words = max(int(has_feature.sum()), 1)

        passage_counts = np.maximum((np.diff(terms.bounds) - 1) // _HALF_PASSAGE, 1)
        self._bounds = lengths_to_bounds(passage_counts)
        word_ids = np.cumsum(has_feature) - 1
        entries = np.empty(0, np.int64)
        for text_ids, positions in terms.occurrences(has_feature):
            stride_ids = (positions - terms.bounds[text_ids]) // _HALF_PASSAGE
            passage_ids = self._bounds[text_ids] + np.clip(
                [stride_ids - 1, stride_ids], 0, passage_counts[text_ids] - 1
            )
            entries = np.append(
                entries,
                _sorted_unique(
                    (
                        passage_ids * self._n_words + word_ids[terms.codes[positions]]
                    ).ravel()
                ),
            )
        self._passages, self._words = np.divmod(entries, self._n_words)
        self._entry_bounds = np.searchsorted(
            self._passages, np.arange(self._bounds[-1] + 1)
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and index of each text's highest-scoring passage."""
        word_scores = np.bincount(self._holders, weights[self._features], self._n_words)
        passage_scores = np.bincount(
            self._passages, word_scores[self._words], self._bounds[-1]
        )
        top_passages = np.lexsort((passage_scores, parent_indices(self._bounds)))[
            self._bounds[1:] - 1
        ]
        return passage_scores[top_passages], top_passages

    def gradient(
        self, passage_ids: np.ndarray, passage_grads: np.ndarray
    ) -> np.ndarray:
        """Backpropagate loss gradients from the given passages' scores to the feature weights."""
        sizes = np.diff(self._entry_bounds)[passage_ids]
        word_ids = self._words[ranges(self._entry_bounds[passage_ids], sizes)]
        word_grads = np.bincount(
            word_ids, np.repeat(passage_grads, sizes), self._n_words
        )
        return np.bincount(self._features, word_grads[self._holders], self._n_features)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with weights keyed by feature. ``=word`` matches a whole word; any other key is a prefix."""

    weights: Mapping[str, float]
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity probability of each text. Texts must be non-null."""
        max_scores, _ = _Passages(_Terms.of(texts), list(self.weights)).worst(
            np.array(list(self.weights.values()))
        )
        return pa.array(sigmoid(max_scores + self.bias))

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with each text's toxicity probability, from 0 to 1.

        The score depends only on the text, so duplicate rows get the same score and other columns have no effect.
        Long texts are not truncated. Null and empty texts get the model's minimum score.
        """
        return make_text_udf(self.probabilities, "double")(sanitize_text(text))


def counterfactual_pairs(
    texts: pa.Array, identity_terms: Mapping[str, Sequence[str]]
) -> list[tuple[str, str]]:
    """Pair each sentence containing identity terms with variants that use neutral or random identity terms."""
    neutral_by_term = {
        term: neutral for neutral, terms in identity_terms.items() for term in terms
    }
    if not neutral_by_term:
        return []
    alternation = "|".join(map(re.escape, neutral_by_term))
    term_pattern = re.compile(rf"\b(?:{alternation})\b")
    rng = Random(0)

    def replace_term(match: re.Match, swap_index: int) -> str:
        neutral = neutral_by_term[match[0]]
        return rng.choice(identity_terms[neutral]) if swap_index else neutral

    candidates = texts.filter(
        pc.match_substring_regex(texts, alternation, ignore_case=True)
    )
    sentences = (
        sentence
        for text in candidates
        for sentence in _SENTENCE_PATTERN.findall(text.as_py().lower())
    )
    return [
        (
            sentence,
            term_pattern.sub(partial(replace_term, swap_index=swap_index), sentence),
        )
        for sentence in filter(term_pattern.search, sentences)
        for swap_index in range(_SWAPS_PER_SENTENCE)
    ]


def _select_features(
    terms: _Terms, labels: np.ndarray, max_features: int
) -> tuple[list[str], np.ndarray]:
    """Return the features most associated with toxic texts, and their log-likelihood ratio (LLR) scores.

    A word's count is its document frequency. A prefix's count is the sum over all words that start with it.
    """
    n_words = len(terms.vocabulary)
    doc_freq, toxic_freq = np.zeros((2, n_words))
    for text_ids, positions in terms.occurrences(np.ones(n_words, bool)):
        pair_text_ids, word_ids = np.divmod(
            _sorted_unique(text_ids * n_words + terms.codes[positions]), n_words
        )
        doc_freq += np.bincount(word_ids, minlength=n_words)
        toxic_freq += np.bincount(word_ids, labels[pair_text_ids], n_words)
    base_rate, top_features = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2), []
    for is_prefix, feature_values in enumerate(terms.features()):
        encoded = feature_values.dictionary_encode(null_encoding="encode")
        n_terms, n_total, n_toxic = (
            np.bincount(encoded.indices, counts)
            for counts in (None, doc_freq, toxic_freq)
        )
        rate = np.clip(n_toxic / n_total, 1e-9, 1 - 1e-9)
        llr = n_total * (
            rate * np.log(rate / base_rate)
            + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
        )
        is_eligible = encoded.dictionary.is_valid().to_numpy(zero_copy_only=False)
        if is_prefix:
            is_eligible &= n_terms >= _MIN_WORDS_PER_PREFIX
        candidates = np.flatnonzero((rate > base_rate) & is_eligible)
        selected = candidates[
            np.argsort(-llr[candidates], kind="stable")[:max_features]
        ]
        top_features.extend(
            zip(
                llr[selected].tolist(),
                encoded.dictionary.take(selected).to_pylist(),
                strict=True,
            )
        )
    top_features = sorted(top_features, reverse=True)[:max_features]
    return [feature for _, feature in top_features], np.array(
        [llr for llr, _ in top_features]
    )


def fit_toxicity(
    examples: Examples,
    identity_terms: Mapping[str, Sequence[str]] = IDENTITY_TERMS,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a toxicity model with at most ``max_features`` weights. Training is deterministic.

    ``identity_terms`` must be lowercase. Unless both classes are present, the model predicts a constant: slightly
    above 0 if all examples are non-toxic, slightly below 1 if all are toxic, and 0.1 if there are no examples.
    """
    labels = examples.labels
    prior = (examples.weights @ labels + 0.1) / (len(labels) + 1)
    bias = np.log([prior / (1 - prior)])
    if len(set(labels)) < 2:
        return ToxicityModel({}, bias.item())

    terms = _Terms.of(examples.texts)
    features, llr = _select_features(terms, labels, max_features)
    pairs = counterfactual_pairs(examples.texts, identity_terms)
    train_passages = _Passages(terms, features)
    pair_passages = _Passages(
        _Terms.of(
            pa.array([sentence for pair in pairs for sentence in pair], pa.string())
        ),
        features,
    )
    # In a large vocabulary, some words correlate with a class by chance, so penalise low-LLR features more heavily.
    penalties = (np.log(len(terms.vocabulary) + 1) / llr) ** _PRICE_POWER

    weights = np.zeros(len(features))
    optimiser = Adam([weights, bias], _RATE, _STEPS)
    for _ in range(_STEPS):
        # Break ties by LLR while all of a text's passages still score zero.
        max_scores, top_passages = train_passages.worst(weights + 1e-9 * llr)
        errors = examples.weights * (sigmoid(max_scores + bias) - labels)
        pair_scores, top_pair_passages = pair_passages.worst(weights)
        pair_grads = 2 * counterfactual_weight * (pair_scores[0::2] - pair_scores[1::2])
        fairness_grad = pair_passages.gradient(
            top_pair_passages, np.column_stack([pair_grads, -pair_grads]).ravel()
        )
        optimiser.step(
            [
                train_passages.gradient(top_passages, errors)
                + fairness_grad
                + penalties * (_L1 + _L2 * weights),
                errors.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
    feature_weights = zip(features, weights.tolist(), strict=True)
    return ToxicityModel(
        {feature: weight for feature, weight in feature_weights if weight}, bias.item()
    )
