"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a binary codeword, and each bit has its own logistic classifier over hashed
character n-grams. A text is assigned the language whose codeword has the lowest decoding loss,
which tolerates a few misclassified bits. Each bit's loss is weighted by its measured accuracy
for that language (Escalera et al., 2010).
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerhound.llm.arrays import iter_text_blocks
from ledgerhound.llm.corpus import broadcast_model, select_id_and_text
from ledgerhound.llm.sampling import sample_texts_by_label

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 4
_HASH_BITS = 17
_CHUNK_CHARS = 16_384
_STEPS_PER_LANGUAGE = 100
_SNIPPETS_PER_STEP = 64
_LEARNING_RATE = 0.3


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix with one well-separated row of -1 and +1 per language.

    Up to six languages use the exhaustive code of all binary splits. Larger sets use the
    random code with the greatest minimum Hamming distance among many candidates.
    """
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(
        np.resize([-1.0, 1.0], num_languages), (ceil(10 * log2(num_languages)), 1)
    ).T
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _iter_ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed character n-grams of the full text in bounded chunks."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    for start in range(0, len(code_points), _CHUNK_CHARS):
        chunk = code_points[start : start + _CHUNK_CHARS + _MAX_NGRAM_SIZE]
        hashes = np.ones(_CHUNK_CHARS, np.uint32)
        hashes_by_size = []
        for offset in range(_MAX_NGRAM_SIZE):
            last_chars = chunk[offset : offset + _CHUNK_CHARS]
            hashes = hashes[: len(last_chars)]
            hashes = ((hashes ^ (hashes >> 15)) + last_chars) * np.uint32(0x9E3779B1)
            hashes_by_size.append(hashes)
        yield np.concatenate(hashes_by_size) >> (32 - _HASH_BITS)


def _compute_margins(weights: np.ndarray, texts: Sequence[str]) -> np.ndarray:
    """Compute each classifier's log-odds per text, which scale with the square root of text length."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for margin, text in zip(margins, texts):
        num_ngrams = 0
        for ngrams in _iter_ngram_hashes(text):
            margin += np.ones(len(ngrams), np.float32) @ weights.take(ngrams, axis=0)
            num_ngrams += len(ngrams)
        margin /= num_ngrams**0.5
    return margins


def _sample_snippet(texts: Sequence[str], rng: np.random.Generator) -> str:
    """Sample a substring of 16 to 512 characters, favouring short ones as they are harder to classify."""
    text = texts[rng.integers(len(texts))]
    length = int(2 ** rng.uniform(4, 9))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _fit_classifiers(
    texts_by_language: Sequence[Sequence[str]], code: np.ndarray
) -> np.ndarray:
    """Fit one logistic regression per bit, training them together with AdaGrad."""
    rng = np.random.default_rng(0)
    weights = np.zeros((2**_HASH_BITS, code.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 0.01)
    for _ in range(_STEPS_PER_LANGUAGE * len(texts_by_language)):
        labels = rng.integers(len(texts_by_language), size=_SNIPPETS_PER_STEP)
        snippets = [_sample_snippet(texts_by_language[label], rng) for label in labels]
        errors = np.tanh(_compute_margins(weights, snippets) / 2) - code[labels]
        ngrams = [next(_iter_ngram_hashes(snippet)) for snippet in snippets]
        counts = np.array([len(hashes) for hashes in ngrams])
        active_features, inverse = np.unique(
            np.concatenate(ngrams), return_inverse=True
        )
        ngram_grads = np.repeat(errors.T / np.sqrt(counts), counts, axis=1)
        gradient = np.column_stack(
            [np.bincount(inverse, bit_grads) for bit_grads in ngram_grads]
        )
        grad_sq_sums[active_features] += gradient**2
        weights[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[active_features])
        )
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Language codewords and the per-bit classifiers that predict them."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    """Accuracy per language and bit, relative to that language's mean accuracy."""

    @classmethod
    def fit(cls, texts_by_language: Mapping[str, Sequence[str]]) -> "LanguageModel":
        """Fit a model to training texts keyed by language."""
        languages = sorted(texts_by_language)
        rng = np.random.default_rng(1)
        code = build_codewords(len(languages))
        weights = _fit_classifiers(
            [texts_by_language[language] for language in languages], code
        )
        correct = np.ones_like(code)
        for counts, codeword, language in zip(correct, code, languages):
            snippets = [
                _sample_snippet(texts_by_language[language], rng) for _ in range(500)
            ]
            counts += (_compute_margins(weights, snippets) * codeword > 0).sum(axis=0)
        return cls(
            languages, code, weights, correct / correct.mean(axis=1, keepdims=True)
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds into per-language probabilities."""
        losses = sum(
            np.logaddexp(0, -bit * margins) @ (self.reliability * (self.code == bit)).T
            for bit in (-1, 1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(
        self, texts: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, its probability, and the gap to the second highest."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores, score_gaps = np.zeros((2, len(texts)))
        valid_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text or ""))
        ]
        if valid_rows and self.languages:
            probs = self.decode(
                _compute_margins(self.weights, [texts[row] for row in valid_rows])
            )
            ranked = np.sort(np.pad(probs, ((0, 0), (1, 0))))
            labels[valid_rows] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[valid_rows], score_gaps[valid_rows] = (
                ranked[:, -1],
                ranked[:, -1] - ranked[:, -2],
            )
        return labels, scores, score_gaps


def fit_language_model(
    docs: DataFrame, max_rows: int = 4_000, max_chars: int = 8_000_000
) -> LanguageModel:
    """Fit a model on a size-limited sample of ``text`` and ``lang``, balanced across languages.

    Rows with a null id, text or language are ignored.
    """
    examples = docs.selectExpr("doc_id", "text", "lang AS label")
    return LanguageModel.fit(sample_texts_by_label(examples, max_rows, max_chars))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Predict ``lang_pred`` from each document's full text, with its probability as ``score``.

    A prediction is ``ambiguous`` if the top two probabilities differ by less than
    ``min_score_gap``. Ties go to the language that sorts first. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model has no languages. Each
    input row produces one output row regardless of its id, and other columns are ignored.
    No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            labels, scores, score_gaps = model_broadcast.value.predict(
                block["text"].to_pylist()
            )
            predictions = {
                "lang_pred": labels,
                "score": scores,
                "ambiguous": score_gaps < min_score_gap,
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **predictions})

    schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    return select_id_and_text(docs).mapInArrow(predict_batches, schema)
