"""Toxicity scoring with a recurrent network over overlapping windows of a text.

A text's score is the maximum over its windows, so a long text does not dilute a toxic passage.
Labels are per document, so training uses each document's highest-scoring window
(multiple-instance learning). The inputs for each word are a word embedding, a character trigram
embedding, and features from the word's label distribution in the training sample.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from ledgerhound.distributed.ordering import top_n_per_key
from ledgerhound.distributed.scratch import scratch_scope, stored
from ledgerhound.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    positions_within_runs,
    sorted_unique,
    split_words,
    iter_text_blocks,
)
from ledgerhound.llm.corpus import broadcast_model, select_id_and_text
from ledgerhound.llm.recurrent import (
    PADDING,
    Adam,
    Parameters,
    compute_gradients,
    init_parameters,
    predict_log_odds,
    sigmoid,
)
from ledgerhound.llm.sampling import sample_texts_by_label

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_TRIGRAM_BITS = 14
_PRIOR_WEIGHTS = np.array([1, 10], np.float32)
_TRAINING_STEPS = 240
_TEXTS_PER_LABEL = 12
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3


def _words(texts: Sequence[str] | pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(pa.array(texts, pa.large_string())), _SEPARATORS)


class _WindowedTexts:
    """A batch of texts, encoded as overlapping windows of indices into its distinct words."""

    def __init__(self, texts: Sequence[str] | pa.Array):
        words = _words(texts)
        self.hashes, first_idx, word_ids = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )

        # A word of n bytes has n trigrams when padded with a space on each side.
        self.lengths = (words.ends - words.begins)[first_idx]
        padded = b" " + words.data.translate(
            bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
        )
        byte_values = np.frombuffer(padded, np.uint8)
        trigram_starts = np.repeat(
            words.begins[first_idx], self.lengths
        ) + positions_within_runs(self.lengths)
        packed = sum(
            byte_values[trigram_starts + offset].astype(np.uint32) << 8 * offset
            for offset in range(3)
        )
        self.trigrams = packed * np.uint32(0x9E3779B1) >> (32 - _TRIGRAM_BITS)

        max_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        self.window_counts = 1 + (max_starts + WINDOW_STRIDE - 1) // WINDOW_STRIDE
        self.first_windows = np.cumsum(self.window_counts) - self.window_counts
        text_idx = np.repeat(np.arange(len(texts)), self.window_counts)
        starts = np.minimum(
            WINDOW_STRIDE * positions_within_runs(self.window_counts),
            max_starts[text_idx],
        )
        positions = (words.bounds[text_idx] + starts)[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= words.bounds[text_idx + 1, None]] = len(word_ids)
        self.windows = np.append(word_ids, PADDING)[positions]


@dataclass(frozen=True)
class ToxicityModel:
    """The network and its lookup tables. The last row of each word table is for out-of-vocabulary words."""

    vocabulary: np.ndarray
    texts_with_word: np.ndarray
    """Document frequency of each word in the non-toxic and toxic sample texts."""
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    net: Parameters

    @classmethod
    def fit(
        cls, sample: Mapping[int, Sequence[str]], toxic_odds: float
    ) -> "ToxicityModel":
        """Fit on non-toxic (0) and toxic (1) texts, given the corpus's prior odds of a toxic text."""
        rng = np.random.default_rng(0)
        texts_by_label = [sample.get(label, []) for label in (0, 1)]
        hashes_by_label = [
            np.concatenate(
                [sorted_unique(_words([text]).hashes()) for text in ["", *texts]]
            )
            for texts in texts_by_label
        ]
        vocabulary = sorted_unique(
            np.concatenate([*hashes_by_label, ~np.zeros(1, np.uint64)])
        )
        counts = [
            np.bincount(vocabulary.searchsorted(hashes), minlength=len(vocabulary))
            for hashes in hashes_by_label
        ]
        model = cls(
            vocabulary,
            np.column_stack(counts).astype(np.float32),
            np.zeros((len(vocabulary), _EMBEDDING_DIM), np.float32),
            np.zeros((2**_TRIGRAM_BITS, _EMBEDDING_DIM), np.float32),
            init_parameters(2 * _EMBEDDING_DIM + len(_PRIOR_WEIGHTS), _HIDDEN_DIM, rng),
        )
        if all(texts_by_label):
            model._train(texts_by_label, rng)
        else:
            model.net["output"][:] = 0
        # Training batches are class-balanced, so add the corpus's prior log-odds to the bias.
        model.net["offset"] += log(toxic_odds)
        return model

    def _train(
        self, texts_by_label: Sequence[Sequence[str]], rng: np.random.Generator
    ) -> None:
        optimiser = Adam(self.net)
        for step in range(_TRAINING_STEPS):
            grads_by_label = []
            for label, texts in enumerate(texts_by_label):
                sample_idx = rng.integers(len(texts), size=_TEXTS_PER_LABEL)
                batch = _WindowedTexts([texts[index] for index in sample_idx])
                inputs = self._inputs(batch, own_label=label)
                if step < _TRAINING_STEPS // 3:
                    # Warm up on random windows, since an untrained network cannot pick the most toxic one.
                    window_idx = batch.first_windows + rng.integers(batch.window_counts)
                else:
                    logits = predict_log_odds(self.net, inputs, batch.windows)
                    logits_by_text = np.split(logits, batch.first_windows[1:])
                    window_idx = batch.first_windows + [
                        text_logits.argmax() for text_logits in logits_by_text
                    ]
                param_grads, input_grads = compute_gradients(
                    self.net, inputs, batch.windows[window_idx], label
                )
                self._move_embeddings(batch, input_grads)
                grads_by_label.append(param_grads)
            total_grads = {
                name: grads_by_label[0][name] + grads_by_label[1][name]
                for name in self.net
            }
            optimiser.step(
                total_grads,
                _NETWORK_LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS),
            )

    def _rows(self, batch: _WindowedTexts) -> np.ndarray:
        vocab_idx = self.vocabulary.searchsorted(batch.hashes)
        return np.where(self.vocabulary[vocab_idx] == batch.hashes, vocab_idx, -1)

    def _inputs(
        self, batch: _WindowedTexts, own_label: int | None = None
    ) -> np.ndarray:
        """Build the network's input vector for each distinct word.

        A training text is excluded from its words' counts (leave-one-out) to avoid label leakage.
        """
        vocab_idx = self._rows(batch)
        lengths = batch.lengths
        counts = self.texts_with_word[vocab_idx]
        if own_label is not None:
            counts[:, own_label] -= 1
        totals = np.ones(len(self.vocabulary), np.float32) @ self.texts_with_word + 1
        log_counts = np.log1p(
            (counts * totals.sum() / totals)[:, :, None] / _PRIOR_WEIGHTS
        )
        trigram_embeddings = self.trigram_vectors.take(batch.trigrams, axis=0)
        char_embeddings = (
            np.add.reduceat(trigram_embeddings, np.cumsum(lengths) - lengths)
            / lengths[:, None]
        )
        features = [
            self.word_vectors[vocab_idx],
            char_embeddings,
            (log_counts[:, 1] - log_counts[:, 0]) / 2,
        ]
        return np.hstack(features, dtype=np.float32)

    def _move_embeddings(self, batch: _WindowedTexts, input_grads: np.ndarray) -> None:
        word_updates, char_updates, _ = np.hsplit(
            _EMBEDDING_LEARNING_RATE * input_grads, [_EMBEDDING_DIM, 2 * _EMBEDDING_DIM]
        )
        self.word_vectors[self._rows(batch)] -= word_updates
        word_idx = np.repeat(np.arange(len(input_grads)), batch.lengths)
        has_grad = input_grads.any(axis=1)[word_idx]
        trigram_updates = (char_updates / batch.lengths[:, None])[word_idx[has_grad]]
        np.subtract.at(self.trigram_vectors, batch.trigrams[has_grad], trigram_updates)

    def score(self, texts: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability and window count."""
        batch = _WindowedTexts(texts)
        logits = predict_log_odds(self.net, self._inputs(batch), batch.windows)
        max_logits = np.maximum.reduceat(logits, batch.first_windows)
        return sigmoid(max_logits.astype(float)), batch.window_counts


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    max_chars: int = 16_000_000,
) -> ToxicityModel:
    """Fit on a class-balanced sample of labelled documents, capped by ``max_rows`` and ``max_chars``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Other label values are ignored, and a document
    with both labels counts as toxic. If either class is missing, the model gives every text the
    same score: the smoothed fraction of toxic labels, or 0.1 if there are no labels.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    with scratch_scope():
        matched_labels = stored(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        label_counts = dict(matched_labels.groupBy("label").count().collect())
        sampled_labels = stored(
            top_n_per_key(
                matched_labels, ["label"], [xxhash64("doc_id"), "doc_id"], max_rows // 2
            )
        )
        examples = stored(
            docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        sample = sample_texts_by_label(examples, max_rows, max_chars)
    return ToxicityModel.fit(
        sample, (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 9)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each full text: the maximum over its ``n_windows`` windows.

    A null or empty text counts as one empty window. Each input row produces one output row,
    regardless of its id; other columns are ignored. No shuffle is required.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            scores, window_counts = model_broadcast.value.score(block["text"])
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": scores, "n_windows": window_counts}
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, score double, n_windows bigint"
    )
