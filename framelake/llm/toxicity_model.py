"""The toxicity classifier: word and character features, sliding windows and training.

The recurrent network takes two inputs per word: a word embedding and the mean embedding of the
word's character n-grams. Document-level labels give embeddings little signal for rare words, so
each input has an extra *evidence* feature. It is derived from training counts and measures how
strongly the word or one of its n-grams indicates toxicity. The n-grams generalize this evidence
to unseen forms of a word.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from framelake.llm.recurrent import Adam, AttentiveGru, sigmoid
from framelake.llm.words import Sequences, Words, mix

WINDOW_WORDS, WINDOW_STRIDE = 48, 36
GRAM_BYTES = (4, 5, 6, 7, 8, 9, 10, 12)

_EMBEDDING, _HIDDEN = 7, 12
_EMBEDDED_WORDS, _EMBEDDED_GRAMS = 4096, 1024
_SCORING_BATCH, _TRAINING_BATCH = 512, 64
_FOLDS = 10
_LEARNING_RATES = (0.02, 0.01, 0.004)
_STEPS_PER_RATE = 120

# A higher learning rate makes the embeddings overfit to words in mislabelled examples.
_EMBEDDING_LEARNING_RATE = 0.002

# A toxicity marker is assumed to be this many times more likely in toxic text. Log-likelihood
# ratios give no evidence up to _CHANCE_RATIO, and saturate at about twice _STRONG_RATIO.
_MARKER_ODDS = 100
_CHANCE_RATIO, _STRONG_RATIO = 4, 12
_CREDITED_SHARE = 0.4

# Benign words share short n-grams with insults, so cap the toxic count each word adds to them.
_SHORT_GRAM_BYTES, _SHORT_GRAM_USES = 5, 2


class Block:
    """A block of texts encoded as windows of word IDs, with feature codes for each distinct word.

    Windows are padded with an ID equal to the vocabulary size.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words.plain(texts)
        hashes = words.hashes()
        word_ids, vocab = pd.factorize(hashes.values)
        word_positions = np.empty(len(vocab), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))

        self.size = len(vocab)
        self.texts = hashes.holding(word_ids.astype(np.int32))
        self.words = Sequences(vocab, np.append(np.arange(self.size + 1), self.size))
        self.grams = [
            _extract_ngrams(words, word_positions, size) for size in GRAM_BYTES
        ]

        overflow_lengths = np.maximum(self.texts.lengths - WINDOW_WORDS, 0)
        window_indices = Sequences.counting(1 - (-overflow_lengths // WINDOW_STRIDE))
        padded = self.texts.padded(WINDOW_WORDS, self.size)
        starts = (
            window_indices.spread(padded.starts) + WINDOW_STRIDE * window_indices.values
        )
        window_view = np.lib.stride_tricks.sliding_window_view(
            padded.values, WINDOW_WORDS
        )
        self.windows = window_indices.holding(window_view[starts])


class Embedding:
    """An embedding table for the most frequent feature codes, mean-pooled per word."""

    def __init__(
        self, codes: Sequences, counts: np.ndarray, size: int, rng: np.random.Generator
    ) -> None:
        code_counts = pd.Series(codes.spread(counts)).groupby(codes.values).sum()
        self._codes = code_counts.nlargest(size).index
        self._vectors = rng.normal(0, 0.01, (len(self._codes), _EMBEDDING)).astype(
            np.float32
        )

    def rows(self, codes: Sequences) -> Sequences:
        rows = self._codes.get_indexer(codes.values)
        return codes.holding(rows).where(rows >= 0)

    def means(self, rows: Sequences) -> np.ndarray:
        sums = rows.holding(self._vectors[rows.values]).reduce(np.add)
        return sums / np.maximum(rows.lengths, 1).astype(np.float32)[:, None]

    def descend(self, rows: Sequences, output_grads: np.ndarray) -> None:
        updates = (
            _EMBEDDING_LEARNING_RATE
            * output_grads
            / np.maximum(rows.lengths, 1)[:, None]
        )
        np.subtract.at(
            self._vectors, rows.values, rows.spread(updates).astype(np.float32)
        )


@dataclass
class ToxicityModel:
    """A trained classifier. Its size, a few megabytes, is bounded by that of the training set."""

    network: AttentiveGru
    word_embedding: Embedding
    gram_embedding: Embedding
    evidence: list[pd.Series]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the highest window score for each text. Texts with no words score 0."""
        block = Block(texts)
        vectors = np.hstack(
            [self.embed(*self.rows(block)), _evidence_features(block, self.evidence)]
        )
        logits = self.window_logits(vectors, block.windows).reduce(np.maximum)
        return np.where(
            block.texts.lengths > 0, sigmoid(logits.astype(np.float64)), 0.0
        )

    def rows(self, block: Block) -> tuple[Sequences, Sequences]:
        return self.word_embedding.rows(block.words), self.gram_embedding.rows(
            block.grams[0]
        )

    def embed(self, word_rows: Sequences, gram_rows: Sequences) -> np.ndarray:
        means = self.word_embedding.means(word_rows), self.gram_embedding.means(
            gram_rows
        )
        return np.hstack(means)

    def window_logits(self, vectors: np.ndarray, windows: Sequences) -> Sequences:
        batches = np.array_split(
            windows.values, 1 + len(windows.values) // _SCORING_BATCH
        )
        logits = [
            self.network.logits(vectors.take(batch.T, axis=0)) for batch in batches
        ]
        return windows.holding(np.concatenate(logits))


def train(
    texts: pa.Array, labels: np.ndarray, toxic_prior: float, seed: int = 0
) -> ToxicityModel:
    """Train on texts with boolean labels of both classes, and calibrate to ``toxic_prior``.

    A document is toxic if any of its windows is (multiple-instance learning). Training alternates
    between selecting each example's highest-scoring window, initially by evidence alone, and
    fitting the example's label on that window. Evidence is computed out of fold to match how
    unseen texts are scored.
    """
    rng = np.random.default_rng(seed)
    block = Block(texts)
    folds = np.arange(len(texts)) % _FOLDS
    evidence, *out_of_fold = _count_evidence(block, labels, folds)
    features = np.stack(
        [_evidence_features(block, fold_evidence) for fold_evidence in out_of_fold]
    )

    counts = np.bincount(block.texts.values, minlength=block.size + 1)
    model = ToxicityModel(
        AttentiveGru(2 * _EMBEDDING + 2, _HIDDEN, rng),
        Embedding(block.words, counts, _EMBEDDED_WORDS, rng),
        Embedding(block.grams[0], counts, _EMBEDDED_GRAMS, rng),
        evidence,
    )
    optimizer = Adam(model.network.weights)
    rows = model.rows(block)
    windows = block.windows
    window_folds = windows.spread(folds)
    balanced_probs = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())

    window_scores = features.max(2)[window_folds[:, None], windows.values].max(1)
    for phase, learning_rate in enumerate(_LEARNING_RATES):
        if phase:
            embeddings = model.embed(*rows)
            for fold in np.unique(folds):
                in_fold = window_folds == fold
                vectors = np.hstack([embeddings, features[fold]])
                window_scores[in_fold] = model.window_logits(
                    vectors, windows.where(in_fold)
                ).values
        sort_order = np.lexsort([-window_scores, windows.spread(np.arange(len(texts)))])
        top_windows = windows.values[sort_order[windows.starts]]
        for batch in rng.choice(
            len(texts), (_STEPS_PER_RATE, _TRAINING_BATCH), p=balanced_probs
        ):
            # Rotate windows and mask word-level evidence to train every position and both inputs.
            word_ids = np.roll(top_windows[batch].T, rng.integers(WINDOW_WORDS), axis=0)
            batch_features = features[folds[batch], word_ids]
            masked_features = batch_features[:, : _TRAINING_BATCH // 3]
            masked_features[..., 0] *= masked_features[..., 1] < masked_features[..., 0]
            optimizer.step(
                _train_step(model, rows, word_ids, batch_features, labels[batch]),
                learning_rate,
            )

    model.network.weights["output_bias"] += np.log(toxic_prior / (1 - toxic_prior))
    return model


def _train_step(
    model: ToxicityModel,
    rows: tuple[Sequences, Sequences],
    word_ids: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
) -> dict[str, np.ndarray]:
    """Update the embeddings from a batch of windows, and return the network's gradients."""
    word_rows, gram_rows = (part.take(word_ids.ravel()) for part in rows)
    embeddings = model.embed(word_rows, gram_rows).reshape(*word_ids.shape, -1)
    gradients, input_grads = model.network.gradients(
        np.dstack([embeddings, features]), labels
    )
    input_grads = input_grads.reshape(word_ids.size, -1)
    model.word_embedding.descend(word_rows, input_grads[:, :_EMBEDDING])
    model.gram_embedding.descend(gram_rows, input_grads[:, _EMBEDDING : 2 * _EMBEDDING])
    return gradients


def _extract_ngrams(words: Words, word_positions: np.ndarray, size: int) -> Sequences:
    """Return the selected words' n-grams, including boundary spaces. The padding ID has none."""
    lengths = words.ends[word_positions] - words.starts[word_positions] + 2
    offsets = Sequences.counting(np.append(np.maximum(lengths - size + 1, 0), 0))
    starts = (
        offsets.spread(np.append(words.starts[word_positions] - 1, 0)) + offsets.values
    )
    codes = words.read(starts, min(size, 8))
    return offsets.holding(
        codes if size <= 8 else mix(codes) + words.read(starts + 8, size - 8)
    )


def _count_evidence(
    block: Block, labels: np.ndarray, folds: np.ndarray
) -> list[list[pd.Series]]:
    """Fit evidence for words and each n-gram size on all examples, then with each fold held out.

    Some benign words occur in toxic examples only by chance. After an initial pass, a toxic example
    therefore stops counting towards words whose evidence is far below that of its strongest word.
    """
    vocab_size = block.size + 1
    pairs = pd.unique(
        block.texts.spread(np.arange(len(labels))) * vocab_size + block.texts.values
    )
    text_ids, word_ids = np.divmod(pairs, vocab_size)
    is_toxic = labels[text_ids]
    toxic_prior = (is_toxic.sum() + 1) / (len(pairs) + 2)

    def count_by_class(mask: np.ndarray) -> np.ndarray:
        flat_indices = (is_toxic * vocab_size + word_ids)[mask]
        return np.bincount(flat_indices, minlength=2 * vocab_size).reshape(
            2, vocab_size
        )

    (initial_evidence,) = _fit_log_likelihood_ratios(
        block, [count_by_class(np.ones(len(pairs), bool))], toxic_prior
    )
    ratios = _lookup_ratios(block, initial_evidence).max(1)[word_ids]
    max_ratios = pd.Series(ratios).groupby(text_ids).transform("max").to_numpy()
    is_retained = ~is_toxic | (ratios >= _CREDITED_SHARE * max_ratios)
    masks = [
        is_retained,
        *(is_retained & (folds[text_ids] != fold) for fold in range(_FOLDS)),
    ]
    return _fit_log_likelihood_ratios(
        block, [count_by_class(mask) for mask in masks], toxic_prior
    )


def _fit_log_likelihood_ratios(
    block: Block, samples: list[np.ndarray], toxic_prior: float
) -> list[list[pd.Series]]:
    """Convert each sample's clean and toxic word counts to log-likelihood ratios per code."""
    log_normalizer = np.log(1 + toxic_prior * (_MARKER_ODDS - 1))
    tables: list[list[pd.Series]] = [[] for _ in samples]
    limits = [
        _SHORT_GRAM_USES if size <= _SHORT_GRAM_BYTES else np.inf for size in GRAM_BYTES
    ]
    for codes, limit in zip([block.words, *block.grams], [np.inf, *limits]):
        code_ids, distinct_codes = pd.factorize(codes.values)
        for table, (clean_counts, toxic_counts) in zip(tables, samples):
            class_counts = clean_counts, np.minimum(toxic_counts, limit)
            clean, toxic = (
                np.bincount(code_ids, codes.spread(counts)) for counts in class_counts
            )
            ratio = (
                toxic * np.log(_MARKER_ODDS)
                - (clean + toxic) * log_normalizer
                - _CHANCE_RATIO
            )
            table.append(
                pd.Series(ratio[ratio > 0], distinct_codes[ratio > 0], np.float32)
            )
    return tables


def _evidence_features(block: Block, evidence: list[pd.Series]) -> np.ndarray:
    return np.tanh(_lookup_ratios(block, evidence) / _STRONG_RATIO)


def _lookup_ratios(block: Block, evidence: list[pd.Series]) -> np.ndarray:
    """Return each distinct word's log-likelihood ratio and the maximum ratio of its n-grams."""
    max_ratios = []
    for codes, table in zip([block.words, *block.grams], evidence):
        rows = table.index.get_indexer(codes.values)
        matches = codes.holding(rows).where(rows >= 0)
        max_ratios.append(
            matches.holding(table.to_numpy()[matches.values]).reduce(np.maximum)
        )
    return np.column_stack([max_ratios[0], np.max(max_ratios[1:], axis=0)])
