"""Language identification using averaged hashed subword embeddings, a softmax classifier and calibrated rejection."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    slice_by_bytes,
    get_byte_buffers,
    pack_byte_8grams,
    concat_ranges,
    row_sums,
    to_text_array,
)
from caseloom.llm.corpus import limit_arrow_batch_size
from caseloom.llm.words import SPACE, Words, make_translation_table

UNDETERMINED = "und"
_LETTERS_ONLY = make_translation_table(string.punctuation + string.digits)
_MAX_SUBWORD_LENGTH = 5
_BUCKET_BITS = 17
_BATCH_BYTES = 1 << 18
_SGD_BATCH_SIZE = 32
_HOLDOUT_INTERVAL = 5
_CALIBRATION_SNIPPETS = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on up to ``max_documents`` labelled excerpts of up to ``excerpt_chars`` characters.

    The sample budget is split equally across languages so that rare ones are represented. The known vocabulary
    consists of the most frequent subwords that cover ``familiar_share`` of each language's text. Rejection is
    calibrated assuming that ``foreign_share`` of the corpus is in unknown languages.
    """

    max_documents: int = 8000
    excerpt_chars: int = 1000
    dimensions: int = 16
    steps_per_language: int = 200
    learning_rate: float = 2.0
    familiar_share: float = 0.95
    foreign_share: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class RejectionModel:
    """Detects unknown languages from subword vocabulary coverage, since the softmax only ranks known languages.

    A long text is rejected if its coverage is below ``limit``. The ``prior`` log odds carry more weight for shorter
    texts. The default instance rejects nothing.
    """

    prior: float = 1.0
    limit: float = 0.0
    scale: float = 0.0
    half_evidence: float = 1.0

    def log_odds(self, coverage: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the log odds that each text is in a known language, given its coverage and subword count."""
        return self.prior + (coverage - self.limit) * self.scale * counts / (
            counts + self.half_evidence
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier over mean subword embeddings. Averaging discards text length, so calibration multiplies the
    logits by a factor that approaches ``scale`` and reaches half of it at ``half_evidence`` subwords.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    scale: float = 1.0
    half_evidence: float = 1.0
    rejection: RejectionModel = RejectionModel()

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            means
            @ self.weights
            * (self.scale * counts / (counts + self.half_evidence))[:, None]
        )

    def compact(self) -> "LanguageModel":
        """Fold the weights into the embeddings if that narrows them. Averaging is linear, so results are the same."""
        if len(self.languages) >= self.embeddings.shape[1]:
            return replace(self, embeddings=np.asfortranarray(self.embeddings))
        logits = np.asfortranarray(self.embeddings @ self.weights, np.float32)
        return replace(self, embeddings=logits, weights=np.eye(len(self.languages)))

    def predict(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's most likely language, its probability, and whether the text is rejected as unknown."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rejected = np.zeros(len(texts), bool)
        if self.languages:
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                features = _Subwords.of(texts[rows])
                tables = [*self.embeddings.T, self.familiar]
                means, counts = features.means(
                    tables, features.codes, features.text_bounds
                )
                probs = self.probabilities(means[:, :-1], counts)
                has_letter = pc.match_substring_regex(texts[rows], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                predictions[rows] = np.where(
                    has_letter, probs.argmax(1), len(self.languages)
                )
                scores[rows] = probs.max(1) * has_letter
                rejected[rows] = ~has_letter | (
                    self.rejection.log_odds(means[:, -1], counts) < 0
                )
        return (
            pa.array([*self.languages, UNDETERMINED]).take(predictions),
            scores,
            rejected,
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    A text is rejected if it is more likely to be in an unknown language, so a mix of known languages is accepted.
    Rejected texts still get their most likely language, with ties broken alphabetically.
    Texts that are null, empty or contain no letters are labelled ``und``, score 0 and are rejected. A model trained
    on no data labels everything ``und`` and rejects nothing.

    Rows are classified independently, so duplicates are preserved. Other columns pass through, including nulls, and
    existing columns with an output name are overwritten. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model, output_columns = model.compact(), ["lang_pred", "score", "rejected"]

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.predict(to_text_array(texts)), output_columns
        )

    prediction = predict_language("text")
    return docs.withColumns({name: prediction[name] for name in output_columns})


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on ``text`` and ``lang`` with stochastic gradient descent, and calibrate on a 20% holdout set.

    Rows with a null ``lang`` or no letters are excluded from the sample. If no language has at least five texts, the
    holdout set is empty and the model never rejects a text that contains a letter.
    """
    return _fit(_sample(labelled_docs, config), config)


@dataclass(frozen=True)
class _Subwords:
    """Texts as dictionary-encoded words, with the subword hash buckets of each distinct word."""

    codes: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> "_Subwords":
        """Extract subwords: byte n-grams of length 2 to 5 from each lowercased word, space-padded on both sides."""
        words = Words.split(pc.utf8_lower(texts), _LETTERS_ONLY)
        encoded = words.coded()
        data, offsets = get_byte_buffers(encoded.dictionary)
        ngrams = pack_byte_8grams(np.insert(data, 0, SPACE))[:-1]
        buckets = np.empty((len(ngrams), _MAX_SUBWORD_LENGTH - 1), np.int32)
        in_word = np.ones(buckets.shape, bool)
        for column, size in enumerate(range(2, _MAX_SUBWORD_LENGTH + 1)):
            buckets[:, column] = (
                ngrams & np.uint64(256**size - 1)
            ) * HASH_MULTIPLIER >> np.uint64(64 - _BUCKET_BITS)
            if column:
                in_word[:, column] = in_word[:, column - 1] & (
                    np.roll(data, 1 - column) != SPACE
                )
        valid_indices = np.flatnonzero(in_word)
        word_offsets = np.searchsorted(valid_indices, offsets * in_word.shape[1])
        return cls(
            encoded.indices.to_numpy(),
            words.text_bounds,
            buckets.ravel()[valid_indices],
            word_offsets,
        )

    def snippets(
        self, rows: np.ndarray, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a span of words from each text, favouring short spans because they are harder to classify."""
        word_counts = self.text_bounds[rows + 1] - self.text_bounds[rows]
        sizes = np.minimum(
            np.rint(max_words ** rng.random(len(rows))).astype(np.int64), word_counts
        )
        starts = self.text_bounds[rows] + rng.integers(word_counts - sizes + 1)
        return self.codes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)

    def buckets_of(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.word_bounds[codes + 1] - self.word_bounds[codes]
        return (
            self.buckets[concat_ranges(self.word_bounds[codes], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )

    def means(
        self, tables: Sequence[np.ndarray], codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each span's mean subword value per table, and its subword count. Distinct words are summed once."""
        counts = row_sums(np.diff(self.word_bounds)[codes], offsets)
        means = np.zeros((len(counts), len(tables)))
        non_empty = np.flatnonzero(counts)
        buckets = self.buckets.astype(np.intp)
        codes = codes.astype(np.intp)
        for dim, values in enumerate(tables):
            word_sums = np.add.reduceat(values.take(buckets), self.word_bounds[:-1])
            means[non_empty, dim] = (
                np.add.reduceat(word_sums.take(codes), offsets[non_empty])
                / counts[non_empty]
            )
        return means, counts

    def commonest(self, rows: np.ndarray, coverage: float) -> np.ndarray:
        """Return a mask of the most frequent buckets that account for ``coverage`` of these texts' subwords."""
        codes = self.codes[
            concat_ranges(self.text_bounds[rows], np.diff(self.text_bounds)[rows])
        ]
        word_counts = np.bincount(codes, minlength=len(self.word_bounds) - 1)
        counts = np.bincount(
            self.buckets,
            np.repeat(word_counts, np.diff(self.word_bounds)),
            1 << _BUCKET_BITS,
        )
        counts_desc = np.sort(counts)[::-1]
        return (
            counts
            >= counts_desc[
                np.searchsorted(counts_desc.cumsum(), coverage * counts.sum())
            ]
        )


def _sample(labelled_docs: DataFrame, config: TrainingConfig) -> pa.Table:
    """Take a sample stratified by language. Sampling by hash makes it independent of the table's storage layout."""
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\pL")
    )
    hashed_docs = valid_docs.selectExpr("lang", "text", "xxhash64(doc_id) AS draw")
    counts = hashed_docs.groupBy("lang").count().take(config.max_documents + 1)
    if len(counts) > config.max_documents:
        raise ValueError("there are more languages than documents to train on")
    doc_count = (
        F.create_map(*(F.lit(value) for row in counts for value in row))[F.col("lang")]
        if counts
        else F.lit(1)
    )
    start_expr = (
        f"int(1 + pmod(draw, greatest(length(text) - {config.excerpt_chars}, 1)))"
    )
    return (
        hashed_docs.filter(
            F.pmod("draw", doc_count) < config.max_documents // max(len(counts), 1)
        )
        .selectExpr(
            "draw",
            "lang",
            f"substring(text, {start_expr}, {config.excerpt_chars}) AS text",
        )
        .orderBy("draw", "lang", "text")
        .limit(config.max_documents)
        .toArrow()
    )


def _fit(sample: pa.Table, config: TrainingConfig) -> LanguageModel:
    features = _Subwords.of(to_text_array(sample["text"]))
    rng = np.random.default_rng(config.seed)
    rows = np.flatnonzero(np.diff(features.text_bounds))
    languages, labels = np.unique(sample["lang"].to_numpy()[rows], return_inverse=True)
    # Zero-initialize the embeddings so that subwords unseen in training do not favour any language.
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    weights = rng.normal(
        0, 2 / np.sqrt(config.dimensions), (config.dimensions, len(languages))
    )
    is_holdout = np.zeros(len(rows), bool)
    vocab_masks = np.zeros((len(languages), len(embeddings)), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]
        ] = True
        vocab_masks[label] = features.commonest(
            rows[(labels == label) & ~is_holdout], config.familiar_share
        )
    model = LanguageModel(
        languages.tolist(), embeddings, weights, vocab_masks.any(0).astype(np.float32)
    )
    if not model.languages:
        return model

    steps = config.steps_per_language * len(languages)
    for step, indices in enumerate(
        rng.choice(np.flatnonzero(~is_holdout), (steps, _SGD_BATCH_SIZE))
    ):
        buckets, offsets = features.buckets_of(
            *features.snippets(rows[indices], 24, rng)
        )
        _sgd_step(
            model,
            buckets,
            offsets,
            labels[indices],
            config.learning_rate * (1 - step / steps),
        )
    if not is_holdout.any():
        return model
    indices = rng.choice(np.flatnonzero(is_holdout), _CALIBRATION_SNIPPETS)
    snippets = features.snippets(rows[indices], 200, rng)
    labels = labels[indices]
    # Also score each snippet with its own language left out, to simulate an unknown language.
    leave_one_out = (vocab_masks.sum(0) > vocab_masks).astype(np.float32)
    coverage, counts = features.means([*leave_one_out, model.familiar], *snippets)
    rejection = _fit_rejection_model(
        coverage[:, -1],
        coverage[np.arange(len(labels)), labels],
        counts,
        config.foreign_share,
    )
    return _calibrate_temperature(
        replace(model, rejection=rejection),
        *features.means(embeddings.T, *snippets),
        labels,
    )


def _sgd_step(
    model: LanguageModel,
    buckets: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    lr: float,
) -> None:
    """Update the model in place with one SGD step on the cross-entropy loss of a mini-batch."""
    embeddings = model.embeddings
    weights = model.weights
    counts = np.diff(offsets)
    means = np.add.reduceat(embeddings[buckets], offsets[:-1]) / counts[:, None]
    errors = _softmax(means @ weights)
    errors[np.arange(len(labels)), labels] -= 1
    updates = (lr * errors @ weights.T / counts[:, None]).astype(np.float32)
    flat_indices = buckets[:, None] * embeddings.shape[1] + np.arange(
        embeddings.shape[1]
    )
    np.subtract.at(
        embeddings.ravel(),
        flat_indices.ravel(),
        np.repeat(updates, counts, axis=0).ravel(),
    )
    weights -= lr * means.T @ errors / len(labels)


def _calibrate_temperature(
    model: LanguageModel, means: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Grid-search the temperature scaling parameters that minimize log loss on the holdout set."""

    def loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(means, counts)[np.arange(len(labels)), labels]
            + 1e-9
        ).mean()

    grid = product(np.geomspace(0.25, 8, 16), np.geomspace(1, 1024, 11))
    return min(
        (
            replace(model, scale=scale, half_evidence=half_evidence)
            for scale, half_evidence in grid
        ),
        key=loss,
    )


def _fit_rejection_model(
    known_coverage: np.ndarray,
    unknown_coverage: np.ndarray,
    counts: np.ndarray,
    unknown_rate: float,
) -> RejectionModel:
    """Grid-search the threshold and scaling that minimize weighted log loss on known and unknown language examples."""

    def loss(candidate: RejectionModel) -> float:
        false_reject_loss = np.logaddexp(
            0, -candidate.log_odds(known_coverage, counts)
        ).mean()
        false_accept_loss = np.logaddexp(
            0, candidate.log_odds(unknown_coverage, counts)
        ).mean()
        return (1 - unknown_rate) * false_reject_loss + unknown_rate * false_accept_loss

    prior = np.log(1 / unknown_rate - 1)
    thresholds = np.linspace(unknown_coverage.mean(), known_coverage.mean(), 9)[1:-1]
    grid = product(thresholds, np.geomspace(8, 512, 10), np.geomspace(4, 1024, 7))
    return min((RejectionModel(prior, *params) for params in grid), key=loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
