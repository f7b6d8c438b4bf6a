"""Language identification with averaged, hashed subword embeddings and a linear softmax.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (EACL 2017). The model is trained by stochastic
gradient descent on a bounded sample and then applied to every text in full, without a shuffle. Its probabilities are
calibrated on held-out texts, so a text can be rejected based on its probability of being misclassified.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    code_points,
    map_characters,
    lengths_to_offsets,
    batched_udf,
)
from tillworks.llm.sampling import sample_per_group

UNDETERMINED = "und"

_BUCKET_BITS = 18
_LONGEST_SUBWORD = 4
_DIMENSIONS = 16
_EMBEDDING_RATE = 4.0
_OUTPUT_RATE = 0.05
_LEAST_STEPS = 4000
# Augment the sample with short snippets so training and calibration capture the uncertainty of short texts.
_SNIPPETS_PER_TEXT = 2
_SNIPPET_CHARACTERS = (4, 400)
_CALIBRATION_STRIDE = 5
_CHARACTERS_PER_STEP = 1 << 15

# A text's subword hash buckets, their relative frequencies, its subword count, and its language index.
Example = tuple[np.ndarray, np.ndarray, int, int]


@dataclass(frozen=True)
class LanguageModel:
    """A linear classifier whose logits are the mean of a text's subword `embeddings`, multiplied by `output`.

    Calibration scales the logits by `sharpness` and shrinks them for short texts, halving them at `half_trust` subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        logit_scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_trust, 1)
        )
        return _softmax(mean_embeddings @ self.output * logit_scale[:, None])

    def predict(self, texts: pa.Array) -> pa.Array:
        padded = [f" {text or ''} " for text in texts.to_numpy(zero_copy_only=False)]
        letters = _encode_letters("".join(padded))
        offsets = lengths_to_offsets([len(text) for text in padded])
        sums = np.zeros((len(padded), self.embeddings.shape[1]))
        counts = np.zeros(len(padded))
        for start in range(0, len(letters), _CHARACTERS_PER_STEP):
            stop = min(start + _CHARACTERS_PER_STEP, len(letters))
            buckets = _hash_subwords(letters[start : stop + _LONGEST_SUBWORD])[
                :, : stop - start
            ]
            rows = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, stop),
            )
            row_starts = np.maximum(offsets[rows] - start, 0)
            sums[rows] += np.add.reduceat(
                sum(self.embeddings.take(ids, axis=0) for ids in buckets), row_starts
            )
            counts[rows] += np.add.reduceat(
                (buckets > 0).sum(axis=0, dtype=np.uint8), row_starts, dtype=np.int64
            )

        scorable = (np.bitwise_or.reduceat(letters, offsets[:-1]) & 1 > 0) & bool(
            self.languages
        )
        labels = np.full(len(padded), UNDETERMINED, object)
        scores = np.zeros(len(padded))
        if scorable.any():
            probs = self.probabilities(
                sums[scorable] / counts[scorable, None], counts[scorable]
            )
            labels[scorable], scores[scorable] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_texts: int = 3000,
    max_bytes: int = 24 << 20,
    epochs: int = 2,
    seed: int = 0,
) -> LanguageModel:
    """Train on `text` and `lang`, using at most `max_texts` distinct, untruncated texts and `max_bytes` in total.

    Languages are sampled round-robin, and the sample is independent of row order. Rows with no language or no letters
    are skipped, as are texts larger than an eighth of `max_bytes`. Duplicate rows count once. Every fifth text of each
    language is held out for calibration. If there are no usable rows, the returned model has
    no languages.
    """

    def fit(sample: pa.Table) -> pa.Table:
        model = _fit(
            sample.sort_by([("turn", "ascending"), ("lang", "ascending")]).to_pylist(),
            epochs,
            seed,
        )
        serialized_weights = {
            name: getattr(model, name).tobytes() for name in ("embeddings", "output")
        }
        return pa.Table.from_pylist([vars(model) | serialized_weights])

    # SGD is sequential, so run it in a single task and collect only the model to the driver.
    schema = "languages array<string>, embeddings binary, output binary, sharpness double, half_trust double"
    model_rows = (
        _sample_training_texts(labelled_docs, max_texts, max_bytes, seed)
        .groupBy()
        .applyInArrow(fit, schema)
        .collect()
    )
    if not model_rows:
        return _fit([], epochs, seed)
    languages, embeddings, output, *calibration = model_rows[0]
    output = np.frombuffer(output, np.float32).reshape(-1, len(languages))
    embeddings = np.frombuffer(embeddings, np.float32).reshape(-1, len(output))
    return LanguageModel(tuple(languages), embeddings, output, *calibration)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add or replace the predicted language `lang_pred`, its calibrated probability `score`, and a `rejected` flag.

    A text is rejected if `score <= min_score`: by default, if the prediction is at least as likely wrong as right.
    Only `text` is read, without truncation. Texts that are null or have no letters get `und` and a score of 0, as do
    all texts if the model has no languages. Ties are broken alphabetically. No rows are dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict_udf = batched_udf(
        lambda texts: LanguageModel(**broadcast_model.value).predict(texts),
        "struct<lang_pred:string,score:double>",
        1 << 20,
    )
    prediction = F.col("lang_pred")
    return (
        docs.drop("lang_pred", "score", "rejected")
        .withColumn("lang_pred", predict_udf(F.make_valid_utf8("text")))
        .withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )
        .withColumn("rejected", F.col("score") <= min_score)
    )


def _sample_training_texts(
    labelled_docs: DataFrame, max_texts: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample on hash and size alone, so only the selected texts are shuffled."""
    texts = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        "text",
        F.xxhash64(F.lit(seed), "text").alias("lot"),
        F.octet_length("text").alias("size"),
    )
    candidate_keys = (
        texts.filter(F.col("size") <= max_bytes // 8).drop("text").distinct()
    )
    sort_cols = ["turn", "lang"]
    sampled_keys = (
        sample_per_group(candidate_keys, ["lang"], max_texts)
        .orderBy(*sort_cols)
        .limit(max_texts)
        .withColumn("bytes", F.sum("size").over(Window.orderBy(*sort_cols)))
        .filter(F.col("bytes") <= max_bytes)
    )
    return (
        texts.join(F.broadcast(sampled_keys), ["lang", "lot", "size"])
        .dropDuplicates(sort_cols)
        .select(*sort_cols, "text")
    )


def _fit(sample: Sequence[dict], epochs: int, seed: int) -> LanguageModel:
    languages = tuple(sorted({row["lang"] for row in sample}))
    rng = np.random.default_rng(seed)
    training = _build_examples(
        [row for row in sample if row["turn"] % _CALIBRATION_STRIDE], languages, rng
    )
    holdout = _build_examples(
        [row for row in sample if not row["turn"] % _CALIBRATION_STRIDE], languages, rng
    )

    embeddings, output = _train_sgd(training, len(languages), epochs, rng)
    # Only the output layer's column space affects the logits. Projecting onto it saves dimensions with few languages.
    basis, output = np.linalg.qr(output)
    return _calibrate(LanguageModel(languages, embeddings @ basis, output), holdout)


def _encode_letter(character: str) -> int:
    """Encode letters and marks as twice the lowercase code point, plus 1 for letters. Return 0 for anything else."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


def _encode_letters(text: str) -> np.ndarray:
    return map_characters(code_points(text), _encode_letter, np.uint32)


def _hash_subwords(letters: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword length and start position, or 0 where there is no valid subword.

    A subword may start or end with a word boundary, but cannot span one.
    """
    size = len(letters)
    padded = np.concatenate([letters, np.zeros(_LONGEST_SUBWORD, np.uint32)])
    in_word = padded > 0
    hashes = np.ones(size, np.uint32)
    buckets = np.empty((_LONGEST_SUBWORD, size), np.uint32)
    for offset in range(_LONGEST_SUBWORD):
        hashes = (hashes ^ (hashes >> 15) ^ padded[offset : offset + size]) * np.uint32(
            0x9E3779B1
        )
        if offset < 2:
            valid = in_word[:size] | in_word[offset : offset + size]
        else:
            valid = valid & in_word[offset - 1 : offset - 1 + size]
        buckets[offset] = ((hashes >> 32 - _BUCKET_BITS) + 1) * valid
    return buckets


def _build_examples(
    rows: Sequence[dict], languages: Sequence[str], rng: np.random.Generator
) -> list[Example]:
    examples = []
    for row in rows:
        letters = _encode_letters(f" {row['text']} ")
        lengths = np.exp(
            rng.uniform(*np.log(_SNIPPET_CHARACTERS), _SNIPPETS_PER_TEXT)
        ).astype(int)
        starts = rng.integers(0, np.maximum(len(letters) - lengths, 1))
        subwords = _hash_subwords(letters)
        for span in [
            subwords,
            *(
                subwords[:, start : start + length]
                for start, length in zip(starts, lengths)
            ),
        ]:
            buckets, counts = np.unique(span[span > 0], return_counts=True)
            if total := counts.sum():
                examples.append(
                    (
                        buckets,
                        (counts / total).astype(np.float32),
                        total,
                        languages.index(row["lang"]),
                    )
                )
    return examples


def _train_sgd(
    examples: Sequence[Example],
    num_languages: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer. Embeddings start at zero so an unseen script favours no language."""
    embeddings = np.zeros(((1 << _BUCKET_BITS) + 1, _DIMENSIONS), np.float32)
    output = rng.standard_normal((_DIMENSIONS, num_languages), np.float32)
    num_steps = max(epochs * len(examples), _LEAST_STEPS) if examples else 0
    for step, sample_index in enumerate(rng.permutation(num_steps).tolist()):
        buckets, frequencies, _, label = examples[sample_index % len(examples)]
        subword_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ subword_embeddings
        gradient = _softmax(mean_embedding @ output)
        gradient[label] -= 1
        gradient *= 1 - step / num_steps
        embeddings[buckets] = subword_embeddings - np.outer(
            frequencies, _EMBEDDING_RATE * output @ gradient
        )
        output -= _OUTPUT_RATE * np.outer(mean_embedding, gradient)
    return embeddings, output


def _calibrate(model: LanguageModel, holdout: Sequence[Example]) -> LanguageModel:
    """Grid-search the logit scaling for minimum log loss. Label smoothing keeps it finite when nothing is misclassified."""
    if not holdout:
        return model
    mean_embeddings = np.array(
        [
            frequencies @ model.embeddings[buckets]
            for buckets, frequencies, _, _ in holdout
        ]
    )
    subword_counts, labels = np.array([example[2:] for example in holdout]).T
    smoothing = 1 / (len(holdout) + 2)
    num_languages = len(model.languages)
    targets = (
        np.eye(num_languages)[labels] * (1 - smoothing) + smoothing / num_languages
    )
    param_grid = product(np.geomspace(0.05, 8, 24).tolist(), (0.0, 4.0, 16.0, 64.0))
    return min(
        (
            replace(model, sharpness=scale, half_trust=shrinkage)
            for scale, shrinkage in param_grid
        ),
        key=lambda candidate: -(
            targets
            * np.log(candidate.probabilities(mean_embeddings, subword_counts) + 1e-12)
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
