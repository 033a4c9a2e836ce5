"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample
using FTRL-Proximal (McMahan et al., 2013) with L1 and L2 penalties: shards of the sample are trained in
parallel and averaged after each epoch. Part of the sample is held out for temperature scaling, which
converts the scores to calibrated probabilities (Guo et al., 2017).
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Batches, map_batches, prepare_workers, iter_text_chunks
from reelmart.llm.documents import text_bytes
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.workspace import materialize, scratch_folder

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 26
CHARACTERS_PER_STEP = 1 << 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CALIBRATION_SHARD = 0
DRAWS = 1 << 40
TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the sample size and is split equally across languages."""

    max_examples: int = 4000
    longest_ngram: int = 3
    feature_bits: int = 18
    epochs: int = 2
    shards: int = 4
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted classifier with one weight per hashed n-gram and language. Most weights are zero."""

    languages: tuple[str, ...]
    training: TrainingConfig
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's hashed n-grams and their L2-normalised sublinear TF-IDF values."""
        ngrams, counts = count_ngrams(text, self.training)
        tfidf = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(ngrams)
        return ngrams, tfidf / np.sqrt(tfidf @ tfidf)

    def logits(self, text: str) -> np.ndarray:
        """Return the text's raw score for each language."""
        ngrams, tfidf = self.features(text)
        return tfidf @ self.weights.take(ngrams, axis=0)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text).astype(float) / self.temperature)
        best_idx = probabilities.argmax()
        return self.languages[best_idx], float(probabilities[best_idx])


def fit_language_model(
    labelled: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. If there are none, it has no languages.

    The result is independent of partitioning. Duplicate texts count towards document frequencies but
    are deduplicated in the sample. The model size is validated against ``MAX_WEIGHTS``.
    """
    rows = labelled.filter(F.col(label_col).isNotNull() & has_letter(text_col)).select(
        text_bytes(text_col).alias("text"),
        F.col(label_col).cast("string").alias("label"),
    )
    max_languages = MAX_WEIGHTS >> training.feature_bits
    counts = dict(
        rows.groupBy("label").count().orderBy("label").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer feature bits")
    weights = np.zeros((1 << training.feature_bits, len(counts)), np.float32)
    model = LanguageModel(
        tuple(counts),
        training,
        _compute_idf(rows, sum(counts.values()), training),
        weights,
    )
    if not counts:
        return model
    with scratch_folder(rows.sparkSession) as scratch_dir:
        sample = materialize(
            _stratified_sample(rows, counts, training), "language-sample", scratch_dir
        )
        is_holdout = F.col("shard") == CALIBRATION_SHARD
        model = replace(model, weights=_fit_weights(sample.filter(~is_holdout), model))
        return replace(
            model, temperature=_fit_temperature(sample.filter(is_holdout), model)
        )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    result_col: str = "language",
) -> DataFrame:
    """Add ``result_col`` to ``docs`` as a struct of the predicted ``lang`` and its probability ``score``.

    Prediction uses only the text, without truncation. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model has no languages. Duplicate rows get the same prediction. Other
    columns are preserved, but an existing ``result_col`` is overwritten. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            model_bc.value.predict(_decode_text(text.as_py())) for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each use of its result.
    return docs.withColumn(
        result_col, predict.asNondeterministic()(text_bytes(text_col))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, whose text is in a known language with a probability of at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(has_letter(text_col))
    scored = identify_language(
        docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model
    )
    score = F.col("language.score")
    return scored.filter((score > 0) & (score >= min_score)).select("row.*")


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a Unicode letter."""
    return F.col(text_col).rlike(r"\p{L}")


def count_ngrams(text: str, training: TrainingConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lowercased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    if len(code_points) <= CHARACTERS_PER_STEP:
        return np.unique(_hash_ngrams(code_points, training), return_counts=True)
    counts = np.zeros(1 << training.feature_bits, np.int64)
    for start in range(0, len(code_points), CHARACTERS_PER_STEP):
        counts += np.bincount(
            _hash_ngrams(code_points[start:], training), minlength=len(counts)
        )
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray, training: TrainingConfig) -> np.ndarray:
    """Return feature indices for the n-grams starting in the first ``CHARACTERS_PER_STEP`` characters."""
    hashes = np.ones(min(len(code_points), CHARACTERS_PER_STEP), np.uint32)
    hashes_by_length = []
    for offset in range(training.longest_ngram):
        last_chars = code_points[offset : offset + CHARACTERS_PER_STEP]
        hashes = (hashes[: len(last_chars)] + last_chars) * HASH_MULTIPLIER
        hashes_by_length.append(hashes)
    return np.concatenate(hashes_by_length) >> (32 - training.feature_bits)


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _compute_idf(rows: DataFrame, count: int, training: TrainingConfig) -> np.ndarray:
    """Compute smoothed inverse document frequencies. Each task pre-aggregates to one count per feature."""
    by_task = map_batches(
        rows.select("text"),
        _count_document_frequencies,
        "ngram long, texts long",
        training=training,
    )
    totals = by_task.groupBy("ngram").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(1 << training.feature_bits)
    doc_freqs[totals["ngram"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + count) / (1 + doc_freqs))).astype(np.float32)


def _count_document_frequencies(batches: Batches, training: TrainingConfig) -> Batches:
    doc_freqs = np.zeros(1 << training.feature_bits, np.int64)
    for chunk in iter_text_chunks(batches):
        for text in chunk["text"].to_pylist():
            doc_freqs[count_ngrams(_decode_text(text), training)[0]] += 1
    yield pa.record_batch(
        {"ngram": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _stratified_sample(
    rows: DataFrame, label_counts: dict[str, int], training: TrainingConfig
) -> DataFrame:
    """Sample distinct texts by hash, up to an equal quota per language."""
    quota = max(training.max_examples // len(label_counts), 1)
    cutoffs = F.map_from_arrays(
        F.lit(list(label_counts)),
        F.lit([DRAWS * quota / n for n in label_counts.values()]),
    )
    hashed = rows.withColumn("draw", F.pmod(F.xxhash64("text"), DRAWS))
    # Prefilter to about twice the quota: enough to fill it without shuffling the remaining rows.
    candidates = hashed.filter(F.col("draw") < 2 * cutoffs[F.col("label")]).distinct()
    return top_n_per_group(candidates, ["label"], ["draw", "text"], quota).selectExpr(
        "text",
        "label",
        "xxhash64(draw, label) AS turn",
        f"place % {training.shards + 1} AS shard",
    )


def _compute_ftrl_weights(
    linear_accum: np.ndarray, squared_accum: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Compute the FTRL weights that minimise the linearised losses plus the regularisation penalties."""
    soft_thresholded = linear_accum - np.clip(linear_accum, -training.l1, training.l1)
    return -soft_thresholded / (
        (training.beta + np.sqrt(squared_accum)) / training.alpha + training.l2
    )


def _fit_weights(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    training = model.training
    shards = examples.repartitionById(
        training.shards + 1, F.expr("int(shard)")
    ).sortWithinPartitions("turn")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for _ in range(training.epochs):
        model_state_bc = examples.sparkSession.sparkContext.broadcast((model, state))
        deltas = shards.mapInArrow(
            partial(_train_shard, model_state_bc), "cell long, step float"
        )
        delta_sums = deltas.groupBy("cell").agg(F.sum("step").alias("step")).toArrow()
        state.ravel()[delta_sums["cell"].to_numpy()] += (
            delta_sums["step"].to_numpy() / training.shards
        )
        model_state_bc.unpersist()
    return _compute_ftrl_weights(*state, training)


def _train_shard(shared: Broadcast, shard: Batches) -> Batches:
    """Run one FTRL pass over a shard and yield deltas for the gradient (z) and squared-gradient (n) accumulators."""
    model, initial_state = shared.value
    training = model.training
    linear_accum, squared_accum = state = initial_state.copy()
    for chunk in iter_text_chunks(shard):
        for example in chunk.to_pylist():
            ngrams, tfidf = model.features(_decode_text(example["text"]))
            z = linear_accum.take(ngrams, axis=0)
            n = squared_accum.take(ngrams, axis=0)
            weights = _compute_ftrl_weights(z, n, training)
            errors = _softmax(tfidf @ weights)
            errors[model.languages.index(example["label"])] -= 1
            gradient = np.outer(tfidf, errors)
            squared_accum[ngrams] = new_n = n + gradient**2
            linear_accum[ngrams] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
            )
    deltas = (state - initial_state).ravel()
    yield pa.record_batch({"cell": np.flatnonzero(deltas), "step": deltas[deltas != 0]})


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on held-out examples, or 1 if there are none.

    Label smoothing adds one pseudo-example spread evenly across languages. Without it, a perfectly
    classified sample would push the predicted probabilities to 0 and 1.
    """
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    scored = map_batches(
        examples, _score_batches, "label string, logits array<double>", shared=model_bc
    ).collect()
    model_bc.unpersist()
    if not scored:
        return 1.0
    logits = np.array([row.logits for row in scored])
    one_hot = np.array(
        [[row.label == language for language in model.languages] for row in scored]
    )
    targets = (one_hot * len(scored) + 1 / len(model.languages)) / (len(scored) + 1)
    losses = [
        -(targets * np.log(_softmax(logits / temperature).clip(1e-300))).sum()
        for temperature in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def _score_batches(batches: Batches, shared: Broadcast) -> Batches:
    for chunk in iter_text_chunks(batches):
        logits = [
            shared.value.logits(_decode_text(text)).tolist()
            for text in chunk["text"].to_pylist()
        ]
        yield pa.record_batch({"label": chunk["label"], "logits": logits})
