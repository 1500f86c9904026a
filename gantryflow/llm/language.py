"""Language identification using averaged subword embeddings and a linear softmax classifier.

Subwords are the character n-grams (n = 2 to 4) of each word, including word boundaries, hashed
into a fixed-size embedding table (Joulin et al., 2016). The model is trained with stochastic
gradient descent on a bounded sample. Part of the sample is held out to calibrate probabilities
by text length, so that a single confidence threshold works for texts of any length.
"""

import io
import json
import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    regexp_extract_all,
    xxhash64,
)

from gantryflow.llm.text import to_valid_text
from gantryflow.llm.workers import PerWorker, map_values, with_fields
from gantryflow.sources.filesystem import read_bytes, read_text, write_bytes, write_text
from gantryflow.sources.scratch import ScratchWorkspace

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 8_000
SAMPLE_SNIPPETS = 12_000
MAX_LANGUAGES = 1_000
MIN_PROBABILITY = 0.65

_ARRAYS_FILE = "arrays.npz"
_SETTINGS_FILE = "model.json"
_DIMENSIONS = 16
_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_CHARACTERS = 1 << 16
_SNIPPET_PATTERN = r"(?s)\S.{0,119}\S{0,40}"
_EPOCHS = 2
_MIN_STEPS = 2_000
_EMBEDDING_LEARNING_RATE = 0.4
_SOFTMAX_LEARNING_RATE = 0.01
_CALIBRATION_STRIDE = 5
_LABEL_NOISE_RATES = (0.001, 0.01, 0.03, 0.1, 0.2)

# A text's distinct embedding indices, the count of each, and its language label index.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    Calibration scales the logits of n subwords by ``sharpness * min(n, longest) ** growth``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    longest: int = 1


def train_language_model(
    docs: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_snippets: int = SAMPLE_SNIPPETS,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    About ``sample_documents`` documents are sampled by text hash and split into snippets of up to
    160 characters. At most ``sample_snippets`` distinct snippets are collected to the driver. Both
    samples are balanced across languages. Training is deterministic for the same documents.
    """
    snippets_by_language = _sample_snippets(docs, sample_documents, sample_snippets)
    languages = tuple(sorted(snippets_by_language))
    training, holdout = [], []
    for label, language in enumerate(languages):
        for i, text in enumerate(snippets_by_language[language], 1):
            examples = training if i % _CALIBRATION_STRIDE else holdout
            # Also use the first few words of each snippet to simulate short documents.
            for part in (text, " ".join(text.split()[: 1 + i % 4])):
                if len(buckets := hash_subwords(part)):
                    examples.append((*np.unique(buckets, return_counts=True), label))
    model = LanguageModel(languages, *_train_sgd(training, len(languages)))
    return _calibrate(model, holdout) if holdout else model


def identify_language(
    docs: DataFrame, model: LanguageModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score``, and ``rejected``.

    A prediction is rejected if its score is below ``min_probability``. Texts that are null or have
    no letters are labelled ``und`` with score 0 and rejected, as are all texts if the model has no
    languages. Ties are broken by language name.
    """
    classifier = PerWorker(_Classifier, model)
    prediction = map_values(
        lambda text: classifier.get().classify(text, min_probability),
        "struct<lang_pred: string, score: double, rejected: boolean>",
        to_valid_text(),
    )
    return with_fields(docs, prediction, ("lang_pred", "score", "rejected"))


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model to a folder so that it can be reused on later corpora."""
    settings, arrays = dict(vars(model)), io.BytesIO()
    np.savez_compressed(
        arrays, **{name: settings.pop(name) for name in ("embeddings", "weights")}
    )
    write_bytes(spark, f"{folder}/{_ARRAYS_FILE}", arrays.getvalue())
    write_text(spark, folder, _SETTINGS_FILE, json.dumps(settings))


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``."""
    settings = json.loads(read_text(spark, f"{folder}/{_SETTINGS_FILE}"))
    arrays = np.load(io.BytesIO(read_bytes(spark, f"{folder}/{_ARRAYS_FILE}")))
    return LanguageModel(tuple(settings.pop("languages")), **arrays, **settings)


def hash_subwords(text: str) -> np.ndarray:
    """Hash subwords to embedding indices. Anything but letters and marks separates words."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    letters = _letter_table().take(code_points)
    is_letter = letters != 0
    hashes = (letters + np.uint32(1)) * _HASH_MULTIPLIER
    in_word = is_letter[:-1] | is_letter[1:]
    buckets = []
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (hashes[:-1] ^ letters[offset:]) * _HASH_MULTIPLIER
        buckets.append(hashes.compress(in_word))
        in_word = in_word[:-1] & is_letter[offset:-1]
    return np.concatenate(buckets) >> (32 - _BUCKET_BITS)


class _Classifier:
    def __init__(self, model: LanguageModel):
        self._model = model
        # Project embeddings onto the weights' column space; only that part affects the logits.
        basis, self._weights = np.linalg.qr(model.weights)
        self._embeddings = model.embeddings @ basis

    def classify(self, text: str, min_probability: float) -> tuple[str, float, bool]:
        model = self._model
        if not model.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        total, count = np.zeros(len(self._weights)), 0
        for start in range(0, len(text), _CHUNK_CHARACTERS):
            rows = self._embeddings.take(
                hash_subwords(text[start : start + _CHUNK_CHARACTERS]), 0
            )
            total += np.ones(len(rows), np.float32) @ rows
            count += len(rows)
        scale = model.sharpness * min(count, model.longest) ** model.growth
        probabilities = _softmax(total / count @ self._weights * scale)
        score = float(probabilities.max())
        return model.languages[probabilities.argmax()], score, score < min_probability


def _sample_snippets(
    docs: DataFrame, num_docs: int, max_snippets: int
) -> dict[str, list[str]]:
    labelled = docs.filter(col("lang").isNotNull()).select(
        "lang", to_valid_text().alias("text")
    )
    rank, num_languages = _approx_rank_in_language(labelled)
    sampled = labelled.filter(rank * num_languages < num_docs)
    snippets = sampled.withColumn(
        "text", explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0))
    )
    snippets_by_language = defaultdict(list)
    with ScratchWorkspace(docs.sparkSession) as workspace:
        distinct = workspace.store(
            snippets.filter(col("text").rlike(r"\p{L}")).distinct(), "snippets"
        )
        rank, _ = _approx_rank_in_language(distinct)
        for language, text in (
            distinct.orderBy(rank, "lang", "text").limit(max_snippets).collect()
        ):
            snippets_by_language[language].append(text)
    return snippets_by_language


def _approx_rank_in_language(df: DataFrame) -> tuple[Column, int]:
    """Return each row's approximate hash-order rank in its language, and the language count."""
    counts = dict(
        df.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    row_count = from_json(lit(json.dumps(counts)), "map<string, long>")[col("lang")]
    return (xxhash64("text") / 2.0**64 + 0.5) * row_count, len(counts)


def _train_sgd(
    examples: list[Example], num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights with per-example SGD and linear learning rate decay.

    Embeddings are initialised to zero, so subwords unseen in training favour no language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, num_languages)).astype(
        np.float32
    )
    epochs = max(_EPOCHS, _MIN_STEPS // max(len(examples), 1))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, counts, label = examples[example_index]
        counts = counts.astype(np.float32)
        rows = embeddings.take(buckets, 0)
        mean = counts @ rows / counts.sum()
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= 1 - step / len(order)
        # Scale the updates so that the mean embedding's step size is independent of text length.
        scales = counts * (counts.sum() / (counts @ counts))
        embeddings[buckets] = rows - np.outer(
            scales, _EMBEDDING_LEARNING_RATE * (weights @ error)
        )
        weights -= _SOFTMAX_LEARNING_RATE * np.outer(mean, error)
    return embeddings, weights


def _calibrate(model: LanguageModel, examples: list[Example]) -> LanguageModel:
    """Grid-search the logit scale that maximises the likelihood of the held-out labels.

    A document may quote another language, so some snippets are mislabelled. The label noise rate
    is fitted too; treating those snippets as model errors would make every score underconfident.
    """
    sizes = np.array([counts.sum() for _, counts, _ in examples])[:, None]
    sums = np.array(
        [counts @ model.embeddings[buckets] for buckets, counts, _ in examples]
    )
    labels = np.array([label for *_, label in examples])
    logits = sums / sizes @ model.weights

    def log_likelihood(scale: tuple[float, float]) -> float:
        label_probs = _softmax(logits * scale[0] * sizes ** scale[1])[
            np.arange(len(labels)), labels
        ]
        mixtures = (
            (1 - noise) * label_probs + noise / len(model.languages)
            for noise in _LABEL_NOISE_RATES
        )
        return max(np.log(mixture).sum() for mixture in mixtures)

    best = max(
        product(np.geomspace(0.02, 8, 40).tolist(), (0.0, 0.25, 0.5)),
        key=log_likelihood,
    )
    return replace(model, sharpness=best[0], growth=best[1], longest=int(sizes.max()))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and marks, 0 for everything else."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        "<u4",
    )
