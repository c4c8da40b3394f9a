"""Hierarchical language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) on hashed byte
n-grams. An SVM within a family is trained on just two related languages, so its weights focus on
the features that distinguish them. The SVMs are trained in parallel, one per task.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf, expand_struct

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr uz",
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(2_654_435_761)
# `bytes.translate` table that replaces non-letter ASCII characters with spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Lengths, in words, of the excerpts added to the training data to improve accuracy on short texts.
_EXCERPT_WORDS = (1, 3, 10)
_COST, _EPOCHS = 1.0, 8
# Scale for converting a margin to a confidence: a margin of 1 maps to 0.95.
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Class labels and SVM weights for the family classifier (key None) and for each family.

    Each column of a weight matrix is one SVM, in `combinations(labels, 2)` order. A positive
    margin favours the first label of the pair.
    """

    contests: dict[str | None, tuple[list[str], np.ndarray]]


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    rows_per_language: int = 1_000,
    max_machines: int = 1_000,
) -> LanguageModel:
    """Train a model that predicts `lang` from `text`.

    At most `rows_per_language` documents per language are sampled by hash. Rows with a null
    language or no letters are ignored. A code such as `pt-BR` belongs to the family of `pt`, and a
    language missing from `families` forms its own family. The model is broadcast at 128 kB per SVM,
    so a ValueError is raised if the labels require more than `max_machines` SVMs.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").count().limit(max_machines + 2).collect())
    by_family = _group_languages(sorted(counts), families)

    classes = {None: by_family} | {
        family: {lang: [lang] for lang in languages}
        for family, languages in by_family.items()
    }
    class_pairs = [
        (name, *pair)
        for name in classes
        for pair in combinations(classes[name].values(), 2)
    ]
    if len(class_pairs) > max_machines:
        raise ValueError(f"The languages need more than {max_machines} machines.")

    weights = np.zeros((2**_FEATURE_BITS, 0), np.float32)
    if class_pairs:
        weights = _train_pairwise_svms(
            _sample_per_language(labelled, counts, rows_per_language), class_pairs
        )
    return LanguageModel(
        {
            name: (
                list(classes[name]),
                weights[:, [pair[0] == name for pair in class_pairs]],
            )
            for name in (classes if by_family else ())
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `family`, `lang_pred` and a confidence `score` in [0, 1], based only on the full text.

    Null texts, texts without letters, and all texts scored by an empty model get `und` and a score
    of 0. Tied votes are broken by the highest minimum margin.
    """
    contests = docs.sparkSession.sparkContext.broadcast(model.contests)
    result_type = "struct<family: string, lang_pred: string, score: double>"
    return expand_struct(
        docs, apply_text_udf(partial(_predict_language, contests), result_type)
    )


def _group_languages(
    languages: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    code_to_family = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    by_family = defaultdict(list)
    for lang in languages:
        code = re.split("[-_]", lang.lower())[0]
        by_family[code_to_family.get(code, code)].append(lang)
    return dict(by_family)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], rows_per_language: int
) -> DataFrame:
    """Sample rows from each language, pre-filtering by hash to keep the shuffle small."""
    sampling_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    lang_count = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    sampled = labelled.select(
        "lang", F.col("text").cast("binary"), sampling_key.alias("draw")
    )
    sampled = sampled.filter(
        F.col("draw") * lang_count < 2 * rows_per_language
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return sampled.withColumn("place", row_number).filter(
        F.col("place") <= rows_per_language
    )


def _train_pairwise_svms(sample: DataFrame, class_pairs: list[tuple]) -> np.ndarray:
    """Train one SVM per pair of language groups and return their weights as matrix columns."""
    assignments = [
        (lang, svm_id, label)
        for svm_id, (_, *classes) in enumerate(class_pairs)
        for label, languages in zip((1, -1), classes)
        for lang in languages
    ]
    assignments = sample.sparkSession.createDataFrame(
        assignments, "lang string, machine int, sign int"
    )

    def train(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
        examples = [
            (*_features(excerpt), label)
            for text, label in zip(table["text"].to_pylist(), table["sign"].to_pylist())
            for excerpt in _augment_with_excerpts(text.decode(errors="replace"))
        ]
        return pa.table(
            {"machine": list(key), "weights": [_fit_svm(examples).tobytes()]}
        )

    by_svm = sample.join(F.broadcast(assignments), "lang").groupBy("machine")
    trained_svms = by_svm.applyInArrow(train, "machine int, weights binary")
    weights = np.zeros((2**_FEATURE_BITS, len(class_pairs)), np.float32)
    for svm_id, weight_bytes in trained_svms.collect():
        weights[:, svm_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _augment_with_excerpts(text: str) -> Iterator[str]:
    yield text
    words = text.split()
    for i, length in enumerate(_EXCERPT_WORDS, start=1):
        start = len(words) * i // (len(_EXCERPT_WORDS) + 1)
        yield " ".join(words[start : start + length])


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: byte n-gram hash buckets and their square-root frequencies."""
    letters = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    ngrams = np.zeros(len(letters) + 1, np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | letters[offset:]
        buckets.append(
            (ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(np.uint16)
        )
    counts = np.bincount(np.concatenate(buckets))
    indices = np.flatnonzero(counts > 0)
    frequencies = counts[indices] / sum(map(len, buckets))
    return indices.astype(np.int32), np.sqrt(frequencies, dtype=np.float32)


def _fit_svm(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            indices, values, label = examples[i]
            gradient = label * float(weights[indices] @ values) - 1 + ridge * duals[i]
            if step := max(-duals[i], -gradient / (1 + ridge)):
                duals[i] += step
                weights[indices] += step * label * values
    return weights


def _predict_language(contests: Broadcast, encoded: bytes) -> tuple[str, str, float]:
    text = encoded.decode(errors="replace")
    if not contests.value or not any(map(str.isalpha, text)):
        return UNDETERMINED, UNDETERMINED, 0.0
    features = _features(text)
    family, family_confidence = _vote_one_vs_one(*contests.value[None], *features)
    lang, confidence = _vote_one_vs_one(*contests.value[family], *features)
    return family, lang, family_confidence * confidence


def _vote_one_vs_one(
    labels: list[str], weights: np.ndarray, indices: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the label with the most votes and a confidence based on its minimum margin."""
    votes = dict.fromkeys(labels, 0)
    min_margins = dict.fromkeys(labels, np.inf)
    for pair, margin in zip(
        combinations(labels, 2), (values @ weights[indices]).tolist()
    ):
        for label, label_margin in zip(pair, (margin, -margin)):
            votes[label] += label_margin > 0
            min_margins[label] = min(min_margins[label], label_margin)
    prediction = max(labels, key=lambda label: (votes[label], min_margins[label]))
    return (
        prediction,
        float(1 + np.tanh(_MARGIN_SCALE * min_margins[prediction] / 2)) / 2,
    )
