"""Learn insult term weights and calibrate toxicity scores from labelled documents."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf
from gridlake.llm.toxicity import (
    ToxicityModel,
    find_toxic_clauses,
    build_score_features,
    expand_terms,
    tokenize,
)
from gridlake.runtime import materialize

# Minimum lift (toxic vs. clean frequency) and G statistic for a candidate term.
_MIN_LIFT, _MIN_G = 8.0, 17.0
_MIN_WEIGHT = 0.02
_EM_STEPS, _NEWTON_STEPS = 200, 50


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 5_000
) -> ToxicityModel:
    """Fit a model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    Samples at most `max_rows` labelled documents by id hash and fits weights for at most
    `max_terms` words and stems. Null ids and labels are ignored, texts are deduplicated, and
    conflicting labels resolve to toxic. Returns the default model if either class is missing.
    """
    sample = materialize(_sample_labelled_docs(docs, labels, max_rows))
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return ToxicityModel()
    insults = _fit_term_weights(
        sample,
        _select_toxic_terms(sample, class_counts[True], class_counts[False], max_terms),
    )
    return ToxicityModel(insults, _fit_coefficients(sample, insults))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_docs.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))


def _select_toxic_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> list[str]:
    """Return the terms that are significantly more frequent in toxic texts.

    Each word counts once per text, towards itself and its stems. In toxic texts, occurrences are
    also deduplicated by their two adjacent tokens, so near-duplicates of one toxic text do not
    make its benign words look toxic.
    """

    def extract_word_contexts(text: bytes) -> list[tuple[str, str]]:
        tokens = ["", *tokenize(text.decode(errors="replace")), ""]
        contexts = {
            token: f"{left} {right}"
            for left, token, right in zip(tokens, tokens[1:], tokens[2:])
        }
        return list(contexts.items())

    def count_terms(words: DataFrame) -> DataFrame:
        terms = apply_text_udf(
            lambda word: expand_terms(word.decode()), "array<string>"
        )
        word_counts = words.groupBy("text").count().withColumn("term", F.explode(terms))
        return word_counts.groupBy("term").agg(F.sum("count"))

    word_contexts = F.inline(
        apply_text_udf(
            extract_word_contexts, "array<struct<text: string, context: string>>"
        )
    )
    toxic_counts = count_terms(sample.filter("toxic").select(word_contexts).distinct())
    clean_counts = count_terms(sample.filter("NOT toxic").select(word_contexts))
    counts = toxic_counts.toDF("term", "toxic").join(
        clean_counts.toDF("term", "clean"), "term", "left"
    )

    toxic = F.col("toxic")
    clean = F.coalesce("clean", F.lit(0))

    def compute_g_component(observed: Column, n_texts: int) -> Column:
        expected = (toxic + clean) * n_texts / (n_toxic + n_clean)
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_stat = compute_g_component(toxic, n_toxic) + compute_g_component(clean, n_clean)
    significant_terms = counts.filter(
        (toxic / n_toxic >= _MIN_LIFT * clean / n_clean) & (g_stat >= _MIN_G)
    )
    return [
        row.term
        for row in significant_terms.orderBy(g_stat.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _extract_terms(text: bytes) -> set[str]:
    tokens = set(tokenize(text.decode(errors="replace")))
    return {term for token in tokens for term in expand_terms(token)}


def _fit_term_weights(sample: DataFrame, terms: list[str]) -> dict[str, float]:
    """Fit term weights by EM in a noisy-OR model, where any single term can make a text toxic.

    The weights of terms that merely co-occur with real insults decay towards zero.
    """
    term_to_index = {term: index for index, term in enumerate(terms)}
    matched_terms = apply_text_udf(
        lambda text: sorted(
            map(term_to_index.get, _extract_terms(text).intersection(term_to_index))
        ),
        "array<int>",
    )
    doc_terms = sample.select(
        F.xxhash64("text").alias("order"), "toxic", matched_terms.alias("terms")
    )
    doc_terms = doc_terms.toArrow().sort_by("order")
    doc_indices = pc.list_parent_indices(doc_terms["terms"]).to_numpy()
    term_indices = pc.list_flatten(doc_terms["terms"]).to_numpy()
    is_toxic = doc_terms["toxic"].to_numpy()[doc_indices]

    # Smooth with a pseudocount of one clean text per term, so that no probability reaches 1.
    doc_freqs = np.bincount(term_indices, minlength=len(terms)) + 1
    term_probs = np.full(len(terms), 0.2)
    for _ in range(_EM_STEPS):
        doc_probs = -np.expm1(
            np.bincount(doc_indices, np.log1p(-term_probs[term_indices])) - _MIN_WEIGHT
        )
        responsibilities = is_toxic * term_probs[term_indices] / doc_probs[doc_indices]
        term_probs = np.bincount(term_indices, responsibilities, len(terms)) / doc_freqs
    weights = -np.log1p(-term_probs)
    return {
        term: float(weight)
        for term, weight in zip(terms, weights)
        if weight >= _MIN_WEIGHT
    }


def _fit_coefficients(
    sample: DataFrame, insults: dict[str, float]
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, L2-regularized towards the defaults."""
    features = build_score_features(find_toxic_clauses(insults))
    rows = np.array(
        sorted(sample.select(F.col("toxic").cast("double"), *features).collect())
    )
    y, x = rows[:, 0], rows[:, 1:]
    coefficients = prior = np.array(ToxicityModel().coefficients)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(x @ coefficients / 2)) / 2
        hessian = (x.T * probs * (1 - probs)) @ x + np.eye(len(prior))
        step = np.linalg.solve(hessian, x.T @ (probs - y) + coefficients - prior)
        coefficients = coefficients - step / max(1.0, np.abs(x @ step).max())
    return tuple(map(float, coefficients))
