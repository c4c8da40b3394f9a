"""Detect licence notices using a positional inverted index of their rarest words.

Each notice is indexed by the words of its first key phrase that are rarest in the corpus. A file's
words are looked up in the index, and each posting votes for a candidate start position. Key
phrases are verified and the text is scored only where all of a notice's postings agree. Every
indexed word is required for a match, so the index introduces no false negatives.

The scan is a single column expression, with no shuffle or Python UDF.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import (
    WORD_PATTERN,
    bind_once,
    normalized_words,
    text_or_empty,
    expand_struct,
)
from gridlake.llm.license_notices import NOTICES, Notice

_POSTINGS_SCHEMA = "map<string, array<struct<notice: int, offset: int, votes: int>>>"
_TEMPLATES_SCHEMA = """array<struct<
    label: string, lead: int, name: array<string>, phrases: array<string>,
    words: array<struct<word: string, share: double>>>>"""


def compute_license_word_idf(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> dict[str, float]:
    """Compute the inverse document frequency (IDF) over `docs` of each word in `notices`."""
    vocabulary = sorted({word for notice in notices for word in _tokenize(notice.text)})
    matched_words = F.filter(
        normalized_words(text_or_empty()), lambda word: word.isin(vocabulary)
    )
    # Append an empty-string sentinel to each document so the same aggregation counts documents.
    exploded_words = F.explode(
        F.array_append(F.array_distinct(matched_words), "")
    ).alias("word")
    counts = dict(docs.select(exploded_words).groupBy("word").count().collect())
    n_docs = counts.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    idf: Mapping[str, float] | None = None,
    rare_words: int = 2,
    slack: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Add `n_words` and `matches`, which lists every notice in the text, ordered by position.

    Each match has a `label`, `notice` (its index in `notices`), `word` (the zero-based position of
    its first key phrase) and `score` (the fraction of the notice's IDF weight found within `slack`
    words of its expected position). Matches may overlap, and ignore ASCII punctuation and ASCII
    case. Null or empty texts have no words and no matches. Rows are scanned independently.

    Pass a precomputed `idf` from `compute_license_word_idf` to save a pass over the corpus.
    """
    idf = compute_license_word_idf(docs, notices) if idf is None else idf
    templates = [_build_template(notice, idf) for notice in notices]
    postings = _build_postings(templates, idf, rare_words)

    def scan(words: Column) -> Column:
        scored = F.transform(
            _candidates(words, postings),
            lambda candidate: _verify_candidate(
                words, candidate, _typed_literal(templates, _TEMPLATES_SCHEMA), slack
            ),
        )
        matches = F.filter(scored, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return expand_struct(docs, bind_once(normalized_words(text_or_empty()), scan))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _build_template(notice: Notice, idf: Mapping[str, float]) -> dict:
    """Tokenize a notice into a template with its first key phrase `name` at word offset `lead`."""
    words = _tokenize(notice.text)
    phrases = [_tokenize(phrase) for phrase in notice.key_phrases or [notice.text]]
    if not all(
        phrase and _join_padded(phrase) in _join_padded(words) for phrase in phrases
    ):
        raise ValueError(f"Each key phrase must be part of its notice: {notice}")
    anchor = phrases[0]
    total_weight = sum(idf[word] for word in words)
    return {
        "label": notice.label,
        "lead": next(
            i for i in range(len(words)) if words[i : i + len(anchor)] == anchor
        ),
        "name": anchor,
        "phrases": [_join_padded(phrase) for phrase in phrases[1:]],
        "words": [{"word": word, "share": idf[word] / total_weight} for word in words],
    }


def _build_postings(
    templates: Sequence[dict], idf: Mapping[str, float], rare_words: int
) -> dict:
    """Map each indexed word to its postings: notice index, key phrase offset and required votes."""
    postings = defaultdict(list)
    for notice_index, template in enumerate(templates):
        rarest = sorted(enumerate(template["name"]), key=lambda entry: -idf[entry[1]])[
            :rare_words
        ]
        for offset, word in rarest:
            postings[word].append(
                {"notice": notice_index, "offset": offset, "votes": len(rarest)}
            )
    return postings


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _candidates(words: Column, postings: dict) -> Column:
    """Return the (`word`, `notice`) candidates where all of a notice's postings agree."""

    def get_votes(position: Column) -> Column:
        return F.transform(
            _typed_literal(postings, _POSTINGS_SCHEMA)[F.get(words, position)],
            lambda posting: F.struct(
                (position - posting["offset"]).alias("word"),
                posting["notice"].alias("notice"),
                posting["votes"].alias("votes"),
            ),
        )

    def filter_by_vote_count(votes: Column) -> Column:
        return F.filter(
            votes, lambda vote, i: F.get(votes, i + vote["votes"] - 1) == vote
        )

    positions = F.sequence(F.lit(0), F.size(words))
    hits = F.filter(
        positions, lambda position: F.get(words, position).isin(list(postings))
    )
    return bind_once(
        F.sort_array(F.flatten(F.transform(hits, get_votes))), filter_by_vote_count
    )


def _verify_candidate(
    words: Column, candidate: Column, templates: Column, slack: int
) -> Column:
    """Return the candidate as a scored match, or null if a key phrase is missing."""

    def extract_window(template: Column) -> Column:
        start = candidate["word"] - template["lead"] - slack
        positions = F.sequence(start, start + F.size(template["words"]) + 2 * slack - 1)
        return F.transform(positions, lambda i: F.coalesce(F.get(words, i), F.lit("")))

    def score_window(template: Column, window: Column) -> Column:
        anchor = F.slice(window, template["lead"] + slack + 1, F.size(template["name"]))
        padded_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
        has_all_phrases = F.forall(
            template["phrases"], lambda phrase: padded_text.contains(phrase)
        )
        matched_terms = F.filter(
            template["words"],
            lambda term, i: F.array_contains(
                F.slice(window, i + 1, 2 * slack + 1), term["word"]
            ),
        )
        score = F.aggregate(
            matched_terms, F.lit(0.0), lambda acc, term: acc + term["share"]
        )
        match = F.struct(
            template["label"].alias("label"),
            candidate["notice"].alias("notice"),
            candidate["word"].cast("long").alias("word"),
            F.round(score, 6).alias("score"),
        )
        return F.when((anchor == template["name"]) & has_all_phrases, match)

    return bind_once(
        F.get(templates, candidate["notice"]),
        lambda template: bind_once(
            extract_window(template), lambda window: score_window(template, window)
        ),
    )
