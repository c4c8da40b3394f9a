"""Score documents for toxicity by matching their clauses against a weighted pattern grammar."""

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf, expand_struct
from gridlake.llm.toxicity_grammar import (
    INSULT,
    PLAIN,
    TRIGGERS,
    WORD_CLASSES,
    build_clause_grammar,
)
from gridlake.llm.transducers import WeightedSymbols, total_weight

STEM_LENGTHS = (5, 6, 7)

_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[,:"“”„«»]""")
# A clause ends at the end of a sentence or line, but not inside a short quotation.
_CLAUSE_PATTERN = re.compile(
    r"""(?:[^.!?;\n"“„«]++|["“„«][^"“”«»\n]{0,300}+["“”»]|["“„«])++"""
)

# Obfuscations used to evade filters: invisible characters, leetspeak and repeated letters.
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
_DIGITS_IN_WORD = re.compile("[013457]++[a-z]?")
_LOOKALIKES = str.maketrans("013457", "oieast")
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1\1++")

# Cap term weights so that negation or quotation can offset even the most toxic word.
_LISTED_WEIGHT, _MAX_WEIGHT = 1.5, 2.5
_PARAGRAPH_TOKENS = 100
_CLAUSE_MATCHES_SCHEMA = """struct<
    n_tokens: long, evidence: double,
    clauses: array<struct<start: long, end: long, weight: double>>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters learned from labelled texts. The default model uses only the grammar.

    `insults` holds weights for additional words and stems (written like `idiot*`). `coefficients`
    map the features from `build_score_features` to log odds.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 6.0, -0.25)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the matched `clauses`, their summed weight `evidence`, and a `score` from 0 to 1.

    Each clause has `start` and `end` offsets in code points, and a `weight`. The score depends
    only on the text. A null or empty text has no clauses and a score near 0.
    """
    matches = find_toxic_clauses(model.insults)
    scored = matches.withField("score", _toxicity_score(matches, model)).dropFields(
        "n_tokens"
    )
    return expand_struct(docs, scored)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.filter(
        _toxicity_score(find_toxic_clauses(model.insults), model) < threshold
    )


def find_toxic_clauses(insults: Mapping[str, float]) -> Column:
    """Return a struct of `n_tokens`, matched `clauses` and their summed `evidence` for `text`."""
    return apply_text_udf(_ClauseMatcher(insults), _CLAUSE_MATCHES_SCHEMA)


def build_score_features(matches: Column) -> list[Column]:
    """Return the intercept, log evidence and log length features.

    The length feature discounts an isolated match in a long text.
    """
    n_paragraphs = matches["n_tokens"] / _PARAGRAPH_TOKENS
    return [F.lit(1.0), F.log1p(matches["evidence"]), F.log1p(n_paragraphs)]


def tokenize(text: str) -> list[str]:
    """Split `text` into deobfuscated lowercase words and the punctuation used by the grammar."""
    text = (
        unicodedata.normalize("NFKC", _INVISIBLE_CHAR_PATTERN.sub("", text))
        .lower()
        .replace("’", "'")
    )
    return _TOKEN_PATTERN.findall(
        _REPEATED_LETTER_PATTERN.sub(
            r"\1", _DIGITS_IN_WORD.sub(_decode_leetspeak, text)
        )
    )


def expand_terms(token: str) -> list[str]:
    """Return the model lookup keys for `token`: the token itself and its stems."""
    return [
        token,
        *(f"{token[:length]}*" for length in STEM_LENGTHS if length <= len(token)),
    ]


def _decode_leetspeak(digits: re.Match) -> str:
    return digits[0] if digits[0].isdigit() else digits[0].translate(_LOOKALIKES)


def _toxicity_score(matches: Column, model: ToxicityModel) -> Column:
    log_odds = sum(
        coef * x for coef, x in zip(model.coefficients, build_score_features(matches))
    )
    return 1 / (1 + F.exp(-log_odds))


class _ClauseMatcher:
    """Matches clauses against the grammar, skipping those with no potential trigger word."""

    def __init__(self, insults: Mapping[str, float]) -> None:
        self._grammar = build_clause_grammar()
        self._learned = dict(insults)
        self._classes = {
            word: symbol
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self._head = itemgetter(slice(min(STEM_LENGTHS)))
        trigger_words = (
            word for word, symbol in self._classes.items() if symbol in TRIGGERS
        )
        self._trigger_heads = set(map(self._head, [*insults, *trigger_words]))

    def __call__(
        self, encoded: bytes
    ) -> tuple[int, float, list[tuple[int, int, float]]]:
        text = encoded.decode(errors="replace")
        tokens = tokenize(text)
        clauses = [
            (*clause.span(), weight)
            for clause in (
                _CLAUSE_PATTERN.finditer(text) if self._could_match(tokens) else ()
            )
            if (weight := self._weigh(tokenize(clause[0])))
        ]
        return len(tokens), sum(weight for _, _, weight in clauses), clauses

    def _could_match(self, tokens: list[str]) -> bool:
        return not self._trigger_heads.isdisjoint(map(self._head, tokens))

    def _weigh(self, tokens: list[str]) -> float:
        if not self._could_match(tokens):
            return 0.0
        return total_weight(self._grammar, map(self._readings, tokens))

    def _readings(self, token: str) -> WeightedSymbols:
        symbol = self._classes.get(token, PLAIN)
        weights = (
            {PLAIN: 1.0, symbol: _LISTED_WEIGHT}
            if symbol in TRIGGERS
            else {symbol: 1.0}
        )
        if self._head(token) in self._trigger_heads:
            learned_weight = sum(
                self._learned.get(term, 0.0) for term in expand_terms(token)
            )
            weights[INSULT] = max(
                min(learned_weight, _MAX_WEIGHT), weights.get(INSULT, 0.0)
            )
        return list(weights.items())
