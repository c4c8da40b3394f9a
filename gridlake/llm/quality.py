"""Text quality filters based on compression ratio.

The compression ratio of prose falls within a narrow band that decreases with text length.
Repetitive text and padding fall below that band; encoded data and noise fall above it. Fixed-size
chunks are checked in addition to the full text, because a document that is half noise and half
padding has a normal overall ratio.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf, expand_struct

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    ratio: double, min_ratio: double, max_ratio: double,
    repetitive_share: double, incompressible_share: double>"""

# (length in bytes, min ratio, max ratio) for prose in an alphabetic script.
PROSE_BANDS = (
    (1, 0.50, 12.0),
    (64, 0.45, 1.25),
    (128, 0.40, 1.02),
    (256, 0.35, 0.88),
    (512, 0.30, 0.79),
    (1_024, 0.25, 0.73),
    (4_096, 0.20, 0.68),
    (16_384, 0.15, 0.65),
    (65_536, 0.12, 0.62),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`.

    `bands` and `floors` are interpolated over log length. `floors` holds the (length, min ratio)
    pairs that `fit_floors` estimates for each `bytes_per_char` value. They raise the lower bound of
    the bands only within the range of lengths they cover.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    floors: Mapping[int, tuple[tuple[float, float], ...]] = field(default_factory=dict)
    chunk_bytes: int = 1_024
    max_chunk_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, `base_failed`, `reason` (the first failed rule) and `kept` to each row.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an
    earlier line), `n_repeat_words` (words in a repeated trigram), the zstandard compression `ratio`
    with its bounds `min_ratio` and `max_ratio`, and `repetitive_share` and `incompressible_share`
    (the fractions of bytes in chunks below and above their band).

    The base rules check the minimum word count and the maximum percentage of repeated words.
    Values exactly at a threshold pass. Null or empty text has no words and a null ratio, and is
    rejected as too short. Each row is evaluated independently.
    """
    metrics_df = expand_struct(
        docs, apply_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    outlier_share = F.col("repetitive_share") + F.col("incompressible_share")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(outlier_share > rules.max_chunk_share, "odd_chunks")
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def compression_ratios(segments: list[bytes]) -> np.ndarray:
    """Return compressed size divided by original size for each segment, which must be non-empty."""
    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    return np.array([len(compress(segment)) / len(segment) for segment in segments])


def bytes_per_char(segment: bytes) -> int:
    """Return rounded bytes per character: 1 for Latin, 2 for Cyrillic or Arabic, 3 for Chinese."""
    n_chars = len(segment.translate(None, _CONTINUATION_BYTES))
    return min(round(len(segment) / max(n_chars, 1)), 4)


def _compute_metrics(rules: QualityRules, text: bytes) -> tuple:
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        *(_compression_metrics(rules, text) if text else [None] * 5),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [True] * 3))


def _compression_metrics(rules: QualityRules, text: bytes) -> tuple[float, ...]:
    """Return the overall ratio, its bounds, and the byte shares of low and high outlier chunks."""
    chunk_size = rules.chunk_bytes
    segments = [
        text,
        *(text[i : i + chunk_size] for i in range(0, len(text), chunk_size)),
    ]
    sizes = np.array([len(segment) for segment in segments])
    ratios = compression_ratios(segments)
    lower, upper = _compression_bounds(
        rules, sizes, np.array([bytes_per_char(segment) for segment in segments])
    )
    share_below, share_above = (
        sizes[1:] @ mask[1:] / len(text) for mask in (ratios < lower, ratios > upper)
    )
    return ratios[0], lower[0], upper[0], share_below, share_above


def _compression_bounds(
    rules: QualityRules, sizes: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    lengths, *bounds = zip(*rules.bands)
    lower, upper = (
        np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds
    )
    for width in rules.floors.keys() & widths.tolist():
        lengths, floors = zip(*rules.floors[width])
        fitted_lower = np.interp(
            np.log(sizes), np.log(lengths), floors, left=0, right=0
        )
        lower = np.maximum(lower, fitted_lower * (widths == width))
    return lower, upper
