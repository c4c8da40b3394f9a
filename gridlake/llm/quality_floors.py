"""Unsupervised fitting of compression ratio floors (lower bounds) to a corpus.

Fixed bands must be wide enough for all kinds of prose, so they accept text that is padded with
separators or symbols. Within a single corpus, ratios for texts of the same script and length vary
much less, so padded texts show up as outliers.
"""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridlake.llm.columns import apply_text_udf
from gridlake.llm.quality import QualityRules, compression_ratios, bytes_per_char

_STEPS_PER_DOUBLING = 4
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Number of length bins on each side used to smooth a bin's floor.
_NEIGHBOURS = 2
# Sample size at which a floor gets a weight of 0.5.
_HALF_WEIGHT_COUNT = 5


def fit_floors(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_stddevs: float = 4.0,
    min_margin: float = 0.08,
) -> QualityRules:
    """Return `rules` with ratio floors fitted to `docs` by bytes per character and length bin.

    Each floor is `n_stddevs` standard deviations (estimated from the IQR) below the median, with a
    margin of at least `min_margin` times the median. Duplicate texts count once. Statistics are
    median-smoothed across neighbouring bins so that a large cluster of near duplicates cannot
    determine a floor, and floors shrink towards zero for small samples. Null and empty texts are
    ignored, and an empty table yields no floors.

    Only a hash and three numbers per text are shuffled. Ratios are rounded to three decimals to
    bound the exact percentile aggregation state, and there are at most 500 (width, length) groups.
    """
    histogram_bin = apply_text_udf(
        _histogram_bin, "struct<width: int, step: int, ratio: double>"
    )
    binned_df = docs.filter("text <> ''").select(
        histogram_bin.alias("cell"), F.xxhash64("text").alias("hash")
    )
    groups = binned_df.select("cell.*", "hash").distinct().groupBy("width", "step")
    quartiles = F.percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles")

    stats_by_width = defaultdict(list)
    for row in sorted(groups.agg(F.count("*").alias("texts"), quartiles).collect()):
        stats_by_width[row.width].append(row)
    floors = {
        width: _estimate_floors(rows, n_stddevs, min_margin)
        for width, rows in stats_by_width.items()
    }
    return replace(rules, floors=floors)


def _histogram_bin(text: bytes) -> tuple[int, int, float]:
    length_bin = round(math.log2(len(text)) * _STEPS_PER_DOUBLING)
    return bytes_per_char(text), length_bin, round(compression_ratios([text])[0], 3)


def _estimate_floors(
    bin_stats: list[Row], n_stddevs: float, min_margin: float
) -> tuple[tuple[float, float], ...]:
    floors = []
    for current_bin in bin_stats:
        window = [
            row for row in bin_stats if abs(row.step - current_bin.step) <= _NEIGHBOURS
        ]
        q1, q2, q3 = np.array([row.quartiles for row in window]).T
        median = np.median(q2)
        stddev = np.median(q3 - q1) / _IQR_PER_STDDEV
        floor = median - max(n_stddevs * stddev, min_margin * median)
        zero_padding = [0] * (2 * _NEIGHBOURS + 1 - len(window))
        sample_size = np.median([*zero_padding, *(row.texts for row in window)]) * len(
            window
        )
        weight = sample_size / (sample_size + _HALF_WEIGHT_COUNT)
        floors.append(
            (2 ** (current_bin.step / _STEPS_PER_DOUBLING), float(floor * weight))
        )
    return tuple(floors)
