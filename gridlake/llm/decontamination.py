"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Questions and answers are split into chunks of half a window, so every window of consecutive words
contains a complete chunk. The chunks are compiled into an automaton that scans each normalised
text once, and only the windows around a match are looked up. This keeps the automaton no larger
than the benchmark, gives no false negatives, and avoids exploding or shuffling the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.columns import (
    WORD_PATTERN,
    filter_preserving_columns,
    apply_text_udf,
    document_join_key,
    unique_column_name,
    expand_struct,
)
from gridlake.runtime import IterationLog, materialize

_SCAN_RESULT_SCHEMA = """struct<
    n_words: long, n_hit: long, item_ids: array<string>,
    spans: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""

# `bytes.translate` table that lowercases A-Z and replaces non-word bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if re.fullmatch(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Estimated memory per automaton node, and overhead per window excluding its text.
_NODE_BYTES, _WINDOW_BYTES = 80, 180


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_bytes: int = 256 * 2**20,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to each document.

    `benchmark` has an `item_id` and text `fields`, such as a question and an answer. A window is
    `window` consecutive words of a field, or the whole field if it is shorter. Matching ignores
    ASCII punctuation and ASCII case. `n_hit` counts the words covered by any matching window. A
    document is contaminated if `n_hit` is positive and at least `min_percent` percent of its words.
    `item_ids` are sorted as strings. `spans` are the maximal runs of matched words, as zero-based,
    end-exclusive ranges of both word indices and code point offsets in the original text.

    Null or empty texts and fields have no words. Items with a null id still match but are omitted
    from `item_ids`, and duplicate items count once. An empty benchmark flags no documents.

    The automaton and its windows are broadcast as one index, so a new index is started at
    `max_bytes` (about 750 bytes per word). Each extra index costs another pass over the corpus and
    stores only its matches, which are joined back on `doc_id` and text. The result is unaffected.
    """
    indexes = _build_indexes(
        _iter_benchmark_texts(benchmark, fields), window, max_bytes
    )
    broadcasts = map(docs.sparkSession.sparkContext.broadcast, indexes)
    first_index = next(broadcasts)
    hit_log = IterationLog()
    n_extra_indexes = 0
    for n_extra_indexes, index in enumerate(broadcasts, start=1):
        scanned = docs.select(
            document_join_key().alias("key"), _scan_text_column(index).alias("found")
        )
        hit_log.add(scanned.filter("found.n_hit > 0"))

    if n_extra_indexes:
        key_col = unique_column_name(docs, "key")
        hits_col = unique_column_name(docs, "found")
        hits = (
            hit_log.read()
            .groupBy("key")
            .agg(F.collect_set("found"))
            .toDF(key_col, hits_col)
        )
        joined = docs.withColumn(key_col, document_join_key()).join(
            materialize(hits), key_col, "left"
        )
        result = expand_struct(
            joined, _scan_text_column(first_index, F.col(hits_col))
        ).drop(key_col, hits_col)
    else:
        result = expand_struct(docs, _scan_text_column(first_index))
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **kwargs: object
) -> DataFrame:
    """Drop contaminated rows, preserving the schema. Forwards `kwargs` to `find_contamination`."""
    return filter_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, **kwargs).filter(
            "NOT contaminated"
        ),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: Sequence[bytes]) -> str:
    """Join and pad with spaces so only whole words match, decoding one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _iter_benchmark_texts(
    benchmark: DataFrame, fields: Sequence[str]
) -> Iterator[tuple[str | None, bytes]]:
    texts = F.explode(
        F.array(*(F.col(field).cast("binary") for field in fields))
    ).alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), texts)
    return items.filter("text IS NOT NULL").toLocalIterator()


class _Index:
    """A mapping from windows to item ids, plus an automaton matching one chunk of each window."""

    def __init__(self, window: int) -> None:
        self._window = window
        self._piece = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._items: dict[bytes, list[str | None]] = {}
        self.n_bytes = 0

    def add(self, words: list[bytes], start: int, item_id: str | None) -> None:
        """Index the window that begins at position `start` in an item's `words`."""
        window = words[start : start + self._window]
        chunk = window[-start % self._piece :][: self._piece]
        chunk = chunk if len(window) == self._window else window
        if self._automaton.add_word(pattern := _join_padded(chunk), len(chunk)):
            self.n_bytes += _NODE_BYTES * len(pattern)
        self._items.setdefault(window_key := b" ".join(window), []).append(item_id)
        self.n_bytes += _WINDOW_BYTES + len(window_key)

    def closed(self) -> "_Index":
        """Finalise the automaton and return this index, ready for `find`."""
        self._automaton.make_automaton()
        return self

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Return the (start, end) word spans of all matching windows and their item ids."""
        hits, matched_windows = [], set()
        for start, end in self._candidates(words) if self._items else ():
            if (window_key := b" ".join(words[start:end])) in self._items:
                hits.append((start, end))
                matched_windows.add(window_key)
        return hits, set().union(*map(self._items.get, matched_windows))

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield each match's span (possibly a whole short item) and each enclosing window once."""
        padded_text = _join_padded(words)
        end = 0
        char_offset = 0
        next_start = 0
        for last_space, length in self._automaton.iter(padded_text):
            end += padded_text.count(" ", char_offset, last_space)
            char_offset = last_space
            yield end - length, end
            if length == self._piece:
                last_start = min(end - length, len(words) - self._window)
                for start in range(max(end - self._window, next_start), last_start + 1):
                    yield start, start + self._window
                    next_start = start + 1


def _build_indexes(
    texts: Iterator[tuple[str | None, bytes]], window: int, max_bytes: int
) -> Iterator[_Index]:
    """Yield one or more indexes that together cover every window in `texts`."""
    index = _Index(window)
    for item_id, text in texts:
        words = _tokenize(bytes(text))
        for start in range(max(len(words) - window + 1, bool(words))):
            if index.n_bytes >= max_bytes:
                yield index.closed()
                index = _Index(window)
            index.add(words, start, item_id)
    yield index.closed()


def _scan_text_column(index: Broadcast, *earlier: Column) -> Column:
    return apply_text_udf(partial(_scan_text, index), _SCAN_RESULT_SCHEMA, *earlier)


def _scan_text(
    index: Broadcast, text: bytes, earlier: list[dict] | None = None
) -> tuple:
    """Scan `text` against one index and merge in the `earlier` results from other indexes."""
    words = _tokenize(text)
    hits, item_ids = index.value.find(words)
    for result in earlier or ():
        hits += [(span["first_word"], span["end_word"]) for span in result["spans"]]
        item_ids.update(result["item_ids"])

    spans = _merge_spans(hits)
    n_hit = sum(end - start for start, end in spans)
    return len(words), n_hit, sorted(item_ids - {None}), _add_text_offsets(spans, text)


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_text_offsets(
    spans: list[list[int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    """Extend each word span with its start and end code point offsets in the original text."""
    if not spans:
        return []
    offsets = [
        match.span()
        for match in re.finditer(WORD_PATTERN, text.decode(errors="replace"))
    ]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
    ]
