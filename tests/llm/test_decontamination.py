"""Tests for benchmark decontamination. All questions and answers are synthetic."""

from random import Random

import pytest

from gridlake import runtime
from gridlake.llm.decontamination import find_contamination
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents, generate_text
from tests.rows import frame, records, tuples

ITEM = "item_id long, text string"
QUESTION = "Which of the seven rivers of Élsewhere runs north from the old salt mine?"


def test_span_offsets_refer_to_original_text(spark):
    leaked_text = (
        "WHICH of  the seven rivers,of Élsewhere\nruns (north) from the old salt mine"
    )
    benchmark_df = frame(
        spark,
        "item_id long, question string, answer string",
        [(4, QUESTION, "Ünder B")],
    )
    docs_df = documents(spark, [f"😀😀 İİ... {leaked_text}? Hm: Ünder-b!"])
    (row,) = records(
        find_contamination(docs_df, benchmark_df, fields=("question", "answer"))
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["spans"]] == [
        leaked_text,
        "Ünder-b",
    ]
    assert [(span["first_word"], span["end_word"]) for span in row["spans"]] == [
        (2, 16),
        (17, 19),
    ]
    assert (row["n_words"], row["n_hit"], row["item_ids"]) == (19, 16, ["4"])


def test_matches_only_full_ngrams_on_word_boundaries(spark):
    words = QUESTION.split()
    texts = [
        " ".join(part)
        for part in (words[:12], words[:13], ["s" + words[0], *words[1:13]])
    ]
    result_df = find_contamination(
        documents(spark, texts), frame(spark, ITEM, [(1, QUESTION)])
    )
    assert tuples(result_df, "doc_id", "n_hit") == [(0, 0), (1, 13), (2, 0)]


def test_contamination_threshold_is_five_percent_of_words(spark):
    texts = [
        f"{generate_text(19, 1)} answer",
        f"{generate_text(20, 1)} answer",
        "",
        None,
    ]
    result_df = find_contamination(
        documents(spark, texts), frame(spark, ITEM, [(1, "Answer.")])
    )
    assert [flag for _, flag in tuples(result_df, "doc_id", "contaminated")] == [
        True,
        *[False] * 3,
    ]


@pytest.mark.parametrize("max_bytes", [1_000_000, 5])
def test_handles_overlapping_duplicate_and_null_id_items_with_one_or_more_automata(
    spark, max_bytes
):
    items = [
        (9, "a b"),
        (9, "a b"),
        (10, "b a"),
        (None, "c"),
        (11, "..."),
        (12, None),
        (13, "e"),
    ]
    docs_df = documents(spark, ["a b a b d c"])
    result_df = find_contamination(
        docs_df, frame(spark, ITEM, items), max_bytes=max_bytes
    )
    assert tuples(result_df, "n_words", "n_hit", "item_ids") == [(6, 5, ["10", "9"])]


@pytest.mark.parametrize("window", [1, 2, 6, 13])
def test_matches_brute_force_ngram_search(spark, window):
    rng = Random(window)
    items = [rng.choices("abcd", k=length) for length in (3, 7, 12, 13, 14, 20, 27, 40)]
    texts = [
        [*rng.choices("abe", k=n % 9), *item[rng.randrange(len(item)) :][: n % 19], "a"]
        for n, item in enumerate(items * 100)
    ]

    def brute_force_search(words: list[str]) -> tuple[int, list[str]]:
        hits = [
            (str(item_id), range(doc_start, doc_start + length))
            for item_id, item in enumerate(items)
            for length in [min(window, len(item))]
            for item_start in range(len(item) - length + 1)
            for doc_start in range(len(words))
            if words[doc_start : doc_start + length]
            == item[item_start : item_start + length]
        ]
        return len(set().union(*(span for _, span in hits))), sorted(
            {item_id for item_id, _ in hits}
        )

    benchmark_df = frame(spark, ITEM, enumerate(map(" ".join, items)))
    result_df = find_contamination(
        documents(spark, [*map(" ".join, texts)]), benchmark_df, window=window
    )
    expected = [(n, *brute_force_search(words)) for n, words in enumerate(texts)]
    assert tuples(result_df, "doc_id", "n_hit", "item_ids") == expected


def test_multiple_automata_materialize_hits_but_not_corpus(spark, monkeypatch):
    written_dfs = []
    original_write = runtime._write_and_reopen
    monkeypatch.setattr(
        runtime,
        "_write_and_reopen",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    item = generate_text(300, seed=1)
    docs_df = documents(
        spark, [item, item[500:1_500], *(generate_text(30, n) for n in range(2, 50))]
    )
    docs_df = docs_df.union(docs_df)
    benchmark_df = frame(spark, ITEM, [(1, item)])
    single_automaton_rows = tuples(
        find_contamination(docs_df, benchmark_df, max_bytes=300 * 1_000).drop("spans")
    )
    assert not written_dfs
    assert (
        tuples(
            find_contamination(docs_df, benchmark_df, max_bytes=80_000).drop("spans")
        )
        == single_automaton_rows
    )
    assert written_dfs and all(
        "text" not in df.columns and df.count() <= 4 for df in written_dfs
    )


def test_empty_benchmark_has_no_hits_and_scan_does_not_shuffle(spark):
    result_df = find_contamination(documents(spark, ["a b"]), frame(spark, ITEM, []))
    assert tuples(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]
    assert "Exchange" not in get_physical_plan(result_df)
