"""Tests for license scanning. All scanned documents are synthetic."""

from random import Random

import pytest

from gridlake.llm.license_notices import NOTICES, Notice
from gridlake.llm.licenses import compute_license_word_idf, scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents
from tests.rows import records


def matches(spark, texts, *args, **kwargs) -> list[list[dict]]:
    scanned_df = scan_licenses(documents(spark, texts), *args, **kwargs)
    return [row["matches"] for row in records(scanned_df.orderBy("doc_id"))]


def test_detects_every_notice_in_code_comment_with_full_score(spark):
    texts = [f"/* (c) Someone\n * {notice.text.upper()} */" for notice in NOTICES]
    for notice_id, doc_matches in enumerate(matches(spark, texts)):
        assert (notice_id, 1.0) in [
            (match["notice"], match["score"]) for match in doc_matches
        ]
        assert {match["label"] for match in doc_matches} == {NOTICES[notice_id].label}


def test_fuzzy_match_requires_exact_key_phrases(spark):
    header = next(n.text for n in NOTICES if n.label == "gpl-3" and n.key_phrases)
    reworded, other_version, unknown_version, key_phrases_only = matches(
        spark,
        [
            header.replace("This program", "Our small tool").replace("by the", "by"),
            header.replace("version 3", "version 2"),
            header.replace("version 3", "version 30"),
            f"GNU General Public License {'blah ' * 8} version 3",
        ],
    )
    assert [match["label"] for match in reworded] == ["gpl-3"]
    assert 0.7 < reworded[0]["score"] < 1
    assert [match["label"] for match in other_version] == ["gpl-2"]
    assert unknown_version == key_phrases_only == []


@pytest.mark.parametrize("rare_words", [1, 2, 9])
def test_indexed_search_matches_brute_force_search(spark, rare_words):
    phrases = ["a b a", "a a", "c", "b c a b"]
    rng = Random(1)
    texts = [rng.choices("abc", k=rng.randrange(30)) for _ in range(60)]
    notices = [Notice(phrase, phrase) for phrase in phrases]
    actual = matches(
        spark, [" ".join(words) for words in texts], notices, rare_words=rare_words
    )
    assert [[(match["word"], match["label"]) for match in row] for row in actual] == [
        [
            (start, phrase)
            for start in range(len(words))
            for phrase in phrases
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        for words in texts
    ]


def test_rarer_words_have_higher_idf(spark):
    idf = compute_license_word_idf(
        documents(spark, ["the the MIT", "The", "the end", None])
    )
    assert idf["apache"] > idf["mit"] > idf["the"] > 0


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
    )
    assert not any(op in plan for op in ("Exchange", "Python", "Arrow"))


def test_rejects_key_phrase_missing_from_notice(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(documents(spark, []), [Notice("x", "free to use", ("free use",))])
