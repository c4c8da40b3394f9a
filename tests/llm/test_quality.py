"""Test the compression-ratio quality bands. The low-quality texts are synthetic."""

from base64 import b64encode
from pydoc_data.topics import topics
from random import Random
from textwrap import wrap

from gridlake.llm.quality import QualityRules, apply_quality_rules
from gridlake.llm.quality_floors import fit_floors
from gridlake.llm.queries import quality_report, read_table
from tests.llm.corpus import documents, generate_text
from tests.rows import records, tuples


def random_text(n_bytes: int) -> str:
    return " ".join(wrap(b64encode(Random(1).randbytes(n_bytes)).decode(), 20))[
        :n_bytes
    ]


def repetitive_text(n_bytes: int) -> str:
    """Return highly compressible text with no repeated word n-grams."""
    return " ".join(f"{'=' * 60}{i}" for i in range(n_bytes))[:n_bytes]


def run_quality_rules(spark, texts, rules=QualityRules()) -> list[dict]:
    return records(
        apply_quality_rules(documents(spark, texts), rules).orderBy("doc_id")
    )


def symbol_padded_text(n_words: int, seed: int) -> str:
    return generate_text(n_words, seed).replace(" ", " *** ")


def baseline_texts() -> list[str]:
    return [generate_text(100 + 3 * n, n) for n in range(400)]


def test_prose_of_any_length_is_kept(spark):
    english = " ".join(topics["objects"].split())
    texts = [
        english[:400],
        english[:1_500],
        english,
        *(generate_text(n, n) for n in (50, 900, 60_000)),
    ]
    assert [row["reason"] for row in run_quality_rules(spark, texts)] == [None] * 6


def test_low_quality_texts_get_expected_rejection_reasons(spark):
    reason_by_text = {
        generate_text(49, 1): "too_short",
        f"{generate_text(30, 1)} " * 2: "repeated_words",
        repetitive_text(4_000): "repetitive",
        random_text(4_000): "incompressible",
        repetitive_text(4_096) + random_text(4_096): "odd_chunks",
    }
    rows = run_quality_rules(spark, [*reason_by_text, None])
    assert [row["reason"] for row in rows] == [*reason_by_text.values(), "too_short"]
    assert [row["base_failed"] for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert not any(row["kept"] for row in rows)
    assert (rows[4]["repetitive_share"], rows[4]["incompressible_share"]) == (0.5, 0.5)
    assert (rows[5]["n_words"], rows[5]["ratio"]) == (0, None)


def test_repeated_word_threshold_allows_exactly_half(spark):
    unique = [f"w{n}" for n in range(30)]
    repeated = [f"r{n}" for n in range(15)]
    texts = [" ".join(repeated + words + repeated) for words in (unique, unique[1:])]
    actual = [
        (row["n_repeat_words"], row["base_failed"])
        for row in run_quality_rules(spark, texts)
    ]
    assert actual == [(30, False), (30, True)]


def test_ratio_limits_are_interpolated_by_text_length(spark):
    rules = QualityRules(bands=((100, 0.4, 1.0), (10_000, 0.2, 0.6)))
    rows = run_quality_rules(spark, ["x" * 10, "x" * 1_000, "x" * 99_999], rules)
    limits = [(round(row["min_ratio"], 9), round(row["max_ratio"], 9)) for row in rows]
    assert limits == [(0.4, 1.0), (0.3, 0.8), (0.2, 0.6)]


def test_bands_keep_documents_labelled_high_quality(spark, sample_dir):
    high_quality_df = read_table(spark, sample_dir, "labels").filter("quality = 1")
    report_df = (
        quality_report(spark, sample_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert set(tuples(report_df, "kept")) == {(True,)}


def test_fitted_floors_reject_padding_that_fixed_bands_accept(spark):
    texts = [*baseline_texts(), symbol_padded_text(200, 1), symbol_padded_text(400, 2)]
    assert all(row["kept"] for row in run_quality_rules(spark, texts))
    rows = run_quality_rules(spark, texts, fit_floors(documents(spark, texts)))
    assert [row["reason"] for row in rows] == [None] * 400 + ["repetitive"] * 2


def test_fitted_floors_are_robust_to_heavy_duplication(spark):
    baseline = baseline_texts()
    near_duplicates = [
        f"{text} {n}"
        for text in (symbol_padded_text(200, 1), random_text(4_000))
        for n in range(300)
    ]
    rules = fit_floors(documents(spark, baseline + near_duplicates))
    assert [
        row["kept"]
        for row in run_quality_rules(spark, baseline + near_duplicates, rules)
    ] == ([True] * 400 + [False] * 600)
    duplicated_df = documents(
        spark, baseline + near_duplicates + [baseline[9], None, ""] * 300
    )
    assert fit_floors(duplicated_df.repartition(5)) == rules


def test_floors_fall_back_to_fixed_bands_for_other_scripts_and_unseen_lengths(spark):
    latin_to_cyrillic = {
        letter: letter - ord("a") + ord("а") for letter in range(ord("a"), ord("z") + 1)
    }
    texts = [
        *baseline_texts(),
        generate_text(300, 1).translate(latin_to_cyrillic),
        generate_text(60_000, 2),
        generate_text(50, 3),
    ]
    assert all(
        row["kept"]
        for row in run_quality_rules(spark, texts, fit_floors(documents(spark, texts)))
    )


def test_report_rejects_many_low_quality_documents_missed_by_base_rules(
    spark, sample_dir
):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    report_df = quality_report(spark, larger_dir).filter("NOT base_failed")
    labelled_df = report_df.join(read_table(spark, larger_dir, "labels"), "doc_id")
    outcomes = tuples(labelled_df, "quality", "kept")
    assert outcomes.count((0, False)) > 0.5 * outcomes.count((0, True))
    assert outcomes.count((1, False)) == 0
