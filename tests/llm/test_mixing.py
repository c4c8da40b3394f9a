"""Tests for hierarchical token budgets and the prefix sampling that fills them."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gridlake.llm import queries
from gridlake.llm.mixing import mix_sources, plan_budgets, lookup_weight
from tests.comparison import get_physical_plan
from tests.rows import frame, records, tuples

SIZED_DOCUMENT = "doc_id long, domain string, lang string, size long, text string"


def levels() -> dict:
    return {
        "domain": lookup_weight("domain", {"web": 3, "books": 1}),
        "lang": lookup_weight("lang", {"en": 2, "la": 0}, default=1),
    }


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        ((900, 900, 900, 900), (150, 75, 75, 100)),
        # A language's shortfall is redistributed to its siblings; the other domain is unaffected.
        ((900, 900, 30, 900), (180, 90, 30, 100)),
        ((900, 80, 30, 900), (190, 80, 30, 100)),
        # A shortfall propagates to the parent only when the whole domain is exhausted.
        ((50, 80, 30, 900), (50, 80, 30, 240)),
        ((50, 80, 30, 20), (50, 80, 30, 20)),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, supply, expected):
    leaves = [("web", "en"), ("web", "de"), ("web", None), ("books", "de")]
    rows = [(0, *leaf, size) for leaf, size in zip(leaves, supply)]
    excluded_rows = [
        (0, "web", "la", 900),
        (0, "spam", "en", 900),
        (0, "books", "en", 0),
    ]
    budgets_df = plan_budgets(
        frame(spark, SIZED_DOCUMENT, rows + excluded_rows),
        levels(),
        400,
        tokens=F.col("size"),
    )
    budgets = {tuple(row["path"]): row["budget"] for row in records(budgets_df)}
    assert budgets == dict(zip(leaves, expected))


def test_samples_shortest_prefix_across_epochs_that_meets_each_leaf_budget(spark):
    rng = Random(4)
    leaves = [("web", "en")] * 30 + [("web", "de"), ("books", "en"), ("books", None)]
    rows = [(n, *rng.choice(leaves), rng.randint(1, 50)) for n in range(6_000)]
    docs_df = frame(spark, SIZED_DOCUMENT, rows)
    options = {"max_epochs": 2.5, "tokens": F.col("size")}

    def collect_mixture(total_tokens: int, **overrides) -> list[tuple]:
        mixed_df = mix_sources(docs_df, levels(), total_tokens, **options | overrides)
        assert not any(
            op in get_physical_plan(mixed_df) for op in ("Python", "Arrow", "Window")
        )
        return tuples(mixed_df, "epoch", "draw", "domain", "lang", "n_tokens", "doc_id")

    all_rows = collect_mixture(10**9, max_epochs=3)
    assert Counter(row[-1] for row in all_rows) == dict.fromkeys(range(6_000), 3)
    assert [row[-1] for row in all_rows[:6_000]] != [
        row[-1] for row in all_rows[-6_000:]
    ]

    budgets = records(plan_budgets(docs_df, levels(), 60_000, **options))
    remaining_budget = {tuple(row["path"]): row["budget"] for row in budgets}
    expected = []
    assert sum(remaining_budget.values()) == pytest.approx(60_000, abs=2)
    for row in all_rows:
        if remaining_budget[row[2:4]] > 0:
            remaining_budget[row[2:4]] -= row[4]
            expected.append(row)
    assert {row[0] for row in expected} == {0, 1, 2}
    assert collect_mixture(60_000) == expected
    assert {row[-1] for row in collect_mixture(60_000, seed=1)} != {
        row[-1] for row in expected
    }


def test_training_mixture_matches_domain_weights(spark, sample_dir, written_plans):
    tokens_by_domain = Counter()
    for row in records(queries.training_mixture(spark, sample_dir)):
        tokens_by_domain[row["domain"]] += row["n_tokens"]
    shares = {
        domain: n_tokens / tokens_by_domain.total()
        for domain, n_tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.03)
    forbidden_ops = ("Python", "Arrow", "NestedLoop", "Cartesian")
    assert not any(op in plan for plan in written_plans for op in forbidden_ops)
