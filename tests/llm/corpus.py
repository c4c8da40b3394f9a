"""Small test corpora. All texts are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.rows import frame

DOCUMENT = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu an el in or us é".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random words with roughly the compressibility and repetition of real text."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with IDs starting at 0."""
    return frame(
        spark,
        DOCUMENT,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two WORDS",
    "ÄÖ İK 😀\u00a0x\u2028y\x00z \x1c\x85 e\u0301",
    "a-b_c [d]{e} 1.5 #*$%&|<> `f`",
    generate_text(70_000, seed=1),
    "x" * 50_000,
]

EDGE_CASE_ROWS = [
    *((doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(80, seed=2), "de", "news")] * 2,
    (21, generate_text(80, seed=3), None, "news"),
    (21, generate_text(80, seed=4), "de", None),
    (None, generate_text(80, seed=5), "fr", "web"),
    (None, None, None, None),
    (-(2**63), generate_text(80, seed=6), "fr", "web"),
]
