"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from gridlake.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import DOCUMENT, EDGE_CASE_TEXTS, generate_text
from tests.rows import write_rows


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    """Return the path to a byte-level BPE tokenizer."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic corpus with edge cases, duplicate lines, licenses and benchmark leaks."""
    leaked_text = generate_text(20, seed=7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n * 40, n)}\n Under the MIT license\t\n{leaked_text[n:]}"
            for n in range(12)
        ),
        "cc by nc CC-BY-NC apache license, version 2.0 under the the mit license",
    ]
    tables = {
        "documents": (
            DOCUMENT,
            [(n, text, "en", None) for n, text in enumerate(texts)],
        ),
        "benchmark": (
            "item_id long, text string",
            [(9, leaked_text), (10, "Two words!"), (11, None)],
        ),
        "labels": ("doc_id long, toxic int", [(0, 1), (1, 0), (2, None)]),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, rows) in tables.items():
        write_rows(output_dir / f"{name}.parquet", StructType.fromDDL(schema), rows)
    return str(output_dir)


@pytest.fixture(params=["odd_corpus_dir", "sample_dir"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample corpora."""
    return request.getfixturevalue(request.param)
