"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from rosterlake.llm.jobs import EOS_TOKEN_ID, TOKENIZER_FILE
from rosterlake.llm.tiles import PART_BYTES_SETTING, Tiling
from rosterlake.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.support import DOCS_SCHEMA

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "kept row group member root low digest length lines removed line_no n_words n_tokens score start ids "
    "piece offset sequence_id license directory component_id item_id c0"
).split()


@pytest.fixture
def corpus(frame):
    """Return a factory for DataFrames that have extra columns with conflicting names."""

    def make_corpus(rows, schema=DOCS_SCHEMA):
        return frame(rows, schema).select(
            "*", *[lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]]
        )

    return make_corpus


@pytest.fixture
def small_tiles(spark):
    """Use tiles of about four rows and Arrow batches of five, so even small groups are oversized."""
    settings = {
        PART_BYTES_SETTING: str(4 * 4096),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of texts that each ``Tiling`` stores for comparison."""
    counts, original_init = [], Tiling.__init__

    def spy_init(tiling, members):
        counts.append(members.count())
        original_init(tiling, members)

    monkeypatch.setattr(Tiling, "__init__", spy_init)
    return counts


@pytest.fixture(scope="session")
def encoder():
    return Encoder(resolve_tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)


@pytest.fixture(scope="session")
def whole_ids():
    """Return a reference encoder that tokenizes the full text directly and appends the EOS token."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
