import os
from pathlib import Path

import pandas as pd
import pytest

from tests.llm.corpora import documents
from wattshed.llm.corpus import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_documents(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
