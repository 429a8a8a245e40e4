import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_batches(configure):
    """Use small Arrow batches to exercise state that is carried across batch boundaries."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
