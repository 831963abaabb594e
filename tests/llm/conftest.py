import os
from pathlib import Path

import pytest

from motewatch.llm.pieces import DEFAULT_MODEL_FILE, PieceModel, parse_model


@pytest.fixture(scope="session")
def serialised_model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE).read_bytes()


@pytest.fixture(scope="session")
def piece_model(serialised_model) -> PieceModel:
    return parse_model(serialised_model)


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")
