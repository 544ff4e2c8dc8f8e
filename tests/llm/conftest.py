import pytest

from loadwatch.llm.pieces import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read()
