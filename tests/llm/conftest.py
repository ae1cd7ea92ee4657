import pytest


@pytest.fixture(scope="session")
def medium_corpus(medium_fleet):
    """Return a data directory with 1,000 documents, enough for model training."""
    return medium_fleet
