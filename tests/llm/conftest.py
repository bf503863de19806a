import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return a data directory large enough to contain secrets and held-out junk documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
