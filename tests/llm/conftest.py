import pytest

from flightmill.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture
def small_blocks(configure):
    """Reduce the block size so that even a test corpus spans many blocks and as many shards."""
    configure(BLOCK_BYTES_SETTING, 12_000)
