import pytest

from barflow.llm.jaccard import GROUP_TOKENS
from barflow.llm.joins import BROADCAST_BYTES
from barflow.llm.routes import FAN_OUT
from barflow.llm.word_blocks import BLOCK_WORDS
from barflow.settings import TASK_ROWS
from tests.compare import tuned


@pytest.fixture
def as_if_large(spark):
    """Force large-table query plans on small inputs: many blocks, relays, shards and groups, and salted joins."""
    with tuned(
        spark,
        {
            BLOCK_WORDS: 700,
            FAN_OUT: 6,
            GROUP_TOKENS: 4000,
            BROADCAST_BYTES: 0,
            TASK_ROWS: 70,
        },
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
