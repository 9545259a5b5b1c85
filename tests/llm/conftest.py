from collections.abc import Iterator

import pytest

from tests.conftest import setting
from txnrisk.llm.frames import BROADCAST_BYTES_CONF


@pytest.fixture
def nothing_broadcast(spark) -> Iterator[None]:
    """Disable broadcasting so that small lookup tables exercise the shuffle join used for large ones."""
    with setting(spark, BROADCAST_BYTES_CONF, "0"):
        yield
