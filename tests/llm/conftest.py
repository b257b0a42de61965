import re
from collections.abc import Iterator

import pytest

from phrasemill.runtime import scratch
from tests.llm.documents import get_physical_plan


@pytest.fixture
def no_python(monkeypatch) -> Iterator[None]:
    """Assert that the test writes scratch tables and that none of their plans use a Python worker."""
    plans, original_write = [], scratch.write_table
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: plans.append(get_physical_plan(df))
        or original_write(df, path),
    )
    yield
    assert plans and not re.search("Python|Pandas|Arrow", "".join(plans))
