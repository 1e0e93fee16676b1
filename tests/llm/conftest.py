from __future__ import annotations

import pytest


@pytest.fixture(params=["small tables", "large tables"])
def either_path(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-table and the large-table join strategies."""
    if request.param == "large tables":
        request.getfixturevalue("as_if_large")
