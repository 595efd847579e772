import pytest

from tillhouse.llm import buckets


@pytest.fixture(params=["no busy keys", "many busy keys"])
def either_routing(request, monkeypatch):
    """Run a test with default routing, then with any key seen a few times routed as a hot key."""
    if request.param == "many busy keys":
        monkeypatch.setattr(buckets, "_PROBE_FRACTION", 1.0)
        monkeypatch.setattr(buckets, "_BUSY_FROM", 4)
