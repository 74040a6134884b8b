import pytest


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    """Run the test with both the default session and the one that forces large-table and hot key code paths."""
    return request.getfixturevalue(request.param)
