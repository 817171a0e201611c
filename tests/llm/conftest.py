import pytest


@pytest.fixture(params=["spark", "strained_spark"])
def any_spark(request):
    """Parametrize over the default session and one with broadcasts disabled and a low hot-key threshold."""
    return request.getfixturevalue(request.param)
