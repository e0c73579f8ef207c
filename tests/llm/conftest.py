from tests.conftest import spark  # the session that all tests share

__all__ = ["spark"]
