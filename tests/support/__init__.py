"""Test data builders and comparison helpers that check results independently of the library."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
