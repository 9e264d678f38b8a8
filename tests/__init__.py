"""Tests for the tallymill library."""

import pytest

pytest.register_assert_rewrite("tests.support")
