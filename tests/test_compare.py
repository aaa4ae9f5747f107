"""Test that the shared row comparison helper detects mismatches."""

import pytest

from tests.compare import assert_same_rows

ROWS = [(1, "a", 0.1 + 0.2, ["x"]), (2, None, None, [])]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(ROWS, [ROWS[1], (1, "a", 0.3, ["x"])])


@pytest.mark.parametrize(
    "other",
    [
        ROWS[:1],
        [*ROWS, ROWS[1]],
        [(1, "a", 0.300001, ["x"]), ROWS[1]],
        [(1.0, "a", 0.3, ["x"]), ROWS[1]],
        [(1, "a", 0.3, ["y"]), ROWS[1]],
        [ROWS[0], (2, "", None, [])],
        [ROWS[0], (2, None, None, None)],
    ],
)
def test_raises_on_row_count_value_or_type_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(ROWS, other)
