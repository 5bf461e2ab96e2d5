"""Jobs expressible in SQL must match their reference queries on both realistic and very dirty extracts."""

import pyarrow as pa
import pytest
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("changed", [[1.0, 2.000001], [1.0, None], [1.0], [1, 2]])
def test_assert_same_rows_raises_on_mismatch(changed):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0]}), pa.table({"x": changed}))
