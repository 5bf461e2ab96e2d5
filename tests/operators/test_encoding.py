import pytest

from holdfast.operators.encoding import CategoryEncoder, sanitise_column_name
from holdfast.sources.folders import Folder
from holdfast.sources.tables import create_local_table
from tests.support.results import to_sorted_pandas


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (n, f"v{n % 2}", f"v{n % 3}", f"v{n % 13:02}", f"v{n % 40:02}")
        for n in range(80)
    ]
    return create_local_table(
        spark, rows, "id int, two string, three string, thirteen string, forty string"
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("x_Large (>999)", "x_Large_999"),
        ("a_[b]<c>", "a_bc"),
        ("tier_ Jade ", "tier__Jade"),
        ("x_Über", "x__ber"),
    ],
)
def test_sanitise_column_name(name, expected):
    assert sanitise_column_name(name) == expected


@pytest.mark.parametrize("max_listed", [256, 12])
def test_reloaded_encoder_produces_same_codes_with_inline_or_joined_lookup(
    spark, table, tmp_path, max_listed
):
    folder = Folder(spark, str(tmp_path))
    CategoryEncoder.fit(table, table.columns[1:], max_listed).save(folder)
    encoder = CategoryEncoder.load(folder)
    assert encoder.cardinalities == {"two": 2, "three": 3, "thirteen": 13, "forty": 40}
    assert (encoder.unlisted_codes is None) == (max_listed == 256)

    unseen_df = create_local_table(
        spark, [(80, "new", "new", "new", "new")], table.schema.toDDL()
    )
    encoded = to_sorted_pandas(encoder.transform(table.union(unseen_df)))
    assert list(encoded.columns) == [
        "id",
        "two",
        "thirteen",
        "forty",
        "three_v1",
        "three_v2",
    ]
    expected = [[n, n % 2, n % 13, n % 40, n % 3 == 1, n % 3 == 2] for n in range(80)]
    assert encoded.to_numpy().tolist() == [*expected, [80, -1, -1, -1, 0, 0]]


def test_feature_names_avoid_case_insensitive_collisions():
    categories = [" ", "A", "A!", "a", "a_2", "total"]
    plan = CategoryEncoder({"x": len(categories)}, {"x": categories}, None).plan(
        ["X_Total"]
    )
    assert [entry.feature for entry in plan] == [
        "x_A",
        "x_A_3",
        "x_a_4",
        "x_a_2",
        "x_total_2",
    ]
