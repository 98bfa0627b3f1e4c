"""Test the delivery column report against manually computed results, using synthetic files."""

from spendpanel.plans.deliveries.columns import delivery_columns
from tests.helpers import assert_same_rows, write_files


def test_reports_renamed_and_duplicate_columns_with_dropped_cell_counts(
    spark, tmp_path
):
    inbox = write_files(
        tmp_path,
        'Municipality,2023,X2023,2024 est.\n0001 Aby,1,2,"3,5"\n0002 Bby,NA,,4\ncut,off',
        " 2023 ,Municipality",
        'Kommunenavn;Partikode;Antall mandater;Stemmetal;;\nÅs;H; NA ;70;;""'.encode(
            "cp1252"
        ),
        "of,no,known,kind\n1,2,3,4",
        "",
    )
    assert_same_rows(
        delivery_columns(spark, "", inbox),
        [
            ("cost", "Municipality", "loaded", 2, 1, 2, 2, 2, 0),
            ("cost", "2023", "loaded", 2, 1, 2, 2, 1, 0),
            ("cost", "X2023", "shadowed", 1, 3, 3, 2, 1, 1),
            ("cost", "2024 est.", "ignored", 1, 4, 4, 2, 2, 1),
            ("election", "Kommunenavn", "loaded", 1, 1, 1, 1, 1, 0),
            ("election", "Partikode", "loaded", 1, 2, 2, 1, 1, 0),
            ("election", "Antall mandater", "loaded", 1, 3, 3, 1, 0, 0),
            ("election", "Stemmetal", "ignored", 1, 4, 4, 1, 1, 0),
            ("election", "", "ignored", 1, 5, 6, 2, 0, 0),
        ],
    )
