"""Test table diffs against a pure-Python reference implementation based on row counts."""

import json
import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spendpanel import cli
from spendpanel.operators.differences import diff_tables
from spendpanel.sources.store import Store
from tests.helpers import assert_same_rows


def reference_changes(before, after, columns):
    """Yield the expected diff for rows with a single key and string or integer values."""
    count_deltas = Counter(after)
    by_key = defaultdict(list)
    count_deltas.subtract(before)
    for (key, *fields), count in count_deltas.items():
        if count:
            by_key[key].append((count, fields))
    for key, deltas in by_key.items():
        if sorted(count for count, _ in deltas) == [-1, 1]:
            for name, *values in zip(
                columns, dict(deltas)[-1], dict(deltas)[1], strict=True
            ):
                if values[0] != values[1]:
                    yield key, "changed", 1, name, *(
                        v if v is None else str(v) for v in values
                    )
            continue
        for count, fields in deltas:
            non_null = {
                name: v
                for name, v in zip(columns, fields, strict=True)
                if v is not None
            }
            row_json = json.dumps(non_null, separators=(",", ":"))
            values = (None, row_json) if count > 0 else (row_json, None)
            yield key, "added" if count > 0 else "removed", abs(count), None, *values


def test_diff_matches_reference_with_nulls_duplicates_and_name_collisions(table):
    rng = random.Random(0)

    def random_rows(n_rows):
        pools = ([None, *range(120)], [None, "", "a"], [None, 0, 1])
        return [tuple(map(rng.choice, pools)) for _ in range(n_rows)]

    common = random_rows(80)
    before = common + random_rows(100) + [(0, "copy", 1)] * 3
    after = common + random_rows(100) + [(0, "copy", 1)]
    schema = "sign int, key string, surplus int"
    actual = diff_tables(table(schema, before), table(schema, after), ["sign"])
    expected = list(reference_changes(before, after, ["key", "surplus"]))
    assert {row[1] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(actual, expected)


def test_diff_ignores_float_rounding_but_detects_nan_and_infinity(table):
    pairs = [
        (0.3, 0.1 + 0.2),
        (1e15, 1e15 + 1),
        (math.nan, math.nan),
        (0.0, -0.0),
        (1.0, 1.001),
    ]
    pairs += [(1.0, math.nan), (1.0, math.inf), (math.inf, -math.inf), (None, 0.0)]
    before, after = (table("id int, x double", enumerate(side)) for side in zip(*pairs))
    actual = diff_tables(before, after, ["id"]).select("id", "value_after")
    assert_same_rows(
        actual, enumerate(["1.001", "NaN", "Infinity", "-Infinity", "0.0"], 4)
    )


def test_diff_handles_schema_changes_and_key_only_or_empty_tables(table):
    before = table("id int, `old.name` string", [(1, "a"), (2, None)])
    after = table("new long, id int", [(None, 1), (None, 2), (5, 3)])
    assert_same_rows(
        diff_tables(before, after, ["id"]),
        [
            (1, "changed", 1, "old.name", "a", None),
            (3, "added", 1, None, None, '{"new":5}'),
        ],
    )
    keys_df = before.select("id")
    actual = diff_tables(keys_df, keys_df.limit(0), ["id"])
    assert_same_rows(actual, [(key, "removed", 1, None, "{}", None) for key in (1, 2)])
    with pytest.raises(ValueError, match="must have the keys"):
        diff_tables(before, after, ["new"])


def test_cli_diff_reports_changes_between_runs(spark, table, tmp_path):
    stage = Store(spark, str(tmp_path))["seats"]
    for seats in (3, 4):
        stage.replace(table("party string, seats int", [("A", 7), ("H", seats)]))
    cli.main(
        [
            "diff",
            "seats",
            str(tmp_path),
            "--keys",
            "party",
            "--save",
            str(tmp_path / "diff"),
        ]
    )
    [actual] = pq.read_table(tmp_path / "diff").to_pylist()
    assert list(actual.values()) == ["H", "changed", 1, "seats", "3", "4"]
