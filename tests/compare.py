"""Order-independent row comparison with floating-point tolerance."""

import math
import re

# Feet and square feet come from coordinates near 1e7, so they have larger rounding errors than degrees, shares and scores.
_TOLERANCE_BY_COLUMN = {
    r"(^|_)(lon|lat|score|similarity)(_|$)": 1e-11,
    "share": 1e-8,
    "": 1e-4,
}


def _to_arrow(df):
    return df.toArrow() if hasattr(df, "toArrow") else df


def collect_rows(df):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(df).columns)))


def _group_by_exact_values(rows):
    groups = {}
    for row in sorted(
        rows,
        key=lambda row: [round(value, 3) for value in row if isinstance(value, float)],
    ):
        groups.setdefault(
            tuple(float if isinstance(value, float) else value for value in row), []
        ).append(row)
    return groups


def diff_rows(df, expected):
    """Return (actual rows, expected rows) for each mismatch between a DataFrame or Arrow table and a list of rows."""
    table = _to_arrow(df)
    tolerances = [
        next(
            tol
            for pattern, tol in _TOLERANCE_BY_COLUMN.items()
            if re.search(pattern, c)
        )
        for c in table.column_names
    ]

    def rows_match(actual_row, expected_row):
        return all(
            a == b or math.isclose(a, b, rel_tol=1e-11, abs_tol=tol)
            for a, b, tol in zip(actual_row, expected_row, tolerances)
        )

    actual, expected = _group_by_exact_values(
        collect_rows(table)
    ), _group_by_exact_values(expected)
    groups = (
        (actual.get(key, []), expected.get(key, []))
        for key in actual.keys() | expected.keys()
    )
    return [
        (rows, expected_rows)
        for rows, expected_rows in groups
        if len(rows) != len(expected_rows)
        or not all(map(rows_match, rows, expected_rows))
    ]


def assert_same_rows(df, expected):
    diffs = diff_rows(df, expected)
    assert not diffs, f"{len(diffs)} differences, for example {diffs[:3]}"
