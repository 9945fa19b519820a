"""Reader for map database text dumps: one row per line, tab-separated, with backslash escapes and hex EWKB points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from junctura.functions.geometry import POINT_TYPE
from junctura.functions.sql import with_columns_evaluated_once, literal
from junctura.sources.tables import SCHEMAS

NULL_MARKER = r"\N"
# Escape sequences and the characters they decode to. A double backslash decodes to a single one.
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}
# Little-endian and big-endian EWKB headers for a point with SRID 4326.
LITTLE_ENDIAN_POINT = "0101000020E6100000"
BIG_ENDIAN_POINT = "0020000001000010E6"
_NULLABLE_COLUMNS = ("geom", "v")


def _unescape_sql(field: str) -> str:
    unescaped = "piece"
    for escape, character in ESCAPES.items():
        unescaped = f"replace({unescaped}, {literal(escape)}, {literal(character)})"
    backslash = literal("\\")
    escaped_backslash = literal(r"\\\\")
    unescaped_parts = (
        f"transform(split({field}, {escaped_backslash}), piece -> {unescaped})"
    )
    return f"IF(contains({field}, {backslash}), array_join({unescaped_parts}, {backslash}), {field})"


def _hex_to_bits_sql(field: str, start: int) -> str:
    """Build SQL that decodes the 16 hex digits at ``start`` to a bigint, or NULL if the field is not an EWKB point."""
    byte_swapped = (
        "concat("
        + ", ".join(
            f"substr({field}, {start + offset}, 2)" for offset in range(14, -1, -2)
        )
        + ")"
    )
    point_pattern = literal(
        rf"(?i)\A(?:{LITTLE_ENDIAN_POINT}|{BIG_ENDIAN_POINT})[0-9A-F]{{32}}\z"
    )
    digits = (
        f"IF(startswith({field}, '01'), {byte_swapped}, substr({field}, {start}, 16))"
    )
    return f"IF({field} RLIKE {point_pattern}, bigint(conv({digits}, 16, -10)), NULL)"


def _bits_to_double_sql(bits: str) -> str:
    """Build SQL that decodes 64 bits to the exact IEEE 754 double. NaN marks a missing coordinate and becomes NULL."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    fraction = f"({bits} & {2**52 - 1})"
    magnitude = f"({fraction} + IF({exponent} > 0, {2**52}, 0)) * pow(2, greatest({exponent}, 1) - 1075)"
    return f"IF({exponent} = 2047 AND {fraction} != 0, NULL, IF({bits} < 0, -1D, 1D) * ({magnitude}))"


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse a map table's dump into typed columns. Malformed rows also carry the raw ``line`` and a ``reason``."""
    schema = SCHEMAS[table]
    lines = with_columns_evaluated_once(
        spark.read.text(path).toDF("line"), fields=r"split(line, '\t')"
    ).selectExpr(
        "line",
        "size(fields) AS n_fields",
        *(
            f"nullif(get(fields, {i}), {literal(NULL_MARKER)}) AS raw_{name}"
            for i, name in enumerate(schema)
        ),
    )
    column_exprs = {}
    for name, data_type in schema.items():
        raw_column = f"raw_{name}"
        if data_type == POINT_TYPE:
            lines = with_columns_evaluated_once(
                lines,
                x_bits=_hex_to_bits_sql(raw_column, 19),
                y_bits=_hex_to_bits_sql(raw_column, 35),
            )
            column_exprs[name] = (
                f"IF(x_bits IS NULL, NULL, struct({_bits_to_double_sql('x_bits')} AS x, {_bits_to_double_sql('y_bits')} AS y))"
            )
        elif data_type == "timestamp":
            timezone_pattern = literal(r":[\d.]+(?:Z|[+-][\d:]+)\z")
            column_exprs[name] = (
                f"try_cast(IF({raw_column} RLIKE {timezone_pattern}, {raw_column}, concat({raw_column}, 'Z')) AS timestamp)"
            )
        else:
            column_exprs[name] = (
                _unescape_sql(raw_column)
                if data_type == "string"
                else f"try_cast({raw_column} AS {data_type})"
            )

    checks = {
        f"n_fields != {len(schema)}": "wrong number of fields",
        "NOT is_valid_utf8(line)": "not UTF-8",
    }
    for name in schema:
        checks[
            f"{name} IS NULL"
            + (f" AND raw_{name} IS NOT NULL" if name in _NULLABLE_COLUMNS else "")
        ] = f"bad {name}"
    reason_expr = (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{message}'"
            for condition, message in checks.items()
        )
        + " END"
    )
    parsed = with_columns_evaluated_once(lines, **column_exprs).selectExpr(
        *schema, "line", f"{reason_expr} AS reason"
    )
    return parsed.selectExpr(
        *schema, "IF(reason IS NULL, NULL, make_valid_utf8(line)) AS line", "reason"
    )
