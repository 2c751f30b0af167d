r"""DuckDB SQL that types the source tables the way the library's readers do.

These fragments state the readers' rules in plain SQL, so that each query's
reference SQL can be written over the same typed inputs and compared with the
Spark result in tests. Views over the source tables carry the table names.
"""

# Leading and trailing white space removed from a text column.
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
# An optionally signed decimal number, and a number with optional exponent.
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _decimal_text(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL_RE}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END AS {c}"


def _number_text(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END AS {c}"


# The store list, one row per listing, type trimmed and upper-cased.
TYPED_STORES_SQL = (
    "SELECT store, NULLIF(upper(" + _TRIM.format(c="type") + "), '') AS type, size FROM store_master"
)

# The weekly features with text measures parsed.
TYPED_FEATURES_SQL = (
    "SELECT store, date, temperature, CAST(fuel_price AS DECIMAL(18,3)) AS fuel_price, "
    + ", ".join(_decimal_text(f"markdown{i}") for i in range(1, 6))
    + ", "
    + _number_text("cpi")
    + ", "
    + _number_text("unemployment")
    + ", is_holiday FROM store_features"
)

# The current value of each store, department and week: the latest arrival.
LATEST_SALES_SQL = (
    "SELECT store, dept, date, weekly_sales, is_holiday, received_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY store, dept, date ORDER BY received_at DESC) AS rn "
    "FROM weekly_dept_sales) WHERE rn = 1"
)
