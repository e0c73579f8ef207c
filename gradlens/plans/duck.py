"""Snippets for writing the DuckDB statements that state what a query returns.

The statements are kept next to each query and are run by the tests against the same Parquet
tables registered as views; they use only plain SQL so that both engines can be compared.
"""


def mean3(expr: str) -> str:
    """Mean taken to 15 significant digits, rounded to 3 decimals half away from zero."""
    m = f"avg({expr})"
    return (f"CASE WHEN {m} IS NULL THEN NULL WHEN isnan({m}) OR isinf({m}) THEN {m} "
            f"WHEN abs({m}) >= 1e15 THEN printf('%.15g', {m})::DOUBLE "
            f"ELSE round(printf('%.15g', {m})::DECIMAL(38,18), 3)::DOUBLE END")


def pct2(hits: str, base: str) -> str:
    """100 * hits / base rounded half away from zero to 2 decimals, exact in integers."""
    return f"CASE WHEN ({base}) = 0 THEN NULL ELSE ((20000 * ({hits}) + ({base})) // (2 * ({base}))) / 100.0 END"


def pct_text(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN '0.00%' WHEN isnan({x}) THEN 'nan%' "
            f"ELSE printf('%.2f', {x}) || '%' END")
