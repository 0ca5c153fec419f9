"""DuckDB equivalents of the column functions, shared by the SQL versions of the queries."""

# The characters with Unicode's White_Space property, for use inside a character class.
SPACE_CHARACTERS = r"\t-\r\x{85}\p{Z}"
SPACE = f"[{SPACE_CHARACTERS}]"


def number(expr: str) -> str:
    """Return SQL that parses a finite decimal, yielding null for any other string."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    is_well_formed = f"regexp_full_match({expr}, '{decimal_pattern}')"
    return f"CASE WHEN {is_well_formed} AND isfinite({value}) THEN {value} END"


def iso_date(expr: str) -> str:
    """Return SQL that parses a strict ``yyyy-MM-dd`` date, yielding null if it is invalid."""
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {is_well_formed} AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


def strip(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"
