"""Whitespace handling that matches Python's ``str.split()`` / ``str.strip()``.

Java's ``\\s`` only covers ASCII white space, while the feeds were produced by
Python code that strips every character for which ``str.isspace()`` is true.
The class below lists exactly those characters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space: ASCII \t \n \x0b \f \r and space,
# the information separators \x1c-\x1f, NEL, NBSP, and the Unicode space
# separators and line/paragraph separators.
PY_WS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# JSON's own insignificant white space: space, tab, CR and LF.
JSON_WS = " \t\r\n"


def py_strip(col: Column) -> Column:
    """Remove leading and trailing Python white space."""
    return F.regexp_replace(col, rf"^{PY_WS}+|{PY_WS}+\z", "")


def json_strip(col: Column) -> Column:
    """Remove leading and trailing JSON white space (space, tab, CR, LF)."""
    return F.btrim(col, F.lit(JSON_WS))


def py_split(col: Column) -> Column:
    """Split on runs of Python white space after stripping, like ``str.split()``."""
    return F.split(py_strip(col), f"{PY_WS}+")
