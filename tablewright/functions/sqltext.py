"""Expressions over SQL statement text: comments, literals, fingerprints, table names.

All work is done with Java regular expressions inside Spark, so statement
logs are processed by executors at full speed.  Text is scanned left to
right: a single-quoted literal (``''`` stays inside it) and a ``--`` comment
are matched by one alternation, so a ``--`` inside a literal is not a comment
and a quote inside a comment does not open a literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted SQL string literal; a doubled quote stays inside it.  The possessive
# quantifiers never backtrack, so a literal may have any length.
STRING_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
# Literal or line comment, whichever starts first; group 1 is the literal.
LITERAL_OR_COMMENT = rf"({STRING_LITERAL})|--[^\n]*+"
# A named parameter marker such as :start_date.
NAMED_MARKER = r":[A-Za-z_][A-Za-z0-9_]*"
# A number not touching a letter, digit, underscore or dot.
BARE_NUMBER = r"(?U)(?<![\w.])[0-9]+(?:\.[0-9]+)?(?![\w.])"
# A parenthesised list holding only markers, commas and white space.
MARKER_LIST = r"(?U)\([\s,?]*\?[\s,?]*\)"
# A schema.table name, perhaps after IF NOT EXISTS; group 1 is the name.
TABLE_NAME = r"(?:IF\s+NOT\s+EXISTS\s+)?([A-Za-z0-9_]+\.[A-Za-z0-9_]+)"
# Keywords after which a schema.table name refers to a table.
TABLE_REFERENCE = rf"(?i)\b(?:FROM|JOIN|INTO|UPDATE|USING|TABLE)\s+{TABLE_NAME}"
# The table written by INSERT/MERGE (after INTO) or CREATE (after TABLE).
WRITE_TARGET_INTO = r"(?i)\bINTO\s+([A-Za-z0-9_]+\.[A-Za-z0-9_]+)"
WRITE_TARGET_TABLE = r"(?i)\bTABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?([A-Za-z0-9_]+\.[A-Za-z0-9_]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_comments(text: Column | str) -> Column:
    """Drop ``--`` comments outside string literals; literals are kept."""
    return F.regexp_replace(_col(text), LITERAL_OR_COMMENT, "$1")


def mask_literals(text: Column | str) -> Column:
    """Drop comments and replace every string literal by ``?``."""
    return F.regexp_replace(strip_comments(text), STRING_LITERAL, "?")


def sql_fingerprint(text: Column | str) -> Column:
    """Statement text with literals, markers, numbers, case and spacing normalised.

    Literals, ``:name`` markers and bare numbers become ``?``; comments are
    dropped; a list of only markers becomes ``(?)``; the text is lower-cased,
    white space runs become one space, and the trimmed result loses a final
    ``;`` (and the space before it, so spacing never splits a fingerprint).
    """
    t = mask_literals(text)
    t = F.regexp_replace(t, NAMED_MARKER, "?")
    t = F.regexp_replace(t, BARE_NUMBER, "?")
    t = F.regexp_replace(t, MARKER_LIST, "(?)")
    t = F.lower(t)
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"(?U)^\s+|\s+\z", "")
    return F.regexp_replace(t, r" ?;\z", "")


def referenced_tables(text: Column | str) -> Column:
    """Distinct lower-cased ``schema.table`` names the statement refers to."""
    names = F.regexp_extract_all(mask_literals(text), F.lit(TABLE_REFERENCE), 1)
    return F.array_distinct(F.transform(names, lambda n: F.lower(n)))


def write_target(text: Column | str, statement_type: Column | str) -> Column:
    """The table an INSERT, MERGE (after INTO) or CREATE (after TABLE) writes."""
    clean = mask_literals(text)
    kind = F.upper(_col(statement_type))
    into = F.regexp_extract(clean, WRITE_TARGET_INTO, 1)
    table = F.regexp_extract(clean, WRITE_TARGET_TABLE, 1)
    target = F.when(kind.isin("INSERT", "MERGE"), into).when(kind == "CREATE", table)
    return F.lower(F.when(target != "", target))
