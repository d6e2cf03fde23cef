"""Parsing of vendor text and title case, as Spark SQL text.

The cleaning of a whole table needs hundreds of function calls per query. Written as SQL
text, an expression is built in Python and handed to Spark once per output column with
``F.expr``. No value raises an error, and none is shifted by a time zone.
"""

from __future__ import annotations

from deskmetrics.functions.text import WHITE_SPACE

# A word starts after any character that is not a cased letter. ``initcap`` starts
# words only after a space, so a mark and a space are put after every such character,
# ``initcap`` runs, and the inserted pairs are taken out again. The mark U+FFFF is a
# noncharacter, never present in interchanged text. Labels of ASCII letters and spaces
# alone, the common case, need no more than ``initcap``.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_ASCII_WORDS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ "
_MARK = "\uffff "

# Accepted timestamps, after trimming: Y-M-D, M/D/Y or Y/M/D with a four-digit year and
# one- or two-digit month and day, optionally followed by one space and H:mm or H:mm:ss.
TIMESTAMP_FORMS = (
    r"^(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{4}/\d{1,2}/\d{1,2})"
    r"( \d{1,2}:\d{2}(:\d{2})?)?$"
)
# A plain decimal number: optional sign, digits with an optional point and fraction (at
# least one digit), optional exponent. A cast alone would also accept ``24d`` or ``NaN``.
DECIMAL_FORM = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal holding ``text`` exactly (non-ASCII as \\u escapes)."""
    out = []
    for ch in text:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


_WHITE_SPACE = literal(WHITE_SPACE)


def strip_sql(e: str) -> str:
    return f"btrim({e}, {_WHITE_SPACE})"


def title_sql(e: str) -> str:
    marked = f"regexp_replace({e}, {literal(f'([^{_CASED}])')}, {literal('$1' + _MARK)})"
    general = f"replace(initcap({marked}), {literal(_MARK)}, '')"
    return f"CASE WHEN translate({e}, {literal(_ASCII_WORDS)}, '') = '' THEN initcap({e}) ELSE {general} END"


def label_sql(name: str) -> str:
    return title_sql(strip_sql(ident(name)))


def digits_sql(stripped: str) -> str:
    return f"regexp_extract_all({stripped}, {literal(r'(\d+)')}, 1)"


def timestamp_sql(stripped: str, digits: str) -> str:
    def num(index: str) -> str:
        return f"try_cast(try_element_at({digits}, {index}) AS INT)"

    year_first = f"(length(try_element_at({digits}, 1)) = 4)"
    year = num(f"IF({year_first}, 1, 3)")
    month = num(f"IF({year_first}, 2, 1)")
    day = num(f"IF({year_first}, 3, 2)")
    hour, minute, second = (f"coalesce({num(str(i))}, 0)" for i in (4, 5, 6))
    ok = f"{stripped} RLIKE {literal(TIMESTAMP_FORMS)} AND {hour} <= 23 AND {minute} <= 59 AND {second} <= 59"
    return f"CASE WHEN {ok} THEN try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second}) END"


def decimal_sql(stripped: str) -> str:
    value = f"try_cast({stripped} AS DOUBLE)"
    return (
        f"CASE WHEN {stripped} RLIKE {literal(DECIMAL_FORM)} AND NOT isnan({value}) "
        f"AND abs({value}) != double('inf') THEN {value} END"
    )
