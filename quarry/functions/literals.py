"""Python-literal list cells read as typed records, without evaluating them.

Film extracts store nested lists as the text of a Python literal, for example
``[{'id': 501, 'name': 'Drama'}, {'name': "O'Neil", 'profile_path': None}]``.
The text is rewritten into JSON inside the JVM with regular expressions and parsed by
``from_json``; nothing in a cell is ever executed. A NULL, truncated or otherwise
malformed cell, or one that is not a list, parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# One quoted Python string (single or double quotes, backslash escapes), matched
# possessively so the scan never backtracks into a string.
_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""

# Text outside strings up to the next bare keyword, anchored at the previous match so
# every replacement starts outside a string. Runs of characters that cannot start a
# string or a keyword are consumed in one possessive step.
_OUTSIDE = r"\G((?:[^\"'NTF]++|" + _QUOTED + r"|(?!None|True|False)[NTF])*+)"

# Python keyword constants. They are rewritten in one pass into JSON strings that start
# with the control character U+0001, and values so marked become NULL after parsing. A
# real text value starting with U+0001 (written \x01 in a cell) would read as NULL too.
_KEYWORD = "(None|True|False)"
_MARK = "\u0001"

# An escape preceded by an even run of backslashes (so it is a real escape):
# \xNN becomes \u00NN and \' becomes ', both valid JSON escapes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"
_QUOTE_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\'"
# \UNNNNNNNN is \uNNNN for the first 65,536 code points; others have no single JSON escape.
_SHORT_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\U0000([0-9a-fA-F]{4})"
_LONG_ESCAPE = r"(?<=(?<!\\)(?:\\\\){0,8})\\U(?=00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4})"


def _list_of_dicts(depth: int = 3) -> str:
    """Pattern of a whole Python list of dicts whose values nest up to ``depth`` containers.

    Every repetition is possessive, so a match is one pass without backtracking.
    """
    gap = r"[ \t\r\n\f]*+"
    number = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][-+]?+[0-9]++)?+"
    plain = rf"(?:(?:{_QUOTED}{gap})++|(?:{number}|None|True|False){gap})"

    def several(item: str) -> str:
        return f"(?:{item}(?:,{gap}{item})*+(?:,{gap})?+)?+"

    def dict_of(value: str) -> str:
        return rf"\{{{gap}{several(f'{plain}:{gap}{value}')}\}}{gap}"

    value = plain
    for _ in range(depth - 1):
        value = rf"(?:{plain}|\[{gap}{several(value)}\]{gap}|\({gap}{several(value)}\){gap}|{dict_of(value)})"
    return rf"\A{gap}\[{gap}{several(dict_of(value))}\]{gap}\z"


_VALID = _list_of_dicts()

# What Python allows outside strings and JSON doesn't: the pattern of the text up to its next
# place, and what replaces that.
_REWRITES = [
    # A comma before a closing bracket.
    (rf"\G((?:[^\"',]++|{_QUOTED}|,(?!\s*+[\]}})]))*+),", "$1"),
    # Tuples become lists.
    (rf"\G((?:[^\"'(]++|{_QUOTED})*+)\(", "$1["),
    (rf"\G((?:[^\"')]++|{_QUOTED})*+)\)", "$1]"),
    # Strings side by side are one string; a second pass joins those that the first has joined.
    *2 * [(rf"\G((?:[^\"']++|{_QUOTED}(?!\s*+[\"']))*+)([\"'])((?:(?!\2)[^\\]|\\.)*+)\2\s*+([\"'])((?:(?!\2|\4)[^\\]|\\.)*+)\4",
           "$1$2$3$5$2")],
]

# Quick test of whether a cell may hold any of that, or an escape: a backslash, a round bracket,
# a comma before a closing one, or two quotes with nothing but space between. It looks further
# only at these few characters.
_UNLIKE_JSON = r"[\\(,\"'](?:(?<=[\\(])|(?<=,)\s*+[\]}]|(?<=[\"'])\s*+[\"'])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _long_characters(text: Column) -> Column:
    """Text with each \\UNNNNNNNN beyond the first 65,536 code points as the character itself."""
    parts = F.split(text, _LONG_ESCAPE)
    spelled = F.transform(parts, lambda part, k: F.when(k == 0, part).otherwise(
        F.concat(F.decode(F.unhex(F.substring(part, 1, 8)), "UTF-32"), part.substr(F.lit(9), F.length(part)))))
    return F.array_join(spelled, "")


def literal_to_json(c) -> Column:
    """Rewrite the text of a Python literal into JSON text (strings keep their quotes).

    Rewrites of escapes, tuples, trailing commas and adjacent strings run only on cells that
    may hold them, so most cells pay for a single rewriting pass: the one that marks keyword
    constants.
    """
    text = _col(c)
    changed = F.regexp_replace(text, _HEX_ESCAPE, r"$1\\u00$2")
    changed = F.regexp_replace(changed, _QUOTE_ESCAPE, r"$1\\u0027")
    changed = _long_characters(F.regexp_replace(changed, _SHORT_ESCAPE, r"$1\\u$2"))
    for place, new in _REWRITES:
        changed = F.regexp_replace(changed, place, new)
    # One test and one chain: each further condition would repeat all expressions before it.
    text = F.when(text.rlike(_UNLIKE_JSON), changed).otherwise(text)
    return F.regexp_replace(text, _OUTSIDE + _KEYWORD, '$1"\\\\u0001$2"')


def _unmark(value: Column, truth: bool = False) -> Column:
    """The value, or NULL for a marked keyword constant; with ``truth``, true and false as text."""
    return F.when(~value.startswith(_MARK), value).when(
        F.lit(truth) & value.isin(f"{_MARK}True", f"{_MARK}False"), F.lower(F.substring(value, 2, 5)))


def record_schema(*fields: str) -> ArrayType:
    """Array of records holding the named text fields (other keys are ignored)."""
    return ArrayType(StructType([StructField(f, StringType(), True) for f in fields]))


def parse_literal_list(c, *fields: str, truths: tuple[str, ...] = ()) -> Column:
    """Parse a Python-literal list of dicts into ``array<struct<fields...>>``, all as text.

    NULL for NULL text, for text that is not a list, and for malformed text. True and False
    become ``true`` and ``false`` in the fields named in ``truths``, and NULL elsewhere.
    """
    text = _col(c)
    fields = fields or ("name",)
    parsed = F.from_json(literal_to_json(text), record_schema(*fields),
                         {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true", "mode": "PERMISSIVE"})
    cleaned = F.transform(parsed, lambda r: F.struct(*[_unmark(r[f], f in truths).alias(f) for f in fields]))
    return F.when(text.rlike(_VALID), cleaned)


def sorted_field_text(records, field: str) -> Column:
    """One field of every record, sorted by code point and joined with ',' (no spaces).

    Records lacking the field are skipped and duplicates stay. NULL for a NULL or empty
    list of records. Pass a column that holds parsed records, so the parse runs once.
    """
    recs = _col(records)
    values = F.filter(F.transform(recs, lambda r: r[field]), lambda v: v.isNotNull())
    return F.when(F.size(recs) > 0, F.array_join(F.array_sort(values), ","))


def split_tokens(text) -> Column:
    """Tokens of comma-joined text, untrimmed; an empty array for NULL text."""
    return F.when(_col(text).isNull(), F.array().cast("array<string>")).otherwise(F.split(_col(text), ",", -1))


def first_record_field(records, field: str) -> Column:
    """A field of the first record in source order; NULL for an empty or NULL list."""
    return F.get(_col(records), 0)[field]
