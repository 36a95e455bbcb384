"""Taking a person's name out of tables and of the JSON texts that hold their images.

JSON is changed in place, as text: only the name's own value is written anew, so spacing,
escapes and the order of fields stay as they were everywhere else.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON_FIELDS = ("sales_agent", "manager")
_SHORT = {'"': r"\"", "\\": r"\\", "/": r"\/", "\b": r"\b", "\f": r"\f", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def _spellings(character: str) -> set[str]:
    """All ways to write a character in a JSON string."""
    units = character.encode("utf-16-be").hex()
    escaped = "".join(r"\u" + units[k:k + 4] for k in range(0, len(units), 4))
    itself = set() if character in '"\\' else {character}
    return itself | {escaped, escaped.upper().replace("U", "u")} | ({_SHORT[character]} if character in _SHORT else set())


def written(text: str, depth: int) -> str:
    """A regular expression for ``text`` as JSON strings nested ``depth`` deep may hold it."""
    if depth == 0:
        return "".join(rf"\x{{{ord(c):x}}}" for c in text)
    return "".join("(?:" + "|".join(written(s, depth - 1) for s in sorted(_spellings(c))) + ")" for c in text)


def renamed_in_json(text: str | Column, name: str, alias: str, depth: int = 0, fields: Iterable[str] = PERSON_FIELDS) -> Column:
    """JSON text in which every one of ``fields`` whose value is ``name`` has the value ``alias``.
    The objects with these fields stand in the text itself, or in strings nested ``depth`` deep.
    ``alias`` has only characters that JSON does not escape."""
    quote, space = written('"', depth), r"(?:\s|\\+[nrt])*"
    field = f"{quote}(?:{'|'.join(fields)}){quote}{space}:{space}{quote}"
    return F.regexp_replace(text, F.lit(f"({field}){written(name, depth + 1)}({quote})"), F.lit(f"$1{alias}$2"))


def renamed(df: DataFrame, name: str, alias: str, fields: Iterable[str] = PERSON_FIELDS) -> DataFrame:
    """``df`` with ``alias`` wherever one of its ``fields`` is exactly ``name``."""
    return df.withColumns({c: F.when(F.col(c) == name, alias).otherwise(F.col(c)) for c in fields if c in df.columns})
