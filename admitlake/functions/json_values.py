"""JSON text, read strictly and without loss.

Spark's own parsers limit the size of a value, refuse an object that names a key
twice, or write numbers anew.  Here a value may be as long as its text, the last of
repeated keys counts, and a number keeps the digits it was written with.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class _Number(str):
    """A number as it stands in the text."""


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_refuse)


def read_value(text: str | None) -> object:
    """The value of a text that holds exactly one; ``ValueError`` for any other text."""
    try:
        return _DECODER.decode(text or "")
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def _json(value: object) -> str:
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def as_text(value: object) -> str | None:
    """A string as it is, null as null, any other value as its JSON text.

    Half of a surrogate pair, which no UTF-8 text can hold, becomes U+FFFD.
    """
    if value is None:
        return None
    text = str(value) if isinstance(value, str) else _json(value)
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def object_fields(text: Column, keys: Sequence[tuple[str, str]]) -> Column:
    """Struct of one text per (name, JSON key) pair, and ``is_object``: whether the
    text is exactly one JSON object.  If it is not, the texts are null."""
    names = [name for name, _ in keys]

    def fields(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            try:
                value = read_value(one)
            except ValueError:
                value = None
            found = isinstance(value, dict)
            rows.append((found, *[as_text(value.get(key)) if found else None for _, key in keys]))
        return pd.DataFrame(rows, columns=["is_object", *names])

    return F.pandas_udf(fields, "is_object boolean, " + ", ".join(f"`{name}` string" for name in names))(text)


def to_json_object(keys: list[tuple[str, str]]) -> Column:
    """JSON object text of the columns, under their JSON keys, nulls written."""
    st = F.struct(*[F.col(col).alias(key) for col, key in keys])
    return F.to_json(st, {"ignoreNullFields": "false"})
