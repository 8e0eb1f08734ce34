"""Members of JSON objects with their values as they are spelled.

Spark's JSON functions spell numbers anew (``1.50`` becomes ``1.5``), stop reading after the
first value, and can't tell an object's own keys from nested ones by pattern.  Amounts and
identifiers must not change on their way in, so one strict parser reads each text once, in
Arrow batches.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, MapType, StringType, StructType


class _Number(str):
    """A number's text."""


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _spell(value) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{_spell(k)}:{_spell(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_spell, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """The text with half a surrogate pair, which UTF-8 can't hold, replaced."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def members(text: str | None) -> dict[str, dict] | None:
    """``value`` and ``quoted`` of each key of a JSON object; None for anything else."""
    try:
        found = json.loads(text or "", parse_int=_Number, parse_float=_Number, parse_constant=_refuse)
        if not isinstance(found, dict):
            return None
        out = {}
        for name, value in found.items():
            quoted = isinstance(value, str) and not isinstance(value, _Number)
            shown = None if value is None else _storable(value if quoted else _spell(value))
            out[_storable(name)] = {"value": shown, "quoted": quoted}
        return out
    except (ValueError, RecursionError):
        return None


_TYPE = pa.map_(pa.string(), pa.struct({"value": pa.string(), "quoted": pa.bool_()}))
_MEMBER = StructType().add("value", StringType()).add("quoted", BooleanType())


@F.arrow_udf(MapType(StringType(), _MEMBER))
def _json_members(texts: pa.Array) -> pa.Array:
    found = (members(t) for t in texts.to_pylist())
    return pa.array([None if m is None else list(m.items()) for m in found], _TYPE)


# Each text is parsed once: Spark may repeat a deterministic function in the filters that it derives.
json_members = _json_members.asNondeterministic()
"""Column function: the keys of a JSON object with their values as text.

``value`` is a string without its quotes; a number, boolean, array or object in its JSON
spelling without spaces; NULL for ``null``.  ``quoted`` tells whether it was a string.  The
result is NULL unless the text is one valid JSON object and nothing else.  Of repeated keys the
last counts.
"""
