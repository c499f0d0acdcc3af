"""Strict JSON parsing.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is
wrapped in an array and followed by a sentinel, which parses as the second element only if the
input is exactly one well-formed value. The sentinel's field name is random, so input cannot
spoof it.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:12]}"
_OPEN = f'{{"{_SENTINEL_FIELD}":['
_CLOSE = f',{{"{_SENTINEL_FIELD}":true}}]}}'
_TOKEN = r""""(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^"\[\]{},:\s]++"""


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _envelope_type(fields: str) -> str:
    return f"{_SENTINEL_FIELD} array<struct<{fields}{', ' if fields else ''}{_SENTINEL_FIELD}: boolean>>"


def parse_strict(text: Column, fields: str = "") -> Column:
    """Parse ``text`` into a struct; null unless it is one object matching the ``fields`` schema."""
    envelope = F.from_json(
        F.concat(F.lit(_OPEN), text, F.lit(_CLOSE)),
        f"{_envelope_type(fields)}, rejected string",
        _STRICT_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        has_sentinel = F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        return F.when(
            has_sentinel & parsed["rejected"].isNull(),
            F.get(parsed[_SENTINEL_FIELD], 0),
        )

    return with_value(envelope, extract_payload)


def object_fields(text: str, fields: str) -> str:
    """Return SQL that parses the JSON column ``text`` into a struct of ``fields``.

    The struct is null unless the input is exactly one JSON object. Unlike in :func:`parse_strict`,
    a type mismatch nulls only the affected field.
    """
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_OPTIONS.items()
    )
    envelope = f"""from_json(
        concat('{_OPEN}', {text}, '{_CLOSE}'), '{_envelope_type(fields)}', map({options}))"""
    payload = f"IF(get(parsed, 1).{_SENTINEL_FIELD}, get(parsed, 0), NULL)"
    return f"transform(array({envelope}.{_SENTINEL_FIELD}), parsed -> {payload})[0]"


def raw_array_items(text: Column, field_name: str) -> Column:
    """Extract the items of the array ``field_name`` in a well-formed object as raw JSON strings.

    Only whitespace between tokens is dropped. This is much slower than Spark's parsers.
    """

    def make_state(
        depth: Column, in_target: Column, item: Column, items: Column
    ) -> Column:
        fields = {"depth": depth, "wanted": in_target, "item": item, "items": items}
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def consume_token(state: Column, token: Column) -> Column:
        depth, in_target, item, items = (
            state[name] for name in ("depth", "wanted", "item", "items")
        )
        name = F.get_json_object(F.concat(F.lit("["), token, F.lit("]")), "$[0]")
        is_item_end = in_target & (depth == 2) & token.isin(",", "]")
        return make_state(
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int"),
            F.when((depth == 1) & token.startswith('"'), name == field_name).otherwise(
                in_target
            ),
            F.when(
                in_target & (depth >= 2) & ~is_item_end, F.concat(item, token)
            ).otherwise(""),
            F.when(is_item_end & (item != ""), F.array_append(items, item))
            .when(in_target & (depth == 1) & (token == ":"), empty_array)
            .otherwise(items),
        )

    empty_array = F.array().cast("array<string>")
    initial_state = make_state(F.lit(0), F.lit(False), F.lit(""), empty_array)
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial_state, consume_token
    )["items"]


def to_variant(value: Column) -> Column:
    """Convert a struct, map or array to a variant, preserving null fields."""
    return F.parse_json(F.to_json(value, KEEP_NULLS))
