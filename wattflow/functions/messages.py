"""Decoding topic messages.

A topic value is UTF-8 JSON.  It is decoded once with ``from_json`` against the
declared reading fields; Spark's permissive parser already gives the wanted
field-by-field behaviour:

* a NULL, empty, non-JSON, cut-off, non-object or ``null`` value gives NULL fields;
* an int field holding anything but a 32-bit JSON integer is NULL, others survive;
* a map holding any value other than null or a 32-bit integer is NULL as a whole;
* names and map keys match exactly (case matters); undeclared fields are dropped;
* a string field holding a JSON number keeps its text.

Three cases need help: bytes that are not valid UTF-8 are turned into NULL before
parsing, a repeated map key keeps its first value, and a text field holding a
fraction gets the number's own text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattflow import schemas as S
from wattflow.functions.checks import int_text
from wattflow.functions.members import written_number


def message_text(value="value") -> Column:
    """The message value as text; NULL when the bytes are not valid UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def first_key_wins(m: Column) -> Column:
    """The map with each repeated key reduced to its first value."""
    keys = F.array_distinct(F.map_keys(m))
    deduped = F.map_from_arrays(keys, F.transform(keys, lambda k: m[k]))
    return F.when(F.size(keys) == F.size(m), m).otherwise(deduped)


#: A field that only the element behind the message has.
END = "end of message"


def json_object(text: Column, schema: T.StructType) -> Column:
    """A text read as the first of two objects in an array, the second being a marker.

    The parser stops at the end of a value, or of an array, and ignores what
    follows.  Only if the text is exactly one JSON object does the marker come
    right behind it, so trailing text, brackets, a second value and a record that
    breaks off all show.
    """
    marked = T.StructType([*schema.fields, T.StructField(END, T.BooleanType())])
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), T.ArrayType(marked),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def only_object(read: Column) -> Column:
    """The object of a text read by :func:`json_object`; NULL for anything else."""
    whole = (F.size(read) == 2) & F.get(read, F.lit(1)).getField(END)
    return F.when(whole, F.get(read, F.lit(0)))


def decode(text: Column, schema: T.StructType) -> Column:
    """A message text decoded into a struct of ``schema``; NULL when the text is not one JSON object."""
    return only_object(json_object(text, schema))


def with_decoded(df: DataFrame, keep, text: str, schema: T.StructType, out: str = "_m") -> DataFrame:
    """``df`` with column ``out``: the ``text`` column decoded as :func:`decode` does.

    The parse gets its own projection, so the plan holds exactly one
    ``from_json`` per message.
    """
    x = df.select(*keep, text, json_object(F.col(text), schema).alias("_raw"))
    return x.select(*keep, text, only_object(F.col("_raw")).alias(out))


def parsed(value="value", fields=None) -> Column:
    """The message decoded into a struct of the named declared fields."""
    return decode(message_text(value), S.message_schema(fields))


TEXT_FIELDS = {n for n, t in S.MESSAGE_FIELDS if isinstance(t, T.StringType)}
_RENDERED_FLOAT = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"


def number_as_sent(field: str, decoded: Column, text: Column) -> Column:
    """A text field's value, with a JSON number kept exactly as written in the message.

    The parser re-renders a float held by a text field (``1.50`` becomes
    ``1.5``, ``1e7`` becomes ``1.0E7``); only then is the number's own text
    taken from the message.
    """
    number = F.nullif(written_number(text, field), F.lit(""))
    return F.when(decoded.rlike(_RENDERED_FLOAT), F.coalesce(number, decoded)).otherwise(decoded)


def message_fields(struct: Column, fields=None, text: Column | None = None) -> list[Column]:
    """Typed message fields taken from a parsed struct, under their message names.

    zoneid becomes an int from a JSON integer or a quoted decimal integer,
    maps keep the first value of a repeated key, and given the message
    ``text`` a number held by a text field keeps its written form.
    """
    names = fields if fields is not None else S.MESSAGE_FIELD_NAMES
    out = []
    for name in names:
        c = struct.getField(name)
        if name == "zoneid":
            c = int_text(c)
        elif name.endswith("Breakdown"):
            c = first_key_wins(c)
        elif name in TEXT_FIELDS and text is not None:
            c = number_as_sent(name, c, text)
        out.append(c.alias(name))
    return out


def decoded_once(df: DataFrame, keep, columns: list[Column]) -> DataFrame:
    """Select ``keep`` and ``columns`` so that each message is decoded exactly once.

    The columns are emitted through a one-row ``inline`` generator.  A later
    filter on a decoded field (``zone IS NOT NULL``) then stays above the decode;
    otherwise the optimizer pushes it down to the scan by substituting the
    ``from_json`` into the filter, which parses the message again per field.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_messages(topic: DataFrame, keep=tuple(S.TOPIC_POSITION), fields=None) -> DataFrame:
    """One row per record: the kept topic columns, then the declared message fields."""
    x = topic.select(*keep, message_text("value").alias("_t"))
    x = with_decoded(x, keep, "_t", S.message_schema(fields))
    return decoded_once(x, keep, message_fields(F.col("_m"), fields, F.col("_t")))


def legacy_zoneid(value="value") -> Column:
    """zoneid parsed strictly as a JSON integer, so that a quoted id is NULL."""
    schema = T.StructType([T.StructField("zoneid", T.IntegerType())])
    return decode(message_text(value), schema).getField("zoneid")
