"""The members of a JSON object as they are written: names and raw values, in order.

A parser re-renders numbers (``1.50`` becomes ``1.5``) and drops repeated names.  Where
the text itself matters, it is cut into tokens instead, and a running depth tells which
commas separate the members of the outermost object.  The text must be one valid JSON
object.  This costs several times a parse, so it is meant for the few texts that need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space, then a string, a structural character or a number or word.
TOKEN = r'[ \t\n\r]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^ \t\n\r\[\]{},:"]++)'
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A string, which stays, or an object or array without others inside.
INNERMOST = rf'({_STRING})|[{{\[](?:[^{{}}\[\]"]++|{_STRING})*+[}}\]]'
NESTED = 4
_STATE = "struct<depth:int,at:int,cuts:array<int>>"


def _cuts(tokens: Column) -> Column:
    """Positions of the tokens around the members: the first bracket, commas between members, the last bracket."""
    def step(state: Column, token: Column) -> Column:
        mark = F.right(token, F.lit(1))
        opens, closes = mark.isin("{", "["), mark.isin("}", "]")
        depth = state["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        cut = ((state["depth"] == 0) & opens) | ((state["depth"] == 1) & ((mark == ",") | closes))
        at = state["at"] + 1
        return F.struct(depth.alias("depth"), at.alias("at"),
                        F.when(cut, F.array_append(state["cuts"], at)).otherwise(state["cuts"]).alias("cuts")).cast(_STATE)

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("at"), F.array().cast("array<int>").alias("cuts")).cast(_STATE)
    return F.aggregate(tokens, start, step, lambda state: state["cuts"])


def members(text: Column) -> Column:
    """array<struct<name, value, written>>: unescaped name, raw value, and the whole member as written."""
    def parts(tokens: Column) -> Column:
        def between(cuts: Column) -> Column:
            return F.transform(cuts, lambda cut, i: F.slice(tokens, cut + 1, F.coalesce(F.get(cuts, i + 1) - cut - 1, F.lit(0))))

        return F.flatten(F.transform(F.array(_cuts(tokens)), between))

    def member(part: Column) -> Column:
        name = F.get_json_object(F.concat(F.lit('{"name":'), F.get(part, F.lit(0)), F.lit("}")), "$.name")
        value = F.array_join(F.slice(part, F.lit(3), F.size(part)), "")
        return F.struct(name.alias("name"), F.trim(value, F.lit(" \t\n\r")).alias("value"), F.array_join(part, "").alias("written"))

    # Arrays of one element name the tokens and the cuts, so that each is worked out once.
    found = F.flatten(F.transform(F.array(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))), parts))
    return F.transform(F.filter(found, lambda part: F.size(part) > 0), member)


def written_number(text: Column, name: str) -> Column:
    """The number that the outermost object's last member of that name holds, as written; '' without one.

    A short expression for queries that take many fields, where long ones take
    seconds to plan.  Values nested NESTED levels deep or less are cleared away
    first; a name written with escapes is not found.
    """
    flat = F.regexp_replace(text, "^[ \\t\\n\\r]*\\{", "")
    for _ in range(NESTED):
        flat = F.regexp_replace(flat, INNERMOST, "$1")
    return F.regexp_extract(flat, f'(?s)(?:.*,)?[ \\t\\n\\r]*"{name}"[ \\t\\n\\r]*:[ \\t\\n\\r]*(-?[0-9][0-9.eE+-]*)', 1)


def without_members(text: Column, names: list[str]) -> Column:
    """The object without the members of these names; all others stay as written."""
    kept = F.filter(members(text), lambda m: ~m["name"].isin(*names))
    return F.concat(F.lit("{"), F.array_join(F.transform(kept, lambda m: m["written"]), ","), F.lit("}"))
