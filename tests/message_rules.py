"""A plain-Python statement of the message rules, used to check the Spark decoding row by row."""

from __future__ import annotations

import json
import re

SOURCES = ["nuclear", "geothermal", "biomass", "coal", "solar", "wind", "hydro", "gas", "oil", "unknown"]
INT_FIELDS = ["fossilFreePercentage", "renewablePercentage", "powerConsumptionTotal", "powerProductionTotal",
              "powerImportTotal", "powerExportTotal"]
STR_FIELDS = ["zone", "datetime", "updatedAt", "createdAt", "estimationMethod", "GetDataDateTime", "id"]
MAPS = ["powerConsumptionBreakdown", "powerProductionBreakdown", "powerImportBreakdown", "powerExportBreakdown"]
INT32 = (-(2**31), 2**31 - 1)


class _Pairs(list):
    pass


def _pairs_hook(pairs):
    return _Pairs(pairs)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return v.raw if hasattr(v, "raw") else json.dumps(v)
    return None


def decode(value: bytes | None) -> dict | None:
    """The 19 declared fields of one message, or None when the value is not a JSON object."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_hook, parse_int=_RawInt, parse_float=_RawFloat)
    except ValueError:
        return None
    if not isinstance(obj, _Pairs):
        return None
    fields = {}
    for k, v in obj:
        fields[k] = v  # a repeated top-level field keeps its last value
    out = {}
    for f in STR_FIELDS:
        v = fields.get(f)
        out[f] = _text(v) if not isinstance(v, (list, _Pairs)) else "<nested>"
    for f in INT_FIELDS:
        v = fields.get(f)
        out[f] = int(v) if isinstance(v, _RawInt) and _is_int(int(v)) else None
    v = fields.get("isEstimated")
    out["isEstimated"] = v if isinstance(v, bool) else None
    for f in MAPS:
        v = fields.get(f)
        if not isinstance(v, _Pairs):
            out[f] = None
            continue
        m, ok = {}, True
        for k, x in v:
            if x is None:
                val = None
            elif isinstance(x, _RawInt) and _is_int(int(x)):
                val = int(x)
            else:
                ok = False
                break
            if k not in m:
                m[k] = val
        out[f] = m if ok else None
    z = fields.get("zoneid")
    if isinstance(z, _RawInt):
        out["zoneid"] = int(z) if _is_int(int(z)) else None
    elif isinstance(z, str) and re.fullmatch(r"-?[0-9]+", z) and _is_int(int(z)):
        out["zoneid"] = int(z)
    else:
        out["zoneid"] = None
    return out


class _RawInt(int):
    def __new__(cls, s):
        obj = int.__new__(cls, int(s))
        obj.raw = s
        return obj


class _RawFloat(float):
    def __new__(cls, s):
        obj = float.__new__(cls, float(s))
        obj.raw = s
        return obj


def flat_row(value: bytes | None, fill: bool = True) -> dict:
    """The 28-column archive row of one message."""
    d = decode(value) or {}
    cons = d.get("powerConsumptionBreakdown") or {}
    prod = d.get("powerProductionBreakdown") or {}
    row = {"id": d.get("id"), "zoneid": d.get("zoneid"), "zone": d.get("zone"),
           "getdatadatetime": d.get("GetDataDateTime")}
    for s in SOURCES:
        row[f"cons_{s}"] = cons.get(s)
    for s in SOURCES:
        row[f"prod_{s}"] = prod.get(s)
    for f, c in [("powerConsumptionTotal", "consumption_total"), ("powerProductionTotal", "production_total"),
                 ("powerImportTotal", "import_total"), ("powerExportTotal", "export_total")]:
        row[c] = d.get(f)
    if fill:
        for k, v in row.items():
            if k not in ("id", "zone", "getdatadatetime") and v is None:
                row[k] = 0
    return row
