"""Checking scorer answers against the three-part analysis schema.

An answer must be one JSON object holding ``innovativeness``, ``proactiveness`` and
``risk_taking``, each an object with ``score``, ``reason_description`` and ``present``.
Extra keys are ignored. The checks are lenient in the way a typed model loader is:

* ``score``: an integer 0..10 given as a number without fraction part (7, 7.0), a string
  of such a number ("7", "7.0"), or a boolean (true is 1, false is 0);
* ``reason_description``: any string, the empty string included;
* ``present``: a boolean, the numbers 0 and 1, or one of the words below in any case.

``check_answer`` holds the rules for one answer; ``validate_responses`` applies it to a
column through a Python UDF, a hundred answers at a time. The UDF's
output is a boundary the optimizer does not push filters through, which keeps plans that
filter on ``valid`` small.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# The three dimensions and the column prefix each one gets in the flat result layout.
DIMENSIONS = (("innovativeness", "innov"), ("proactiveness", "proact"), ("risk_taking", "risk"))
FIELDS = ("score", "reason_description", "present")

# Words accepted for a boolean flag, compared after lower-casing.
TRUE_WORDS = ("true", "yes", "on", "y", "t", "1")
FALSE_WORDS = ("false", "no", "off", "n", "f", "0")

VALUE_COLUMNS = tuple(f"{prefix}_{suffix}" for _, prefix in DIMENSIONS
                      for suffix in ("score", "reason", "present"))

_NUMBER_TEXT = re.compile(r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$")
_INVALID = object()

CHECK_SCHEMA = StructType(
    [StructField("valid", BooleanType())]
    + [StructField(c, IntegerType() if c.endswith("_score") else
                   BooleanType() if c.endswith("_present") else StringType()) for c in VALUE_COLUMNS]
    + [StructField("error", StringType()), StructField("error_kind", StringType())])


def _reject_constant(name):
    raise ValueError(f"not a JSON number: {name}")


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _score(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if 0 <= v <= 10 else _INVALID
    if isinstance(v, float):
        return int(v) if math.isfinite(v) and v.is_integer() and 0 <= v <= 10 else _INVALID
    if isinstance(v, str) and _NUMBER_TEXT.match(v):
        x = float(v)
        return int(x) if x.is_integer() and 0 <= x <= 10 else _INVALID
    return _INVALID


def _reason(v):
    """Half of a surrogate pair, as in answers cut off inside an emoji, becomes U+FFFD."""
    return _LONE_SURROGATE.sub("\ufffd", v) if isinstance(v, str) else _INVALID


def _present(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) and v in (0, 1):
        return bool(v)
    if isinstance(v, str):
        word = v.lower()
        if word in TRUE_WORDS:
            return True
        if word in FALSE_WORDS:
            return False
    return _INVALID


_CHECKS = {"score": _score, "reason_description": _reason, "present": _present}
_SHORT = {"score": "score", "reason_description": "reason", "present": "present"}


def check_answer(text: str | None) -> dict:
    """valid, the nine normalized values, error (first failing path) and error_kind."""
    out = {c: None for c in VALUE_COLUMNS}
    try:
        doc = json.loads(text, parse_constant=_reject_constant) if text is not None else None
    except (ValueError, RecursionError):
        doc = None
    if not isinstance(doc, dict):
        return {"valid": False, **out, "error": "response", "error_kind": "not_json"}
    first_error, any_missing = None, False
    for dim, prefix in DIMENSIONS:
        if dim not in doc:
            any_missing = True
            first_error = first_error or dim
            continue
        part = doc[dim]
        if not isinstance(part, dict):
            first_error = first_error or dim
            continue
        for fld in FIELDS:
            if fld not in part:
                any_missing = True
                first_error = first_error or f"{dim}.{fld}"
                continue
            value = _CHECKS[fld](part[fld])
            if value is _INVALID:
                first_error = first_error or f"{dim}.{fld}"
            else:
                out[f"{prefix}_{_SHORT[fld]}"] = value
    if first_error is not None:
        return {"valid": False, **{c: None for c in VALUE_COLUMNS}, "error": first_error,
                "error_kind": "missing_field" if any_missing else "bad_value"}
    return {"valid": True, **out, "error": None, "error_kind": None}


@F.udf(CHECK_SCHEMA, useArrow=False)
def _check_answer(text: str | None) -> dict:
    """Answers reach Python a hundred at a time this way, where an Arrow batch holds thousands."""
    return check_answer(text)


def validate_responses(df: DataFrame, response: str = "response") -> DataFrame:
    """``df`` plus ``valid``, the nine normalized values, ``error`` and ``error_kind``.

    ``error`` names the first failing path (``response`` when the text is not one JSON
    object); ``error_kind`` is ``not_json``, ``missing_field`` (some required key is
    absent) or ``bad_value``. Values are all null unless the answer is valid.
    """
    keep = [F.col(c) for c in df.columns]
    checked = df.select(*keep, _check_answer(F.col(response)).alias("_v"))
    return checked.select(*keep, "_v.valid", *[f"_v.{c}" for c in VALUE_COLUMNS], "_v.error", "_v.error_kind")
