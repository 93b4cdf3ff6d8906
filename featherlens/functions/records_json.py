"""Stored feature payloads: per-image JSON arrays of records, parsed and written on the JVM.

A payload yields records only when it is a JSON array (NaN allowed, single quotes not); each object
element is one record and other elements are skipped. Null, blank, malformed, truncated,
Python-literal and bare-object payloads yield nothing. Two parses of the same text run side by side:
one as `array<string>` keeps every element's text in its written key order, one as `array<variant>`
tells objects from strings, numbers and nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Every field a stored record may carry, with its type.
RECORD_FIELDS: tuple[tuple[str, str], ...] = (
    ("image_path", "string"),
    ("detection_id", "int"),
    ("label", "string"),
    ("conf", "double"),
    ("bbox", "array<int>"),
    ("crop_path", "string"),
    ("status", "string"),
    ("r_mean", "double"),
    ("g_mean", "double"),
    ("b_mean", "double"),
    ("r_std", "double"),
    ("g_std", "double"),
    ("b_std", "double"),
    ("h_mean", "double"),
    ("s_mean", "double"),
    ("v_mean", "double"),
    ("emotions", "map<string,double>"),
    ("dominant_emotion", "string"),
    ("fer_error", "boolean"),
    ("yolo_error", "string"),
    ("ocr_text", "string"),
    ("ocr_global_text", "string"),
    ("embedding", "array<float>"),
    ("error", "string"),
    ("stage_a_error", "string"),
)
RECORD_DDL = ", ".join(f"{n} {t}" for n, t in RECORD_FIELDS)
RECORD_FIELD_NAMES = tuple(n for n, _ in RECORD_FIELDS)

_ARRAY_START = r"^[ \t\n\r]*\["
_OBJECT_PROBE = "struct<__probe:int>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_array(payload="payload") -> Column:
    """True when the payload parses as a JSON array (never null)."""
    p = _col(payload)
    parsed = F.from_json(p, "array<variant>", JSON_OPTIONS)
    return F.coalesce(p.rlike(_ARRAY_START) & parsed.isNotNull(), F.lit(False))


def payload_elements(payload="payload") -> Column:
    """array<struct<raw: string, var: variant>> of the payload's elements, null unless it is a JSON array."""
    p = _col(payload)
    raw = F.from_json(p, "array<string>", JSON_OPTIONS)
    var = F.from_json(p, "array<variant>", JSON_OPTIONS)
    zipped = F.arrays_zip(raw.alias("raw"), var.alias("var"))
    return F.when(p.rlike(_ARRAY_START) & var.isNotNull(), zipped)


def is_object_element(e: Column) -> Column:
    return F.try_variant_get(e["var"], "$", _OBJECT_PROBE).isNotNull()


def object_texts(elements: Column) -> Column:
    """JSON texts of the object elements, in payload order (null stays null)."""
    return F.transform(F.filter(elements, is_object_element), lambda e: e["raw"])


def parse_record(text: Column) -> Column:
    """Typed record struct of one object's JSON text; absent keys are null, NaN stays NaN."""
    return F.from_json(text, RECORD_DDL, JSON_OPTIONS)


def record_as_map(text: Column) -> Column:
    """A record as map<string,string>: strings as they are, other values as JSON text, null as null."""
    return F.from_json(text, "map<string,string>", JSON_OPTIONS)


def records_to_json(texts: Column) -> Column:
    """Object texts written back as one JSON array."""
    return F.concat(F.lit("["), F.array_join(texts, ","), F.lit("]"))
