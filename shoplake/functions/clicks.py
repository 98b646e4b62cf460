"""Decoding, parsing and encoding of click messages.

A message value is UTF-8 JSON with five fields: eventid, userid, url,
timestamp (event time) and action.  Broken payloads are expected (cut off,
not JSON, invalid UTF-8), so every function here yields NULLs instead of
raising.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five payload fields, all read as text.
PAYLOAD_FIELDS = ["eventid", "userid", "url", "timestamp", "action"]
PAYLOAD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in PAYLOAD_FIELDS])

# Event time: date, 'T' or a space, time, up to 6 fraction digits, optional Z or offset.
EVENT_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# A JSON string as the standard has it: double quotes, no raw control characters.
STRICT_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'
# A payload field with a number for its value; inside of a string, its name would have escaped quotes.
NUMBER_FIELD = r'("(?:' + "|".join(PAYLOAD_FIELDS) + r')"[ \t\r\n]*+:[ \t\r\n]*+)(-?[0-9][0-9.eE+\-]*+)'
# An object of short strings without escapes, as producers send it; text of this form is always valid JSON.
_PLAIN_STRING = r'[ \t\r\n]*+"[^"\\\x00-\x1F]{0,1000}+"[ \t\r\n]*+'
_PLAIN_FIELD = f"{_PLAIN_STRING}:{_PLAIN_STRING}"
PLAIN_OBJECT = rf"^[ \t\r\n]*+\{{{_PLAIN_FIELD}(?:,{_PLAIN_FIELD})*+\}}[ \t\r\n]*+\z"
# What may stand outside of strings: white space, punctuation, numbers, true, false and null.
OUTSIDE_STRINGS = r"^[ \t\r\n{}\[\]:,0-9+\-.Eaeflnrstu]*+\z"


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def is_json_object(text: Column, plain: Column | None = None) -> Column:
    """True when ``text``, ignoring surrounding white space, is exactly one JSON object.

    Spark's JSON readers stop after the first complete value and ignore what
    follows it.  Wrapping the text once as the only element of an array and
    once as the only value of an object exposes trailing content: text after
    the object either closes the wrapper early (``]`` in the array, ``}`` in
    the object) or adds an element or key, and no trailing text passes both.
    The readers also allow single quotes and raw control characters in strings;
    such text is left over once all proper strings are taken out.
    Most payloads are plain objects, which one pattern recognises; only the
    others need these checks.  ``plain`` says which are, where that is known.
    """
    plain = text.rlike(PLAIN_OBJECT) if plain is None else plain
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))))
    root_keys = F.json_object_keys(text)
    proper = F.regexp_replace(text, STRICT_STRING, "").rlike(OUTSIDE_STRINGS)
    return F.when(plain, True).otherwise(F.coalesce(
        proper & (as_array == 1) & (as_object == 1) & root_keys.isNotNull(), F.lit(False)))


def top_level_fields(text: Column) -> Column:
    """The fields of a valid JSON object as (field_name, value) entries in the order written.

    Values are texts that still tell their type: strings start with ``~``,
    everything else with the first character of its JSON.  The mark is put
    into every string before parsing, names included, and taken off the names.
    """
    marked = F.regexp_replace(text, STRICT_STRING.replace('"', '"(', 1)[:-1] + ')"', '"~$1"')
    entries = F.map_entries(F.from_json(marked, T.MapType(T.StringType(), T.StringType())))
    return F.transform(entries, lambda e: F.struct(F.substring(e["key"], 2, 2**31 - 1).alias("field_name"), e["value"].alias("value")))


def json_type(value: Column) -> Column:
    """JSON type of a value that :func:`top_level_fields` gave."""
    kinds = {"~": "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean"}
    named = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return F.when(value.isNull(), "null").otherwise(F.coalesce(F.try_element_at(named, F.substring(value, 1, 1)), F.lit("number")))


def parse_event_time(text: Column) -> Column:
    """Event-time text to a timestamp; without a zone it is UTC, with one it is converted."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def _with_quoted_numbers(text: Column, plain: Column) -> Column:
    """The payload with its fields' numbers as strings, which keep the digits that were sent."""
    return F.when(plain, text).otherwise(F.regexp_replace(text, NUMBER_FIELD, '$1"$2"'))


def parse_payload_columns(df, text_column: str, keep: list[str]):
    """Add valid_json and the five parsed fields to ``df`` from its payload text column.

    The pattern of plain objects, then the JSON checks and the field extraction
    are computed in projections of their own, so each payload is matched and
    parsed once per check rather than once per use.
    """
    text, plain = F.col("_payload"), F.col("_plain")
    matched = df.select(*keep, F.col(text_column).alias("_payload"), F.col(text_column).rlike(PLAIN_OBJECT).alias("_plain"))
    checked = matched.select(*keep, is_json_object(text, plain).alias("valid_json"),
                             F.from_json(_with_quoted_numbers(text, plain), PAYLOAD_SCHEMA).alias("_fields"))
    valid = F.col("valid_json")
    fields = F.col("_fields")
    parsed = checked.select(
        *keep, "valid_json",
        F.when(valid, fields["eventid"]).alias("eventid"),
        F.when(valid, fields["userid"]).alias("userid"),
        F.when(valid, fields["url"]).alias("url"),
        F.when(valid, parse_event_time(fields["timestamp"])).alias("event_timestamp"),
        F.when(valid, fields["action"]).alias("action"),
    )
    # Observing a row count here also keeps later filters (on event time, url)
    # above this point: pushed below it, they would re-run the parsing of the
    # payload or of its event time in the filter and again in the projection.
    return parsed.observe(f"parsed_payloads_{uuid.uuid4().hex}", F.count(F.lit(1)).alias("payloads"))


def encode_event(eventid: Column, userid: Column, url: Column, event_timestamp: Column,
                 action: Column) -> Column:
    """One JSON object with the five payload fields; NULLs written as JSON null.

    The event time is written in UTC with all six fraction digits and no zone.
    """
    # Counted from the epoch on a clock without zone, since a session's zone may lack an hour of the day.
    micros = F.unix_micros(event_timestamp)
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    clock = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    ts_text = F.concat(F.substring(clock, 1, 10), F.lit("T"), F.substring(clock, 12, 8), F.lit("."),
                       F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))
    return F.to_json(
        F.struct(eventid.alias("eventid"), userid.alias("userid"), url.alias("url"),
                 ts_text.alias("timestamp"), action.alias("action")),
        {"ignoreNullFields": "false"})
