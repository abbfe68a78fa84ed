"""Column expressions for the export's positional JSON records.

Nested values arrive as JSON text of ``{"v": ...}`` / ``{"f": [...]}``
wrappers with no field names; only positions say what a value is.  Each
record kind is parsed once with ``from_json`` into a typed struct and fields
are read by position with ``get`` (null when the position is missing), so
the work stays inside whole-stage codegen and never calls Python.

Unreadable text (for example truncated JSON) is detected through Spark's
corrupt-record column: ``is_unreadable(parsed)`` is true exactly when the
text is not null and could not be parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_unreadable"
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

# {"v": <text or nested JSON kept as text>}
SLOT = T.StructType([T.StructField("v", T.StringType())])
SLOTS = T.ArrayType(SLOT)

# {"v": {"f": [slot, ...]}} - geo and device records.
RECORD = T.StructType(
    [
        T.StructField("v", T.StructType([T.StructField("f", SLOTS)])),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# {"v": [{"v": {"f": [slot, ...]}}, ...]} - item lists.
RECORD_LIST = T.StructType(
    [
        T.StructField(
            "v",
            T.ArrayType(T.StructType([T.StructField("v", T.StructType([T.StructField("f", SLOTS)]))])),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# Event parameters: {"v": [{"v": {"f": [{"v": key}, {"v": {"f": [value slots]}}]}}, ...]}.
# Slots are read as variants: the key slot holds text and the value slot a
# nested record, and a variant keeps the nested record parsed (binary) so
# its value slots are read without a second JSON pass.
VARIANT_SLOT = T.StructType([T.StructField("v", T.VariantType())])
PARAM_LIST = T.StructType(
    [
        T.StructField(
            "v",
            T.ArrayType(T.StructType([T.StructField("v", T.StructType([T.StructField("f", T.ArrayType(VARIANT_SLOT))]))])),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)
VALUE_SLOT_TEXTS = "array<struct<v:string>>"

# Geo fields by position: 0 city, 1 country.
GEO_CITY, GEO_COUNTRY = 0, 1
# Device fields by position: 0 category, 1 brand.
DEVICE_CATEGORY, DEVICE_BRAND = 0, 1
# Item fields by position: 0 room code, 1 room name, 5 occupancy, 6 check-in,
# 7 check-out, 9 price of the whole stay; a usable item has at least 10 fields.
ITEM_ROOM_CODE, ITEM_ROOM_NAME, ITEM_OCCUPANCY = 0, 1, 5
ITEM_CHECK_IN, ITEM_CHECK_OUT, ITEM_PRICE = 6, 7, 9
ITEM_MIN_FIELDS = 10


def parse_record(text: Column) -> Column:
    """Parse a ``{"v": {"f": [...]}}`` record (geo, device)."""
    return F.from_json(text, RECORD, _OPTIONS)


def parse_record_list(text: Column) -> Column:
    """Parse a ``{"v": [record, ...]}`` list of text fields (items)."""
    return F.from_json(text, RECORD_LIST, _OPTIONS)


def parse_params(text: Column) -> Column:
    """Parse the event parameter list (key slot and nested value record per entry)."""
    return F.from_json(text, PARAM_LIST, _OPTIONS)


def is_unreadable(parsed: Column) -> Column:
    """True when the source text was present but is not valid JSON."""
    return parsed.getField(CORRUPT).isNotNull()


def record_fields(parsed: Column) -> Column:
    """The slot array of a parsed record; null when unreadable or absent."""
    return F.when(~is_unreadable(parsed), parsed.getField("v").getField("f"))


def field(fields: Column, position: int) -> Column:
    """Text of one positional field; null when the position is missing."""
    return F.get(fields, F.lit(position)).getField("v")


def records(parsed: Column) -> Column:
    """Array of the slot arrays of a parsed record list; null when unreadable."""
    return F.when(
        ~is_unreadable(parsed),
        F.transform(parsed.getField("v"), lambda r: r.getField("v").getField("f")),
    )


def first_item_fields(parsed_items: Column) -> Column:
    """Slots of the first item when it is usable (>= 10 fields), else null."""
    first = F.get(records(parsed_items), F.lit(0))
    return F.when(F.size(first) >= ITEM_MIN_FIELDS, first)


def param_entries(parsed_params: Column) -> Column:
    """Parameters as ``array<struct<key, values>>`` in entry order.

    ``parsed_params`` comes from ``parse_params``.  ``values`` lists the
    non-null value slots (string, integer, float, double, all kept as text)
    and is empty when no slot is filled.  Repeated keys are kept;
    ``param_value`` picks the last one.
    """

    def entry(fields: Column) -> Column:
        key = F.try_variant_get(F.get(fields, F.lit(0)).getField("v"), "$", "string")
        slots = F.try_variant_get(F.get(fields, F.lit(1)).getField("v"), "$.f", VALUE_SLOT_TEXTS)
        values = F.filter(F.transform(slots, lambda x: x.getField("v")), lambda v: v.isNotNull())
        return F.struct(key.alias("key"), F.coalesce(values, F.array().cast("array<string>")).alias("values"))

    return F.transform(records(parsed_params), entry)


def param_keys(parsed_params: Column) -> Column:
    """The parameter keys in entry order, repeats kept."""
    return F.transform(
        records(parsed_params), lambda f: F.try_variant_get(F.get(f, F.lit(0)).getField("v"), "$", "string")
    )


def param_values(entries: Column, key: str) -> Column:
    """Filled value slots of the last entry named ``key``; null if absent."""
    matching = F.filter(entries, lambda e: e.getField("key") == F.lit(key))
    return F.try_element_at(matching, F.lit(-1)).getField("values")


def joined_values(values: Column) -> Column:
    """Filled slots joined by ', '; null when no slot is filled."""
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def strip_list_marks(text: Column) -> Column:
    """Remove '[', ']' and single quotes, as left by list-to-text rendering."""
    return F.translate(text, "[]'", "")


def cleaned_param(entries: Column, key: str) -> Column:
    """A parameter as clean text: joined slots with list marks removed."""
    return strip_list_marks(joined_values(param_values(entries, key)))


def raw_param(entries: Column, key: str) -> Column:
    """A parameter as text: joined slots, no further cleaning."""
    return joined_values(param_values(entries, key))
