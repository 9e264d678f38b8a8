"""Type-checked accessors for JSON with an unknown schema.

Documents are parsed into VARIANT values, which preserve whether `12` was a number or a string.
Every accessor returns null on a type mismatch instead of coercing the value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_keys(df: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys at any depth, keeping the last value, and return `df` unchanged.

    Spark rejects such documents by default and only exposes the option as a session config.
    It is left enabled because Spark reads it again when the DataFrame is evaluated.
    """
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether the string is a single JSON value with no trailing content.

    Spark's parsers stop after the first value, so the input is wrapped in an array and followed
    by a sentinel it cannot contain: its own hash. The sentinel is the second element only if the
    input is exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), as_column(text), F.lit(',"'), sentinel, F.lit('"]'))
    return F.get_json_object(wrapped, "$[1]").eqNullSafe(sentinel)


def parse_json_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse with `from_json`, rejecting the invalid JSON that Spark accepts by default."""
    return F.from_json(
        F.when(is_single_json_value(text), as_column(text)),
        data_type,
        _STRICT_JSON_OPTIONS,
    )


def parse_variant(text: ColumnOrName) -> Column:
    """Parse a JSON string into a VARIANT, or return null if it is invalid."""
    return parse_json_as(text, "variant")


def parse_variant_map(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of VARIANTs, keeping duplicate keys. Other input gives null."""
    return parse_json_as(text, "map<string,variant>")


def deduplicate_map_keys(variant_map: ColumnOrName) -> Column:
    """Keep only the last value for each key in a map from `parse_variant_map`."""
    keys = F.map_keys(variant_map)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.coalesce(
        F.when(
            has_duplicates,
            F.map_from_entries(
                F.filter(F.map_entries(variant_map), is_last_occurrence)
            ),
        ),
        variant_map,
    )


def json_at(document: ColumnOrName, path: str) -> Column:
    """Return the VARIANT at a path such as `$.price.current`, or null if it is missing."""
    return F.try_variant_get(document, path, "variant")


def _get_typed_value(
    document: ColumnOrName, path: str, allowed_types: tuple[str, ...], data_type: str
) -> Column:
    value = document if path == "$" else json_at(document, path)
    variant_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        variant_type.isin(*allowed_types), F.try_variant_get(document, path, data_type)
    )


def json_text(document: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON string at the path."""
    return _get_typed_value(document, path, ("STRING",), "string")


def json_integer(document: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON number at the path if it is written without a fraction or exponent."""
    return _get_typed_value(document, path, ("BIGINT",), "bigint")


def json_number(document: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON number at the path as a double."""
    return _get_typed_value(document, path, ("BIGINT", "DECIMAL", "DOUBLE"), "double")


def json_object(document: ColumnOrName, path: str = "$") -> Column:
    """Return the JSON object at the path as a map from key to VARIANT."""
    return F.try_variant_get(document, path, "map<string,variant>")
