"""JSON Schema validation using column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_size,
    flatten,
    get,
    left,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    size,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_variant_get,
    when,
)

type Schema = Mapping | bool

_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
_DECIMAL_TYPE = "decimal(38, 18)"

# Maps each limit keyword to the JSON type it applies to and its comparison operator.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_KEYWORDS = {
    *(
        "$schema",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "examples",
        "format",
    ),
    *("type", "enum", "const", "pattern", "multipleOf", "uniqueItems", *_LIMITS),
    *("properties", "required", "additionalProperties", "prefixItems", "items"),
    *("$ref", "allOf", "anyOf", "oneOf", "not", "if", "then", "else"),
}


def find_violations(
    value: Column, schema: Schema, is_exempt: Callable[[Column], Column] | None = None
) -> Column:
    """Validate a variant column and return an array with a "<path>: <keyword>" entry for each violation.

    Missing values (SQL null) are skipped, as are values at any depth that match ``is_exempt``. Unsupported keywords
    raise ``ValueError`` so that nothing passes unchecked, and so does a recursive or external ``$ref``.
    ``multipleOf`` is exact to 18 decimal places, and always fails for numbers with more than 20 integer digits.
    """
    return _SchemaValidator(schema, is_exempt).check(value, schema, "$")


@dataclass(frozen=True)
class _SchemaValidator:
    root: Schema
    is_exempt: Callable[[Column], Column] | None
    open_references: tuple[str, ...] = ()

    def check(self, value: Column, schema: Schema, path: str) -> Column:
        if isinstance(schema, bool):
            schema = {} if schema else {"not": {}}
        if unsupported := schema.keys() - _KEYWORDS:
            raise ValueError(
                f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
            )
        rules = *_keyword_checks(value, schema), *self._choices(value, schema, path)
        errors = array(
            *(when(~is_valid, f"{path}: {keyword}") for keyword, is_valid in rules)
        ).cast("array<string>")
        validators = (self._of_fields, self._of_elements, self._of_subschemas)
        all_errors = array(
            array_compact(errors),
            *(col for fn in validators for col in fn(value, schema, path)),
        )
        should_validate = (
            value.isNotNull() & ~self.is_exempt(value)
            if self.is_exempt
            else value.isNotNull()
        )
        return when(should_validate, flatten(array_compact(all_errors))).otherwise(
            array()
        )

    def _fits(self, value: Column, schema: Schema, path: str) -> Column:
        return array_size(self.check(value, schema, path)) == 0

    def _of_each(self, values: Column, schema: Schema, path: str) -> Column:
        return array_distinct(
            flatten(transform(values, lambda value: self.check(value, schema, path)))
        )

    def _choices(
        self, value: Column, schema: Mapping, path: str
    ) -> Iterator[tuple[str, Column]]:
        for keyword, comparison in (("anyOf", operator.ge), ("oneOf", operator.eq)):
            if keyword in schema:
                matches = (
                    self._fits(value, subschema, path).cast("int")
                    for subschema in schema[keyword]
                )
                yield keyword, comparison(sum(matches, lit(0)), 1)
        if "not" in schema:
            yield "not", ~self._fits(value, schema["not"], path)

    def _of_fields(self, value: Column, schema: Mapping, path: str) -> Iterator[Column]:
        fields = _try_cast(value, "map<string, variant>")
        properties = schema.get("properties", {})
        for name in schema.get("required", ()):
            yield when(
                ~map_contains_key(fields, name), lit([f"{path}.{name}: required"])
            )
        for name, subschema in properties.items():
            yield self.check(
                try_element_at(fields, lit(name)), subschema, f"{path}.{name}"
            )
        if (additional_schema := schema.get("additionalProperties", True)) is not True:
            additional_values = map_values(
                map_filter(fields, lambda name, _: ~name.isin(list(properties)))
            )
            if additional_schema is False:
                yield when(
                    array_size(additional_values) > 0,
                    lit([f"{path}: additionalProperties"]),
                )
            else:
                yield self._of_each(additional_values, additional_schema, f"{path}.*")

    def _of_elements(
        self, value: Column, schema: Mapping, path: str
    ) -> Iterator[Column]:
        elements = _try_cast(value, "array<variant>")
        prefix_schemas = schema.get("prefixItems", ())
        for index, subschema in enumerate(prefix_schemas):
            yield self.check(get(elements, index), subschema, f"{path}[{index}]")
        if "items" in schema:
            remaining = F.filter(
                elements, lambda _, index: index >= len(prefix_schemas)
            )
            yield self._of_each(remaining, schema["items"], f"{path}[*]")

    def _of_subschemas(
        self, value: Column, schema: Mapping, path: str
    ) -> Iterator[Column]:
        for subschema in schema.get("allOf", ()):
            yield self.check(value, subschema, path)
        if "if" in schema:
            then, otherwise = (
                self.check(value, schema.get(branch, True), path)
                for branch in ("then", "else")
            )
            yield when(self._fits(value, schema["if"], path), then).otherwise(otherwise)
        if "$ref" in schema:
            if (reference := schema["$ref"]) in self.open_references:
                raise ValueError(f"recursive reference at {path}: {reference}")
            ref_validator = replace(
                self, open_references=(*self.open_references, reference)
            )
            yield ref_validator.check(value, _resolve(self.root, reference), path)


def _resolve(schema: Schema, reference: str) -> Schema:
    """Resolve a JSON pointer such as "#/$defs/address" within ``schema``."""
    document, *segments = unquote(reference).split("/")
    if document != "#":
        raise ValueError(f"a reference must point into its own schema: {reference}")
    for key in segments:
        try:
            schema = schema[
                (
                    int(key)
                    if isinstance(schema, list)
                    else key.replace("~1", "/").replace("~0", "~")
                )
            ]
        except LookupError:
            raise ValueError(f"a reference points to nothing: {reference}") from None
    return schema


def _try_cast(value: Column, sql_type: str) -> Column:
    return try_variant_get(value, "$", sql_type)


def _canonical_json(constant: object) -> Column:
    return to_json(parse_json(lit(json.dumps(constant))))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (_try_cast(value, "double") % 1 == 0)
    return left(to_json(value), lit(1)).isin(list(_FIRST_CHARACTERS[type_name]))


def _measure(value: Column, type_name: str) -> Column:
    if type_name == "number":
        return _try_cast(value, "double")
    if type_name == "string":
        return length(_try_cast(value, "string"))
    return size(
        _try_cast(
            value, "array<variant>" if type_name == "array" else "map<string, variant>"
        )
    )


def _keyword_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` for constraints on the value itself. ``is_valid`` is null where not applicable."""
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", array_max(array(*(_has_type(value, name) for name in type_names)))
    if "enum" in schema:
        yield "enum", to_json(value).isin(list(map(_canonical_json, schema["enum"])))
    if "const" in schema:
        yield "const", to_json(value) == _canonical_json(schema["const"])
    if "pattern" in schema:
        yield "pattern", when(
            _has_type(value, "string"),
            _try_cast(value, "string").rlike(schema["pattern"]),
        )
    if "multipleOf" in schema:
        remainder = try_mod(
            _try_cast(value, _DECIMAL_TYPE),
            lit(str(schema["multipleOf"])).cast(_DECIMAL_TYPE),
        )
        yield "multipleOf", when(_has_type(value, "number"), remainder.eqNullSafe(0))
    if schema.get("uniqueItems"):
        serialized = transform(
            _try_cast(value, "array<variant>"), lambda element: to_json(element)
        )
        yield "uniqueItems", array_size(array_distinct(serialized)) == array_size(
            serialized
        )
    for keyword, (name, comparison) in _LIMITS.items():
        if keyword in schema:
            yield keyword, when(
                _has_type(value, name),
                comparison(_measure(value, name), schema[keyword]),
            )
