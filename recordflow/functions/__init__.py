"""Column-expression functions: every one stays in the JVM and inside whole-stage codegen."""
from recordflow.functions.render import render_record
from recordflow.functions.strings import (
    concat_values,
    equals_ignore_case,
    is_int32_text,
    is_int64_text,
    join_delimited,
    normalize_key,
    parse_int,
    split_delimited,
    trim_white_space,
    words,
)

__all__ = [
    "concat_values",
    "equals_ignore_case",
    "is_int32_text",
    "is_int64_text",
    "join_delimited",
    "normalize_key",
    "parse_int",
    "render_record",
    "split_delimited",
    "trim_white_space",
    "words",
]
