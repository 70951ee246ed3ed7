"""Column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_count,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(null_to_empty(text), ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def digest(data: Column | str) -> Column:
    """Return a 128-bit hash of a string or binary column for use as a join key."""
    return unhex(substring(sha2(data, 256), 1, 32))


def document_key(*fields: Column | str) -> Column:
    """Hash ``doc_id``, ``text`` and any extra fields to distinguish documents with null or duplicate ids."""
    return digest(concat(to_json(struct("doc_id", *fields)), null_to_empty("text")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]
