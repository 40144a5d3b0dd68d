"""Operators on change-stream envelopes (entry store change events).

An envelope is parsed once with a schema generated from the declared
attribute list; attributes are then lifted with plain field access. Bad JSON
never fails a job: a broken envelope gives nulls, a wrong-typed value nulls
only its own field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.json import parse_json_object
from tidelake.functions.text import decode_payload
from tidelake.operators.nested import col, computed_once
from tidelake.operators.nested import col as quoted
from tidelake.layouts import (
    EMBEDDED_LEAVES,
    IMAGE_ATTRIBUTES,
    METADATA_COLUMNS,
    PLAIN_ATTRIBUTES,
    SHIPPING_DOCUMENT_DDL,
    VALIDATION_DOCUMENT_DDL,
    change_envelope_schema,
)

ENVELOPE = "_envelope"
TEXT = "_text"
CHANGE_TIME = "dynamodb.ApproximateCreationDateTime"


def _keep(df: DataFrame, keep, drop=()) -> list[str]:
    cols = list(df.columns) if keep is None else list(keep)
    return [c for c in cols if c not in drop]


def _field(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c.getField(part)
    return c


def parse_change_envelope(
    df: DataFrame,
    col: str = "data",
    images=("NewImage",),
    attributes=IMAGE_ATTRIBUTES,
    alias: str = ENVELOPE,
    keep=None,
) -> DataFrame:
    """Parse the change JSON in ``col`` (bytes or text) into a struct column ``alias``.

    Only the row images in ``images`` are part of the parse schema, so an
    image the caller never reads is never built. The envelope is parsed
    once per record even when later filters read parsed fields (see
    ``computed_once``). ``keep`` lists the columns
    carried along (default: all but ``col``). A change time given as a JSON
    number keeps its written digits.
    """
    schema, kept = change_envelope_schema(images, attributes), _keep(df, keep, drop=(col,))
    texts = computed_once(df, decode_payload(col), TEXT, kept)
    parsed = computed_once(texts, parse_json_object(TEXT, schema), alias, [*kept, TEXT])
    return parsed.select(*[quoted(c) for c in kept], F.col(alias).withField(CHANGE_TIME, _as_written(F.col(TEXT), _field(F.col(alias), CHANGE_TIME))).alias(alias))


def _as_written(text: Column, value: Column) -> Column:
    """The change time as it stands in the payload. Spark's JSON reader writes numbers with a fraction or exponent anew."""
    number = r'"ApproximateCreationDateTime"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    return F.when(value.rlike("[.eE]"), F.coalesce(F.nullif(F.regexp_extract(text, number, 1), F.lit("")), value)).otherwise(value)


def change_metadata_columns(envelope: str = ENVELOPE) -> list[Column]:
    env = F.col(envelope)
    return [_field(env, path).alias(name) for name, path in METADATA_COLUMNS]


def change_metadata(df: DataFrame, envelope: str = ENVELOPE) -> DataFrame:
    """Add event id, event name, table name, change time and item key.

    All five come from the envelope and item key, so they survive a REMOVE.
    """
    return df.select("*", *change_metadata_columns(envelope))


def unwrap_columns(envelope: str = ENVELOPE, image: str = "NewImage", attributes=PLAIN_ATTRIBUTES) -> list[Column]:
    img = F.col(envelope).getField("dynamodb").getField(image)
    return [img.getField(name).getField(tag).alias(name) for name, tag in attributes]


def unwrap_attributes(
    df: DataFrame, image: str = "NewImage", attributes=PLAIN_ATTRIBUTES, envelope: str = ENVELOPE
) -> DataFrame:
    """Add one column per attribute with its type wrapper removed.

    The value is read under the attribute's declared tag only, so a value
    under another tag, the NULL tag or a missing attribute gives null.
    Numbers stay text as written.
    """
    return df.select("*", *unwrap_columns(envelope, image, attributes))


def embedded_document_columns(envelope: str = ENVELOPE, image: str = "NewImage") -> list[Column]:
    """The shipping and validation-summary documents, each parsed from its own text."""
    img = F.col(envelope).getField("dynamodb").getField(image)
    return [
        parse_json_object(img.getField("shipping").getField("S"), SHIPPING_DOCUMENT_DDL).alias("_doc_shipping"),
        parse_json_object(img.getField("validationSummary").getField("S"), VALIDATION_DOCUMENT_DDL).alias(
            "_doc_validationSummary"
        ),
    ]


def embedded_leaf_columns() -> list[Column]:
    return [_field(F.col("_doc_" + doc), path).alias(name) for name, doc, path in EMBEDDED_LEAVES]


def lift_embedded_documents(df: DataFrame, envelope: str = ENVELOPE, image: str = "NewImage") -> DataFrame:
    """Add the eleven leaves of the JSON documents held inside shipping and validationSummary.

    Each document is parsed on its own, so broken JSON in one nulls only
    that document's columns.
    """
    docs = df.select("*", *embedded_document_columns(envelope, image))
    return docs.select(*[col(c) for c in df.columns], *embedded_leaf_columns())


def parse_embedded_json(df: DataFrame, column: str, schema, prefix: str, keep, sep: str = "_") -> DataFrame:
    """Parse the JSON text in ``column`` with ``schema`` and add the leaves in ``keep``.

    ``keep`` holds dotted paths; each becomes a column named ``prefix``,
    ``sep`` and the path with its dots replaced by ``sep``. Broken JSON
    nulls only these columns; a number or object where text is declared is
    kept as its JSON text.
    """
    parsed = parse_json_object(col(column), schema)
    return df.select("*", *[_field(parsed, p).alias(prefix + sep + p.replace(".", sep)) for p in keep])
