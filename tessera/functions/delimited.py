"""Rows as single lines of delimited text, for message logs, and back.

Numbers are written in their shortest exact form.  Text is always quoted, with
quotes inside it doubled, so commas, quotes, line breaks and outer spaces come
back as they were, and a null, written as nothing, differs from empty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A comma and the field after it, in quotes or bare.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def encode_row(schema: T.StructType) -> Column:
    """The columns of ``schema`` as one message."""
    fields = []
    for f in schema.fields:
        text = F.col(f.name).cast("string")
        if isinstance(f.dataType, T.StringType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *fields)


def parse_row(message: Column, schema: T.StructType) -> list[Column]:
    """The message's fields as columns of ``schema``.  A field that is missing or
    can't be read as its type is null; further fields are ignored."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), message), F.lit(_FIELD), F.lit(1))
    out = []
    for i, f in enumerate(schema.fields):
        text = F.get(fields, F.lit(i))
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
        text = F.when(quoted, F.replace(text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))).when(text != "", text)
        out.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return out
