"""Identifier codecs used by graph documents, all as built-in column expressions.

Document stores reject or misread ids holding reserved characters, so vertex
ids, edge endpoints and edge ids are percent-encoded. The encoding matches
Python's ``urllib.parse.quote(value, safe="")``: every UTF-8 byte outside
``A-Z a-z 0-9 _ . - ~`` becomes ``%XX`` with upper-case hex digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(value: ColumnOrName) -> Column:
    """Percent-encode a column; null stays null and empty stays empty.

    ``url_encode`` is form encoding (space -> ``+``, keeps ``*``, escapes ``~``),
    so three replacements turn it into strict percent encoding. A literal ``+``
    in the input is already ``%2B`` and a literal ``%`` is ``%25``, so the
    replacements cannot touch anything else. Non-string input is cast first.
    """
    encoded = F.url_encode(_col(value).cast("string"))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def percent_decode(value: ColumnOrName) -> Column:
    """Invert :func:`percent_encode`: each ``%XX`` becomes its byte, read as UTF-8.

    ``url_decode`` would read ``+`` as a space; here ``+`` stays ``+``. Text that
    holds a malformed escape decodes to null rather than failing the job.
    """
    protected = F.replace(_col(value).cast("string"), F.lit("+"), F.lit("%2B"))
    return F.try_url_decode(protected)


def edge_id(src: ColumnOrName, label: ColumnOrName, dst: ColumnOrName) -> Column:
    """Repeatable edge id: the non-null parts of (src, label, dst) joined by ``_``, encoded.

    ``_`` is not escaped, so (``a_b``, ``c``, ``d``) and (``a``, ``b_c``, ``d``) share
    an id; ``edge_id_collisions`` reports such cases.
    """
    return percent_encode(F.concat_ws("_", _col(src), _col(label), _col(dst)))


_EDGE_FIELDS = {"id", "label", "_vertexId", "_sink"}


def shorten_edge_ids(docs: DataFrame) -> DataFrame:
    """Leave out every ``id`` that follows from a document's label and ends, so that fewer bytes are shuffled.

    :func:`restore_edge_ids` puts them back. Documents without these fields are returned as they are.
    """
    if not _EDGE_FIELDS <= set(docs.columns):
        return docs
    follows = F.coalesce(F.col("_vertexId").isNotNull() & (F.col("id") == _id_of_ends()), F.lit(False))
    return docs.withColumn("__id_follows", follows).withColumn("id", F.when(~F.col("__id_follows"), F.col("id")))


def restore_edge_ids(docs: DataFrame) -> DataFrame:
    """Undo :func:`shorten_edge_ids`."""
    if "__id_follows" not in docs.columns:
        return docs
    return docs.withColumn("id", F.when(F.col("__id_follows"), _id_of_ends()).otherwise(F.col("id"))).drop("__id_follows")


def _id_of_ends() -> Column:
    """The edge id from ends that are encoded already: encoding works byte by byte and leaves ``_`` as it is."""
    return F.concat_ws("_", F.col("_vertexId"), percent_encode("label"), F.col("_sink"))


def property_bag(value: ColumnOrName, property_id: ColumnOrName) -> Column:
    """Wrap a property as a one-element list ``[{id, _value}]``; null stays null."""
    v = _col(value)
    return F.when(
        v.isNotNull(),
        F.array(F.struct(_col(property_id).alias("id"), v.alias("_value"))),
    )
