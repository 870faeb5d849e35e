"""Feed documents: JSON envelopes ``{"records": [...]}`` turned into flat, typed rows.

Each body is read once with ``from_json`` against a declared schema that takes every member as
text, so documents of any size are read and unreadable text gives NULL instead of failing the job.
Counts are then taken from the text: ``7``, ``7.0`` and ``"7"`` all give 7, while ``""``, null, a missing
member, a fraction or other text give NULL. Of a member given twice the last counts. Parsing is per
row, so the work spreads over all tasks however the documents are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text members of a case record, landed as given.
TEXT_MEMBERS = [
    "dateRep", "countriesAndTerritories", "continentExp", "geoId", "countryterritoryCode",
    "day", "month", "year",
]
# Count members of a case record, landed as integers.
COUNT_MEMBERS = ["cases", "deaths", "popData2019"]

# Types of all members that are read.
CASE_RECORD_MEMBERS = {**{m: "string" for m in TEXT_MEMBERS}, **{m: "bigint" for m in COUNT_MEMBERS}}

# Column order of landed feed records.
RECORD_COLUMNS = [
    "doc_id", "fetched_at", "dateRep", "cases", "deaths", "countriesAndTerritories",
    "continentExp", "geoId", "countryterritoryCode", "popData2019", "day", "month", "year",
]

INVALID_JSON = "invalid_json"
NO_RECORDS = "no_records"


# What follows a body when it is parsed, to show that the text ends where its JSON value does.
_END = '{"end_of_text":true}'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_records(texts: DataFrame, body: str, field: str, members: dict[str, str]) -> DataFrame:
    """Replace the JSON text ``body`` by ``reject_reason`` and ``records``.

    ``records`` holds the objects of the ``field`` array, with the given members as text. It is NULL
    exactly where ``reject_reason`` is set: ``invalid_json`` for text that is not one JSON value,
    ``no_records`` for other values without an array of objects.
    """
    framed = F.concat(F.lit("["), F.col(body), F.lit(f",{_END}]"))
    record = ", ".join(f"`{m}`: string" for m in members)
    envelope = f"array<struct<`{field}`: array<struct<{record}>>, end_of_text: boolean>>"
    parsed = texts.withColumn("_parsed", F.from_json(framed, envelope, _STRICT))
    # Values other than objects do not fit the envelope; a plain reading tells whether they are JSON.
    values = F.from_json(framed, "array<string>", _STRICT)
    is_envelope = (F.size("_parsed") == 2) & F.get("_parsed", F.lit(1))["end_of_text"]
    is_json = (F.size(values) == 2) & (F.get(values, F.lit(1)) == _END)
    records = F.get("_parsed", F.lit(0))[field]
    usable = records.isNotNull() & ~F.exists(records, lambda r: r.isNull())
    reason = (F.when(F.coalesce(is_envelope, F.lit(False)), F.when(~F.coalesce(usable, F.lit(False)), NO_RECORDS))
              .when(F.coalesce(is_json, F.lit(False)), NO_RECORDS).otherwise(INVALID_JSON))
    return (parsed.withColumn("reject_reason", reason)
            .withColumn("records", F.when(F.col("reject_reason").isNull(), records)).drop(body, "_parsed"))


def _member(name: str, type_name: str) -> Column:
    """A record's member, counts as whole numbers."""
    text = F.col(f"rec.{name}")
    if type_name != "bigint":
        return text.cast(type_name).alias(name)
    number = text.try_cast("decimal(38,9)")
    whole = F.when(number == F.floor(number), number).try_cast("bigint")
    return F.coalesce(text.try_cast("bigint"), whole).alias(name)


def parsed_documents(documents: DataFrame, body: str = "body") -> DataFrame:
    """Documents with ``records``, their case records as text, and ``reject_reason``, NULL for
    documents that can be landed. The body text itself is dropped once parsed."""
    return _with_records(documents, body, "records", CASE_RECORD_MEMBERS)


def rejected_documents(documents: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """``doc_id, fetched_at, reason`` for bodies that cannot be landed.

    ``invalid_json`` when the body is not JSON text (for example cut short); otherwise
    ``no_records`` when the records member is missing, NULL or not an array of objects. An empty
    records array is a valid document with nothing to land. ``parsed`` reuses ``parsed_documents``.
    """
    p = parsed if parsed is not None else parsed_documents(
        documents.select("doc_id", "fetched_at", "body"))
    return (p.select("doc_id", "fetched_at", F.col("reject_reason").alias("reason"))
            .where(F.col("reason").isNotNull()))


def document_records(documents: DataFrame, with_position: bool = False,
                     parsed: DataFrame | None = None) -> DataFrame:
    """One typed row per record of every readable document, repeats kept.

    With ``with_position`` a ``record_pos`` column gives each record's place in its document,
    so later records of the same document can win over earlier ones. ``parsed`` reuses
    ``parsed_documents`` so bodies are parsed once for records and rejects alike.
    """
    p = parsed if parsed is not None else parsed_documents(
        documents.select("doc_id", "fetched_at", "body"))
    exploded = p.select("doc_id", "fetched_at",
                        F.posexplode("records").alias("record_pos", "rec"))
    cols = [_member(c, CASE_RECORD_MEMBERS[c]) if c in CASE_RECORD_MEMBERS else F.col(c)
            for c in RECORD_COLUMNS]
    if with_position:
        cols.append(F.col("record_pos").cast("long").alias("record_pos"))
    return exploded.select(*cols)


def read_json_records(spark, path: str, field: str = "records",
                      members: dict[str, str] | None = None) -> DataFrame:
    """One flat row per element of the ``field`` array of every JSON file under ``path``.

    Each file is one UTF-8 JSON document (e.g. a fetched feed response) and is read whole, so
    the work spreads by file. Members are read with declared types (text members keep numbers
    as text, count members accept numbers and numeric strings); files that are not JSON or lack
    an array of objects contribute no rows. ``source`` names the file each row came from.
    """
    members = members or CASE_RECORD_MEMBERS
    files = spark.read.option("wholetext", True).text(path).select(
        F.input_file_name().alias("source"), "value")
    recs = _with_records(files, "value", field, members).select("source", F.explode("records").alias("rec"))
    return recs.select("source", *[_member(m, t) for m, t in members.items()])
