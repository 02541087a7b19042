"""Explicit schemas of the eleven source tables and the sex lists.

Ids are ``bigint``, money ``decimal(10,2)`` and invoice timestamps carry no
time zone.  Reading with these schemas (instead of inferring them) keeps the
types stable whatever the files hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "decimal(10,2)": MONEY,
}


def _fields(spec: str) -> T.StructType:
    """A schema from ``"name type, name type"`` (the types used by the sources)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "employee": _fields(
        "employee_id bigint, first_name string, last_name string, title string, "
        "reports_to bigint, birth_date date, hire_date date, address string, "
        "city string, state string, country string, postal_code string, "
        "phone string, fax string, email string"),
    "sex_list": _fields("employee_id bigint, sex string, list_no int"),
    "shopper": _fields(
        "customer_id bigint, first_name string, last_name string, company string, "
        "address string, city string, state string, country string, "
        "postal_code string, phone string, fax string, email string, "
        "support_rep_id bigint"),
    "invoice": _fields(
        "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
        "billing_address string, billing_city string, billing_state string, "
        "billing_country string, billing_postal_code string, total decimal(10,2)"),
    "invoice_line": _fields(
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, "
        "unit_price decimal(10,2), quantity int"),
    "track": _fields(
        "track_id bigint, name string, album_id bigint, media_type_id bigint, "
        "genre_id bigint, composer string, milliseconds int, bytes int, "
        "unit_price decimal(10,2)"),
    "album": _fields("album_id bigint, title string, artist_id bigint"),
    "artist": _fields("artist_id bigint, name string"),
    "genre": _fields("genre_id bigint, name string"),
    "media_type": _fields("media_type_id bigint, name string"),
    "playlist": _fields("playlist_id bigint, name string"),
    "playlist_track": _fields("playlist_id bigint, track_id bigint"),
}

# The eleven tables copied into staging (the sex lists are a hand-kept side input).
STAGED_TABLES = ["employee", "shopper", "invoice", "invoice_line", "track", "album",
                 "artist", "genre", "media_type", "playlist", "playlist_track"]

# Natural key of each source table ("first column"); playlist_track uses the pair.
NATURAL_KEYS: dict[str, list[str]] = {
    "employee": ["employee_id"],
    "shopper": ["customer_id"],
    "invoice": ["invoice_id"],
    "invoice_line": ["invoice_line_id"],
    "track": ["track_id"],
    "album": ["album_id"],
    "artist": ["artist_id"],
    "genre": ["genre_id"],
    "media_type": ["media_type_id"],
    "playlist": ["playlist_id"],
    "playlist_track": ["playlist_id", "track_id"],
}
