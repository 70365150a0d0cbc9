"""Lookup service requests and responses as columns.

A response succeeds when its status is 200 and its body is a JSON object with a non-null
``Digest``. Bodies are parsed with a declared schema: fields may come in any order, extra fields
are ignored, absent fields and JSON nulls give null. Truncated JSON, HTML pages and JSON that is
not an object fail, even when the parser could read a field before the damage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default base URL of the digest lookup service.
DEFAULT_BASE_URL = "https://hash-api.example.net/md4/hex"

# Response fields and the digest table columns they fill.
BODY_FIELDS = [("Digest", "digest"), ("DigestEnc", "digest_enc"), ("Type", "type"), ("Key", "key")]
BODY_DDL = "array<struct<" + ", ".join(f"{name}: string" for name, _ in BODY_FIELDS) + ">>"

# Attempt outcomes.
OK, BAD_BODY, HTTP_ERROR, NO_RESPONSE = "ok", "bad_body", "http_error", "no_response"


def parse_body(body: str | Column) -> Column:
    """Struct of the response fields; null unless the whole body is one valid JSON object."""
    body = F.col(body) if isinstance(body, str) else body
    # As the only element of an array: text after the object then breaks the array or adds to it.
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), BODY_DDL, {"allowSingleQuotes": "false"})
    # The lambda names the parsed array, so that it is parsed once for both its size and its element.
    only = F.get(F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 1, F.get(p, F.lit(0)))), F.lit(0))
    return F.when(F.json_object_keys(body).isNotNull(), only)


def is_success(status: str | Column = "http_status", parsed: Column | None = None) -> Column:
    """Status 200 and a body object with a non-null ``Digest``."""
    status = F.col(status) if isinstance(status, str) else status
    parsed = parsed if parsed is not None else parse_body("body")
    return F.coalesce((status == 200) & parsed["Digest"].isNotNull(), F.lit(False))


def outcome(status: str | Column = "http_status", parsed: Column | None = None) -> Column:
    """``ok``, ``bad_body`` (200 without a usable body), ``http_error`` or ``no_response``."""
    status = F.col(status) if isinstance(status, str) else status
    return (
        F.when(status.isNull(), NO_RESPONSE)
        .when(status != 200, HTTP_ERROR)
        .when(is_success(status, parsed), OK)
        .otherwise(BAD_BODY)
    )


def request_url(claim_id: str | Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """``base_url?value=<id>`` with the id form-encoded from its UTF-8 bytes (space as ``+``)."""
    claim_id = F.col(claim_id) if isinstance(claim_id, str) else claim_id
    return F.concat(F.lit(base_url + "?value="), F.url_encode(claim_id))
