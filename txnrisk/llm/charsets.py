"""Charset detection and decoding for crawled payloads."""

import codecs
import re

from pyspark.sql import Column, SparkSession

from txnrisk.llm.frames import make_row_udf

# Browsers scan this many leading bytes of a page for a charset declaration.
CHARSET_SNIFF_BYTES = 1_024

_CHARSET_PATTERN = re.compile(
    r"""(?im)(?:^content-type:.*|<meta\b[^<>]*)\bcharset\s*=\s*["']?\s*([\w.:-]+)"""
)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these encodings as their supersets.
_SUPERSET_ENCODINGS = {"ascii": "cp1252", "iso8859-1": "cp1252", "gb2312": "gb18030"}


def decode_payload(payload: bytes | None, http_headers: str | None) -> str | None:
    """Decode a payload, trying the byte order mark, HTTP header, `<meta>` charset, UTF-8 and Windows-1252 in order.

    Unknown encodings are skipped, and bytes that are invalid in a declared encoding are replaced with U+FFFD.
    Returns None for a null payload.
    """
    if payload is None:
        return None
    bom_encodings = [
        encoding
        for bom, encoding in _BYTE_ORDER_MARKS.items()
        if payload.startswith(bom)
    ]
    for encoding in bom_encodings + _CHARSET_PATTERN.findall(
        f"{http_headers or ''}\n{payload[:CHARSET_SNIFF_BYTES].decode('latin-1')}"
    ):
        try:
            return payload.decode(
                _SUPERSET_ENCODINGS.get(codecs.lookup(encoding).name, encoding),
                "replace",
            )
        except (LookupError, UnicodeError):
            continue
    try:
        return payload.decode()
    except UnicodeDecodeError:
        return payload.decode("cp1252", "replace")


def decode_payload_column(
    spark: SparkSession, payload: str = "payload", headers: str = "http_headers"
) -> Column:
    """Apply `decode_payload` as a UDF to the payload and header columns of WARC records."""
    return make_row_udf(spark, decode_payload, "string")(payload, headers)
