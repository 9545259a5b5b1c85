"""Tests for charset decoding, using synthetic pages in several encodings."""

import pytest

from tests.llm.corpus import table
from txnrisk.llm.charsets import decode_payload, decode_payload_column
from txnrisk.llm.extraction import with_main_text
from txnrisk.llm.language import fit_language_model, identify_languages
from txnrisk.llm.pii import replace_personal_data
from txnrisk.llm.warc import read_warc, write_warc


@pytest.mark.parametrize(
    ("text", "encoding", "headers"),
    [
        (
            "café “noir”",
            "cp1252",
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1",
        ),
        (
            "<meta charset='koi8-r'>мир",
            "koi8-r",
            "Content-Type: text/html; charset=nonsense",
        ),
        (
            "<meta charset=utf-8>мир",
            "cp1251",
            "content-type: text/html;charset=windows-1251",
        ),
        ("世界", "utf-16", "Content-Type: text/html; charset=utf-8"),
        ("世界", "utf-8", "Content-Type: text/html; charset=hex"),
        ("café", "latin-1", None),
    ],
)
def test_decodes_with_highest_priority_valid_charset(text, encoding, headers):
    assert decode_payload(text.encode(encoding), headers) == text


def test_extracts_text_from_latin_1_page_in_warc(spark, tmp_path):
    rows = [
        ("http://a.example/", "<article>Un café à Besançon</article>".encode("latin-1"))
    ]
    write_warc(
        table(spark, rows, "target_uri string, payload binary"), f"{tmp_path}/my crawl"
    )
    records = read_warc(spark, f"{tmp_path}/my crawl")
    pages = records.select(
        records.target_uri.alias("url"), decode_payload_column(spark).alias("html")
    )
    assert with_main_text(pages).first().text == "Un café à Besançon"


def test_invalid_utf_8_is_read_as_replacement_characters(spark):
    df = table(spark, [(b"caf\xe9 of ann@example.org",)], "raw binary")
    df = df.selectExpr(
        "1L AS page_id",
        "'//a.fr' AS url",
        "string(raw) AS html",
        "html AS text",
        "'fr' AS lang",
    )
    assert with_main_text(df).first().text == "caf\ufffd of ann@example.org"
    assert identify_languages(df, fit_language_model(df)).first().language == "fr"
    assert replace_personal_data(df, b"test key").first().replacements == [
        (8, 23, "email")
    ]
