"""Test the XML functions against Python's ElementTree parser. All malformed documents are synthetic."""

import random
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from maintlens.functions.xml import (
    extract_attributes,
    to_flat_xml,
    is_well_formed,
    with_xml_fields,
)
from tests.builders import frame
from tests.support import collect_by_key

HAND_WRITTEN_DOCUMENTS = [
    "<R><A>1</A><B>x</B></R>",
    "<R><A>1</A><A>2</A></R>",
    "<R><A/><A>2</A></R>",
    "<R><A></A><A>2</A><B> </B></R>",
    "<R><AB>7</AB><A>8</A></R>",
    '<R xmlns:xsi="urn:x"><A xsi:nil="true"/><B>y</B></R>',
    "<R>\n  <A>\t 1\r\n</A>\n  <B> two  words </B>\n</R>\n",
    '<?xml version="1.0"?><!-- before --><R><A>1</A></R><!-- after -->',
    "<R><C><A>nested</A></C><B>größe 配送 😀</B></R>",
    "<R><!-- <A>9</A> --><A>1</A></R>",
    "<R><A><![CDATA[<B>3</B>]]></A></R>",
    "<R><B>a &amp;lt; b &lt;A&gt;5 &#65;&#x42;&#13;&quot;&apos; ]]&gt;</B></R>",
    "<R a='>' b=\"/\"><A c='1'>2</A></R>",
    "<R/>",
    "<R><a>wrong case, ü</a><A>1</A><b/></R>",
    "<Other><A>1</A></Other>",
    "<r><A>1</A></r>",
    "<R><A>1</A>",
    "<R><A>1</B></R>",
    "<R><A>1</A></R>junk",
    "<R><A>1</A></R><R><A>2</A></R>",
    "<R/><A>1</A></R>",
    "<R><A>1 & 2</A></R>",
    "<R><A>&unknown;</A></R>",
    "<R><A>\x01</A></R>",
    "<R><A>1</A><B>&#1;</B></R>",
    "<R><A>1</A><B>&#xD800;&#xFFFF;</B></R>",
    '<R><C a="1" a="2"/><A>1</A></R>',
    "plain text",
    "",
]


def mutated_documents(count: int) -> list[str]:
    rng = random.Random(7)
    documents = []
    for _ in range(count):
        text = rng.choice(
            [
                document
                for document in HAND_WRITTEN_DOCUMENTS[:14]
                if ":" not in document and "?" not in document
            ]
        )
        offset = rng.randrange(len(text))
        fragment = rng.choice(
            ["", "", "<", ">", "/", " ", "&", "<A>4</A>", "</R>", "<C/>", '"']
        )
        documents.append(
            text[:offset] + fragment + text[offset + rng.choice([0, 0, 1, 4]) :]
        )
    return documents


def parse(text: str) -> ElementTree.Element | None:
    try:
        return ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


def extract_field(text: str, name: str) -> str | None:
    root = parse(text)
    if root is None or root.tag != "R":
        return None
    return (root.findtext(name) or "").strip(" \t\r\n") or None


def has_only_text_fields(text: str) -> bool:
    root = parse(text)
    return root is None or not any(
        len(child) for child in root if child.tag in ("A", "B")
    )


@pytest.fixture(scope="module")
def documents():
    return sorted({*HAND_WRITTEN_DOCUMENTS, *mutated_documents(3000)})


def test_is_well_formed_matches_elementtree(spark, documents):
    result_df = frame(spark, "xml string", [(text,) for text in documents]).withColumn(
        "ok", is_well_formed("xml")
    )
    assert collect_by_key(result_df, "xml", "ok") == {
        text: parse(text) is not None for text in documents
    }


def test_extracted_fields_match_elementtree(spark, documents):
    texts = list(filter(has_only_text_fields, documents))
    result_df = with_xml_fields(
        frame(spark, "xml string", [(text,) for text in texts]),
        "xml",
        "R",
        {"a": "A", "b": "B"},
    )
    assert collect_by_key(result_df, "xml", "a", "b") == {
        text: (extract_field(text, "A"), extract_field(text, "B")) for text in texts
    }


def test_missing_or_invalid_integer_parses_as_null(spark):
    texts = ["0", " -5 ", "", "n/a", "1.5", "9223372036854775808"]
    xml_df = frame(
        spark,
        "id int, xml string",
        [*enumerate(f"<R><A>{text}</A></R>" for text in texts), (9, None)],
    )
    actual = collect_by_key(
        with_xml_fields(xml_df, "xml", "R", {"a": "A"}, integers=["a"]), "id", "a"
    )
    assert list(actual.values()) == [0, -5, None, None, None, None, None]


def test_extract_attributes_searches_any_depth_and_ignores_comments(spark):
    nested_xml = "<n>" * 200 + "<O b='x&amp;y' a=\" 1 \"></O>" + "</n>" * 200
    texts = [
        f'<P><!-- <O a="no"/> --><![CDATA[<O a="no"/>]]><Other a="no"/>{nested_xml}<O a="2>"/></P>',
        '<P><O a="cut"/>',
    ]
    result_df = frame(spark, "id int, xml string", enumerate(texts)).withColumn(
        "found", extract_attributes("xml", "O", ["a", "b"])
    )
    assert collect_by_key(result_df, "id", "found") == {
        0: [(" 1 ", "x&y"), ("2>", None)],
        1: None,
    }


def test_xml_round_trip_preserves_values(spark):
    texts = ["plain", "a<b>&amp;\"'", "line\r\nbreak", "</A><B>", "süd"]
    xml_df = frame(spark, "text string", [(text,) for text in texts]).withColumn(
        "xml", to_flat_xml("R", {"A": F.col("text"), "B": F.lit(None)})
    )
    actual = collect_by_key(
        with_xml_fields(xml_df, "xml", "R", {"a": "A", "b": "B"}), "text", "a", "b"
    )
    assert actual == {text: (text, None) for text in texts}
