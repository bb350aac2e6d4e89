"""Strict, null-preserving XML parsing built on ``from_xml``.

``from_xml`` alone accepts any root, ignores trailing content and may return partial results for a malformed
document, while the ``xpath`` functions fail the job on malformed input and read a missing number as 0.
These helpers parse a document completely or reject it, and missing values stay null.
"""

import re
import string
from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName, to_column, is_true
from maintlens.functions.text import WHITESPACE

_SPACE = f"[{WHITESPACE}]"
_ANY_NAME = r"[\p{L}_:][\p{L}\p{N}_:.-]*+"
_COMMENT = r"(?>!--.*?-->)"
_INSTRUCTION = r"(?>\?.*?\?>)"
_CDATA = r"(?>!\[CDATA\[.*?\]\]>)"
_FORBIDDEN_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_XML_MISC = f"(?:{_SPACE}|<{_COMMENT}|<{_INSTRUCTION})*+"
_ATTRIBUTES = f"""(?:{_SPACE}(?:[^<>"'/]++|"[^"]*+"|'[^']*+')*+)?"""
_QUOTED = """(?:"[^"]*+"|'[^']*+')"""
_DOCTYPE = rf"""<!DOCTYPE{_SPACE}(?:[^<>\["']|{_QUOTED}|\[(?:<{_COMMENT}|[^\]"']|{_QUOTED})*+\])*+>"""
_PROLOG = rf"\A\uFEFF?{_XML_MISC}(?:{_DOCTYPE}{_XML_MISC})?"

# Negative lookahead: the next CDATA delimiter must not be a closing delimiter.
_OUTSIDE_CDATA = r"(?!(?:[^<\]]++|<(?!!\[CDATA\[)|\](?!\]>))*+\]\]>)"

# Characters that need no special handling. Listing them individually lets Java match each with one table lookup.
_PLAIN_TEXT = (
    "["
    + re.escape("".join(c for c in string.printable if c not in "<>&\r\x0b\x0c"))
    + "]*"
)
_PLAIN_NAME = f"[{string.ascii_letters}]+"
_PLAIN_ATTRIBUTE = r'(?: [a-z]+(?::[a-z]+)?="[\w:/.-]*")?'

_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_broken",
    "ignoreSurroundingSpaces": "false",
}
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#xd;"}

# Placeholder for "<" in the text of a reserialized document. It cannot occur in well-formed XML.
_LESS_THAN_PLACEHOLDER = "\x01"


def _is_flat(document: Column, root: str) -> Column:
    """Check whether the root contains only plain leaf elements, which guarantees the document is well-formed."""
    child_pattern = rf"<({_PLAIN_NAME})(?:>{_PLAIN_TEXT}</\2>|{_PLAIN_ATTRIBUTE} ?/>)"
    return document.rlike(
        rf"\A<({root}){_PLAIN_ATTRIBUTE}>(?:{child_pattern}|{_SPACE})*+</\1>\z"
    )


def _parse(document: Column, root: str, schema: str) -> Column:
    """Parse with the outermost tags renamed, so that a second root is detected as a mismatched tag."""
    content_pattern = rf"(?:/>(?={_XML_MISC}\z)|>.*(?=</\1{_SPACE}*>{_XML_MISC}\z))"
    body = F.regexp_extract(
        document, f"(?s){_PROLOG}<({root})({_ATTRIBUTES}{content_pattern})", 2
    )
    renamed_xml = F.concat(
        F.lit("<outermost.element"),
        F.nullif(body, F.lit("")),
        F.lit("</outermost.element>"),
    )
    return F.from_xml(renamed_xml, f"{schema}, _broken string", _PARSER_OPTIONS)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expression in a generator to stop Catalyst from inlining it into downstream filters."""
    return F.explode(F.array(value))


@cache
def is_well_formed(document: str) -> Column:
    """Check whether the named column holds one well-formed XML document with any root. Returns false for null."""
    parse_result = _parse(F.col(document), _ANY_NAME, "_unused string").dropFields(
        "_unused"
    )
    valid_result = F.struct(F.lit(None).cast("string"))
    return is_true(
        _is_flat(F.col(document), _PLAIN_NAME) | (parse_result == valid_result)
    )


def _enforce_case_sensitivity(
    document: Column, elements: Collection[str], attributes: Collection[str] = ()
) -> Column:
    """Rename elements and attributes that differ from an expected name only in case, as the parser ignores case."""
    tag_pattern = rf"(?:{'|'.join(sorted(elements))})(?=[\s/>])"
    patterns = [f"</?(?!{tag_pattern})(?i:{tag_pattern})"]
    if attributes:
        attribute_pattern = rf"(?:{'|'.join(sorted(attributes))})(?=\s*=)"
        rest_of_tag = rf"\s*=\s*{_QUOTED}(?:\s+{_ANY_NAME}\s*=\s*{_QUOTED})*+\s*/?>"
        patterns.append(
            rf"\s(?!{attribute_pattern})(?i:{attribute_pattern})(?={rest_of_tag})"
        )
    for pattern in patterns:
        document = F.regexp_replace(document, pattern + _OUTSIDE_CDATA, "$0.other")
    return document


def with_parsed_xml(
    df: DataFrame, name: str, document: ColumnOrName, root: str, schema: str
) -> DataFrame:
    """Add the parsed document as a struct column, which is null if the XML is malformed or has a different root.

    Attribute names in ``schema`` are prefixed with an underscore. All names are case-sensitive.
    """
    field_names = set(re.findall(r"(\w+):?\s+(?:array|struct|string)\b", schema))
    attributes = {name for name in field_names if name.startswith("_")}
    sanitized_xml = _enforce_case_sensitivity(
        to_column(document), field_names - attributes, [name[1:] for name in attributes]
    )
    parsed_df = df.withColumn(
        name, prevent_inlining(_parse(sanitized_xml, root, schema))
    )
    return parsed_df.withColumn(
        name, F.when(F.col(f"{name}._broken").isNull(), F.col(name))
    )


@cache
def as_flat(name: str, root: str, elements: tuple[str, ...]) -> Column:
    """Return a flat document unchanged; otherwise parse and reserialize it with only the given child elements.

    Malformed documents produce an empty string.
    """
    document = F.col(name)
    sanitized_xml = F.when(
        ~document.rlike(_FORBIDDEN_CHARACTER),
        _enforce_case_sensitivity(document, elements),
    )
    parsed = _parse(
        sanitized_xml,
        root,
        ", ".join(f"{element} array<string>" for element in elements),
    )
    # A corrupt record is serialized as a root attribute, so matching a bare root tag rejects it.
    flat_xml = F.regexp_extract(
        F.to_xml(parsed, {"rowTag": "flat"}), r"(?s)\A<flat>.*", 0
    )
    for character, escape in reversed(_ESCAPES.items()):
        flat_xml = F.replace(
            flat_xml,
            F.lit(escape),
            F.lit(_LESS_THAN_PLACEHOLDER if character == "<" else character),
        )
    return F.when(_is_flat(document, root), document).otherwise(flat_xml)


def build_field_exprs(
    flat_col: str, fields: Mapping[str, str], integers: Collection[str] = ()
) -> list[str]:
    """Build SQL expressions that extract each field from ``flat_col``, which holds the output of ``as_flat``."""
    exprs = []
    for name, element in fields.items():
        text = rf"nullif(regexp_extract({flat_col}, r'<{element}(?:>\s*+([^<]*[^<\s])?|[ /])', 1), '')"
        value = (
            f"try_cast({text} AS bigint)"
            if name in integers
            else f"replace({text}, '{_LESS_THAN_PLACEHOLDER}', '<')"
        )
        exprs.append(f"{value} AS {name}")
    return exprs


def with_xml_fields(
    df: DataFrame,
    document: str,
    root: str,
    fields: Mapping[str, str],
    integers: Collection[str] = (),
    readable: str | None = None,
) -> DataFrame:
    """Add one column per entry in ``fields``, holding the trimmed text of the root's first matching child.

    A field is null if it is missing or empty, the document is malformed or has a different root, or it is listed
    in ``integers`` but is not a valid integer. ``readable`` optionally names a column that flags parse success.

    Nearly all log documents are flat and take a fast path: one regex validates them, at about a third of the cost
    of parsing, and only the fields a query uses are extracted. All other documents go through the parser first.
    """
    flat_xml = prevent_inlining(as_flat(document, root, tuple(fields.values())))
    flag_exprs = [f"coalesce(_flat != '', false) AS {readable}"] if readable else []
    return df.withColumn("_flat", flat_xml).selectExpr(
        "* EXCEPT (_flat)", *flag_exprs, *build_field_exprs("_flat", fields, integers)
    )


def extract_attributes(
    document: str, element: str, attribute_names: list[str]
) -> Column:
    """Extract the given attributes from matching elements at any depth of a well-formed document.

    Returns an array of structs with underscore-prefixed field names and nulls for missing attributes.
    A document with no matching elements produces a single all-null struct.
    """
    pattern = f"(?s)<(?:{element}({_ATTRIBUTES})/?>|{_COMMENT}|{_CDATA}|{_INSTRUCTION})"
    tag_attributes = F.array_remove(
        F.array_distinct(F.regexp_extract_all(document, F.lit(pattern), 1)), ""
    )
    tags_xml = F.concat(
        F.lit("<found><tag"),
        F.array_join(tag_attributes, "/><tag"),
        F.lit("/></found>"),
    )
    schema = f"tag array<struct<{', '.join(f'_{name}: string' for name in attribute_names)}>>"
    parsed = F.from_xml(tags_xml, schema, _PARSER_OPTIONS)["tag"]
    return F.when(is_well_formed(document), parsed)


def to_flat_xml(root: str, fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as well-formed XML with one child element per non-null field."""
    children = []
    for element, value in fields.items():
        text = value.cast("string")
        for character, escape in _ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
        children.append(F.concat(F.lit(f"<{element}>"), text, F.lit(f"</{element}>")))
    return F.concat_ws("", F.lit(f"<{root}>"), *children, F.lit(f"</{root}>"))
