"""Extract the tables that a stored query plan reads or writes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maintlens.functions.basics import ColumnOrName
from maintlens.functions.xml import extract_attributes
from maintlens.names import TABLE_NAME_COLUMNS

# Maps each table name column to the <Object> attribute that holds its bracket-quoted identifier.
_ATTRIBUTES = dict(zip(TABLE_NAME_COLUMNS, ("Database", "Schema", "Table")))


def _normalize_bracketed_name(name: Column) -> Column:
    return F.when(
        name.like("[%]"), F.lower(F.substr(name, F.lit(2), F.length(name) - 2))
    )


def extract_referenced_tables(plan_xml: ColumnOrName) -> Column:
    """Return a plan's distinct, fully qualified tables as an array of structs, or null if its XML is unparseable.

    Temporary tables are excluded because they have no database or schema.
    """
    tables = F.transform(
        extract_attributes(plan_xml, "Object", list(_ATTRIBUTES.values())),
        lambda attrs: F.struct(
            *[
                _normalize_bracketed_name(attrs[f"_{key}"]).alias(name)
                for name, key in _ATTRIBUTES.items()
            ]
        ),
    )
    qualified_tables = F.filter(
        tables,
        lambda table: F.concat(
            *[table[name] for name in TABLE_NAME_COLUMNS]
        ).isNotNull(),
    )
    return F.array_distinct(qualified_tables)
