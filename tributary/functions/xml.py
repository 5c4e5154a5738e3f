"""Look up fields in XML records whose naming and structure vary between files.

A record is an array of its elements in document order (``ELEMENTS_TYPE``), root first. Name
matching is case-insensitive. Lookups return trimmed text and skip blank values.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    flatten,
    get,
    lower,
    map_entries,
    struct,
    transform,
    when,
)

from tributary.functions.text import strip

ELEMENTS_TYPE = "array<struct<name: string, parent: int, attributes: map<string, string>, text: string>>"


@dataclass(frozen=True, eq=False)
class Xml:
    """The root element of a record, or a descendant reached through :attr:`first_child`."""

    elements: Column
    position: int = 0

    @property
    def first_child(self) -> "Xml":
        position = self.position + 1
        is_child = get(self.elements, position)["parent"] == self.position
        return Xml(when(is_child, self.elements), position)

    @property
    def name(self) -> Column:
        return get(self.elements, self.position)["name"]

    @property
    def attributes(self) -> Column:
        return get(self.elements, self.position)["attributes"]

    def is_named(self, name: str) -> Column:
        return lower(self.name).eqNullSafe(name.lower())

    def children(self, name: str) -> Column:
        """Return the direct child elements with the given name."""
        return F.filter(
            self.elements,
            lambda child: (child["parent"] == self.position)
            & _matches_any_name(child["name"], (name,)),
        )

    def attribute(self, name: str) -> Column:
        return get_attribute(self.attributes, name)

    def field(self, name: str) -> Column:
        """Return the named attribute, falling back to the text of a direct child with that name."""
        child_entries = transform(self.children(name), _text_entry)
        return coalesce(self.attribute(name), _first_value(child_entries, (name,)))

    def find(self, *names: str) -> Column:
        """Return the first attribute or element text in the record that matches any of ``names``."""

        def to_entries(element: Column) -> Column:
            return array_append(
                map_entries(element["attributes"]), _text_entry(element)
            )

        return _first_value(flatten(transform(self.elements, to_entries)), names)


def get_attribute(attributes: Column, name: str) -> Column:
    return _first_value(map_entries(attributes), (name,))


def _matches_any_name(name: Column, names: tuple[str, ...]) -> Column:
    return lower(name).isin([candidate.lower() for candidate in names])


def _text_entry(element: Column) -> Column:
    return struct(element["name"].alias("key"), element["text"].alias("value"))


def _first_value(entries: Column, names: tuple[str, ...]) -> Column:
    matching_entries = F.filter(
        entries,
        lambda entry: _matches_any_name(entry["key"], names)
        & (strip(entry["value"]) != ""),
    )
    return strip(get(matching_entries, 0)["value"])
