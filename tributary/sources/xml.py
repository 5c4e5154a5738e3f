"""Split XML files into records.

Spark's XML reader requires exact names and loses the order of differently named children, which
does not suit these feeds. Files are therefore split into records in Python, and fields are then
extracted with the expressions in :mod:`tributary.functions.xml`. Namespaces are dropped.

A pull parser reads each file incrementally and releases elements once they are processed, so memory
usage depends on the largest record rather than the file size.
"""

import json
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, get, lit, sha1, split, to_json

from tributary.functions.xml import ELEMENTS_TYPE
from tributary.session import materialize
from tributary.sources.unpack import (
    get_file_column_name,
    open_binary_stream,
    flat_map_column,
)

FileSource = bytes | str | None
Fields = dict[str, str]

READ_CHUNK_BYTES = 1 << 16

_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError)


class _PathMatcher(NamedTuple):
    """Case-insensitive matcher for a path such as ``Positions/FrameSet`` or ``//Person|Player``."""

    text: str
    steps: list[list[str]]

    @classmethod
    def of(cls, text: str) -> Self:
        return cls(
            text,
            [step.split("|") for step in text.removeprefix("//").lower().split("/")],
        )

    def leads_to(self, element_stack: list[Element]) -> bool:
        """Return whether the path matches the last element of a stack that starts at the root."""
        elements = (
            element_stack[-1:] if self.text.startswith("//") else element_stack[1:]
        )
        return len(elements) == len(self.steps) and all(
            element.tag.lower() in names
            for element, names in zip(elements, self.steps, strict=True)
        )


@dataclass
class _AncestorFields:
    """The inheritable fields parsed so far from an open element."""

    place: int
    attributes: Fields
    of_children: Fields = field(default_factory=dict)
    of_metadata: Fields = field(default_factory=dict)
    first_handed: Fields | None = None

    @property
    def fields(self) -> Fields:
        return self.of_metadata | self.of_children | self.attributes


class _InheritedFieldResolver:
    """Resolve fields from open ancestors and their ``MetaData``; the nearest takes precedence.

    A field may appear after the records that inherit it. A first pass over the file stores the
    fields of the few affected ancestors in ``late``, and the second pass looks them up there.
    """

    def __init__(self) -> None:
        self.holders: list[_AncestorFields] = []
        self.late: dict[int, Fields] = {}

    def enter(self, event_index: int, element: Element) -> None:
        self.holders.append(
            _AncestorFields(event_index, _filter_non_blank_fields(element.items()))
        )

    def leave(self, element: Element) -> None:
        current = self.holders.pop()
        if current.first_handed is not None and current.first_handed != current.fields:
            self.late[current.place] = current.fields
        for parent in self.holders[-1:]:
            if element.text and element.text.strip():
                parent.of_children.setdefault(element.tag.lower(), element.text)
            if element.tag.lower() == "metadata":
                parent.of_metadata |= current.of_children | current.attributes

    def hand_down(self) -> Fields:
        inherited = {}
        for ancestor in self.holders:
            if ancestor.first_handed is None:
                ancestor.first_handed = self.late.get(ancestor.place, ancestor.fields)
            inherited |= ancestor.first_handed
        return inherited


def _iter_records(
    file: FileSource,
    paths: Sequence[_PathMatcher],
    resolver: _InheritedFieldResolver | None,
) -> Iterator[tuple[str, int, Fields | None, Element]]:
    """Yield each record's path, number, inherited fields and element when its end tag is parsed."""
    record_tags = {name for path in paths for name in path.steps[-1]}
    element_stack = []
    open_records = []
    counts = Counter()
    with open_binary_stream(file) as stream:
        for event_index, (event, element) in enumerate(
            ElementTree.iterparse(stream, ("start", "end"))
        ):
            if event == "start":
                _drop_namespaces(element)
                element_stack.append(element)
                if resolver:
                    resolver.enter(event_index, element)
                for path in paths if element.tag.lower() in record_tags else ():
                    if path.leads_to(element_stack):
                        open_records.append((element, path.text, counts[path.text]))
                        counts[path.text] += 1
                continue
            element_stack.pop()
            if resolver:
                resolver.leave(element)
            while open_records and open_records[-1][0] is element:
                _, path, record_no = open_records.pop()
                yield path, record_no, resolver and resolver.hand_down(), element
            if element_stack and not open_records:
                # Earlier siblings were already removed, so this element is its parent's first child.
                del element_stack[-1][0]


def _drop_namespaces(element: Element) -> None:
    element.tag = element.tag.rpartition("}")[2]
    if "{" in "".join(element.keys()):
        element.attrib = {
            name.rpartition("}")[2]: value for name, value in element.items()
        }


def _filter_non_blank_fields(pairs: list[tuple[str, str | None]]) -> Fields:
    return {name.lower(): value for name, value in pairs if value and value.strip()}


def _extract_fields(element: Element) -> Fields:
    """Return an element's non-blank attributes and child text values, keyed by lowercase name."""
    return _filter_non_blank_fields(
        [*((child.tag, child.text) for child in reversed(element)), *element.items()]
    )


def _extract_children(record: Element) -> list[tuple]:
    return [
        (child.tag.lower(), list(_extract_fields(child).items())) for child in record
    ]


def _flatten_elements(record: Element) -> list[tuple]:
    elements = list(record.iter())
    parent_indices = {
        child: index for index, parent in enumerate(elements) for child in parent
    }
    return [
        (element.tag, parent_indices.get(element), element.items(), element.text)
        for element in elements
    ]


def _to_xml_string(record: Element) -> str:
    record_copy = copy(record)
    record_copy.tail = None
    return ElementTree.tostring(record_copy, encoding="unicode")


def _to_json_value(element: Element) -> dict | str | None:
    """Convert an element to a JSON-serializable value, grouping same-named children into a list."""
    text = (element.text or "").strip() or None
    if not element.attrib and len(element) == 0:
        return text
    prefix = "@" if len(element) else ""
    children = defaultdict(list)
    for child in element:
        children[child.tag].append(_to_json_value(child))
    return (
        {prefix + name: value for name, value in element.items()}
        | {
            name: values[0] if len(values) == 1 else values
            for name, values in children.items()
        }
        | ({"text": text} if text else {})
    )


def _to_json_string(record: Element) -> str:
    return json.dumps(_to_json_value(record), ensure_ascii=False)


# Supported record output formats: column name -> (Spark type, converter).
_OUTPUT_FORMATS = {
    "elements": (ELEMENTS_TYPE, _flatten_elements),
    "fields": ("map<string, string>", _extract_fields),
    "children": (
        "array<struct<name: string, fields: map<string, string>>>",
        _extract_children,
    ),
    "raw_xml": ("string", _to_xml_string),
    "record_json": ("string", _to_json_string),
}


def parse_xml_records(
    files: DataFrame,
    *paths: str,
    forms: Sequence[str] = ("elements",),
    inherit: bool = True,
) -> DataFrame:
    """Return one row per element matching ``paths``, with a column for each format in ``forms``.

    Paths are relative to the root element, with ``/`` between names and ``|`` between alternatives;
    ``//name`` matches at any depth. ``record_path`` is the matched path, and ``record_no`` counts
    from 0 per file and path. With ``inherit``, ``inherited`` holds the fields of the record's
    ancestors. Each file also produces a status row with a null ``record_no``, whose ``error`` is
    set if the file is malformed. Files are read from ``content`` or, for any size, from ``path``.
    """
    schema = (
        "error string, record_path string, record_no int, inherited map<string, string>"
    )
    schema += "".join(
        f", {output_format} {_OUTPUT_FORMATS[output_format][0]}"
        for output_format in forms
    )
    parse_file = partial(records_in, paths=paths, forms=forms, inherit=inherit)
    return flat_map_column(files, get_file_column_name(files), parse_file, schema)


def records_in(
    file: FileSource, paths: Sequence[str], forms: Sequence[str], inherit: bool
) -> Iterator[tuple]:
    """Yield the rows of one file, validating it first so that a truncated file yields no records."""
    [(error,)] = _check_well_formed(file)
    yield error, *[None] * (3 + len(forms))
    if error:
        return
    matchers = [_PathMatcher.of(path) for path in paths]
    resolver = _InheritedFieldResolver() if inherit else None
    if resolver:
        deque(_iter_records(file, matchers, resolver), maxlen=0)
    for *metadata, record in _iter_records(file, matchers, resolver):
        yield None, *metadata, *(
            _OUTPUT_FORMATS[output_format][1](record) for output_format in forms
        )


def _check_well_formed(file: FileSource) -> Iterator[tuple]:
    """Yield the file's parse error or ``None``. A target with no handlers avoids building a tree."""
    parser = ElementTree.XMLParser(target=object())
    with open_binary_stream(file) as stream:
        try:
            while chunk := stream.read(READ_CHUNK_BYTES):
                parser.feed(chunk)
            parser.close()
        except _PARSE_ERRORS as error:
            yield (str(error),)
        else:
            yield (None,)


def check_files(files: DataFrame) -> DataFrame:
    """Replace the file column with an ``error`` column, which is null for well-formed files."""
    return flat_map_column(
        files, get_file_column_name(files), _check_well_formed, "error string"
    )


@dataclass(frozen=True)
class XmlSnapshot:
    """The records from each scope's latest well-formed file, plus the malformed files."""

    records: DataFrame
    malformed: DataFrame


def build_xml_snapshot(
    files: DataFrame,
    *paths: str,
    forms: Sequence[str] = ("elements",),
    inherit: bool = False,
    check: Callable[[DataFrame], DataFrame] = lambda files: materialize(
        check_files(files)
    ),
) -> XmlSnapshot:
    """Build a snapshot of feeds in which a refetched file supersedes the previous version.

    Superseded files only go through ``check``, which may cache its results across runs. The latest
    files are parsed each time ``records`` is evaluated, so persist it if it is needed more than
    once.
    """
    checked_files = check(files)
    valid_by_scope = checked_files.filter(col("error").isNull()).groupBy(
        "feed", "scope_key"
    )
    latest_files = files.join(
        valid_by_scope.agg(F.max("file_id").alias("file_id")), "file_id", "left_semi"
    )
    records = parse_xml_records(
        latest_files, *paths, forms=forms, inherit=inherit
    ).dropna(subset="record_no")
    return XmlSnapshot(records.drop("error"), checked_files.dropna(subset="error"))


def provenance_columns(parameter_names: Sequence[str]) -> list[Column]:
    """Return provenance columns. ``parameter_names`` label the ``/``-separated ``scope_key`` parts."""
    values = split("scope_key", "/", len(parameter_names))
    map_args = [
        arg
        for index, name in enumerate(parameter_names)
        for arg in (lit(name), get(values, index))
    ]
    return [
        col("feed").alias("source"),
        create_map(*map_args).alias("request_parameters"),
        col("raw_xml"),
        col("fetched_at").alias("retrieved_at"),
    ]


def surrogate_id() -> Column:
    """Return a deterministic surrogate key: the SHA-1 of the record's scope and content."""
    return sha1(to_json(array("scope_key", "raw_xml")))
