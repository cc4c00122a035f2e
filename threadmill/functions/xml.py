"""Parse and validate records in XML lines and documents using the standard library's expat parser."""

import re
from collections.abc import Iterable, Iterator
from xml.parsers import expat

RECORD = "record"
ENVELOPE = "envelope"
MALFORMED = "malformed"

_SPACE = r"[ \t\r\n]"
_ROOT_NAME = r"(?!row(?![\w.:-]))(?![\d.-])[\w.:-]++"
_DECLARATION = re.compile(rf"<\?xml{_SPACE}[^<>?]*+\?>")
_ENVELOPE = re.compile(
    rf"\ufeff?{_SPACE}*+(?:{_DECLARATION.pattern}|<{_ROOT_NAME}{_SPACE}*+/?>|</{_ROOT_NAME}{_SPACE}*+>)?{_SPACE}*+"
)


def _looks_like_utf16(data: bytes) -> bool:
    """Check for leading bytes that make expat switch to UTF-16 even when configured for UTF-8."""
    return any(byte in b"\x00\xfe\xff" for byte in data[:2])


def line_record(line: bytes) -> dict[str, str] | None:
    """Parse a line into a record's attributes, or return None if it is not a record.

    A record is a single well-formed element that is named ``row`` or has attributes.
    """
    if _looks_like_utf16(line):
        return None
    elements = []
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = lambda *element: elements.append(element)
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    name, attributes = elements[0]
    return attributes if name == "row" or attributes else None


def is_envelope(line: str) -> bool:
    """Return whether a line is part of the envelope: blank, an XML declaration or a bare tag not named ``row``."""
    return _ENVELOPE.fullmatch(line) is not None


def is_well_formed(document: bytes) -> bool:
    """Return whether the bytes are a single well-formed UTF-8 XML document."""
    try:
        expat.ParserCreate("utf-8").Parse(document, True)
    except expat.ExpatError:
        return False
    return not _looks_like_utf16(document)


def iter_root_children(chunks: Iterable[bytes]) -> Iterator[dict[str, str]]:
    """Yield the attributes of each direct child of the root. Raises ``ExpatError`` on reaching malformed input."""
    open_elements: list[str] = []
    children: list[dict[str, str]] = []

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        if len(open_elements) == 1:
            children.append(attributes)
        open_elements.append(name)

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda name: open_elements.pop()
    for index, chunk in enumerate(chunks):
        if index == 0 and _looks_like_utf16(chunk):
            raise expat.ExpatError("not UTF-8")
        parser.Parse(chunk, False)
        yield from children
        children.clear()
    parser.Parse(b"", True)
    yield from children


def get_parse_error(line: str) -> str:
    """Return the reason a malformed line was rejected, using expat's error message when there is one."""
    try:
        expat.ParserCreate("utf-8").Parse(line, True)
    except expat.ExpatError as error:
        return expat.errors.messages[error.code]
    return (
        "invalid encoding"
        if "\0" in line or "\N{REPLACEMENT CHARACTER}" in line
        else "element is no record"
    )
