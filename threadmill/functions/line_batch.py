"""Vectorized parsing of XML lines with Arrow.

Nearly every line of a dump has the form ``<row A="..." B="..." />``. The fast path validates a whole batch with one
regular expression and extracts the values by splitting on quotes. Only the remaining lines fall back to the XML
parser, and the records among them are normalized to the same form so that both paths share the extraction code.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadmill.functions.xml import (
    ENVELOPE,
    MALFORMED,
    RECORD,
    is_envelope,
    line_record,
)

# XML escapes used in the dumps. The ampersand must come last to avoid double decoding.
_ESCAPES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#xA;": "\n",
    "&#xD;": "\r",
    "&amp;": "&",
}
_SIMPLE_VALUE_PATTERN = (
    r'(?:[^"<&\x00-\x1f\x{fffe}\x{ffff}]|' + "|".join(_ESCAPES) + ")*"
)
_SIMPLE_ROW_PATTERN = (
    rf'^[ \t]*<row(?: [A-Za-z_]\w*="{_SIMPLE_VALUE_PATTERN}")* ?/>[ \t]*$'
)
_LINE_KINDS = [RECORD, ENVELOPE, MALFORMED]


def _plain_spelling(attributes: dict[str, str]) -> str:
    escaped = {
        name: value.replace("&", "&amp;").replace('"', "&quot;")
        for name, value in attributes.items()
    }
    return (
        "<row"
        + "".join(f' {name}="{value}"' for name, value in escaped.items())
        + " />"
    )


def _unescape(values: pa.Array) -> pa.Array:
    if pc.any(pc.match_substring(values, "&")).as_py():
        for escape, character in _ESCAPES.items():
            values = pc.replace_substring(values, escape, character)
    return values


class LineBatch:
    """A parsed batch of lines, with the kind and attributes of each. ``is_utf8`` flags the lines that were valid UTF-8.

    Attributes are stored as three parallel arrays: the line index, the dictionary index of the name, and the index of
    the value among the quote-delimited tokens.
    """

    def __init__(self, lines: pa.Array, is_utf8: pa.Array) -> None:
        self._kind = np.full(len(lines), _LINE_KINDS.index(RECORD))
        tokens = pc.split_pattern(self._respell(lines, is_utf8), '"')
        self._pieces = tokens.flatten()
        line_idx = np.repeat(
            np.arange(len(lines)), pc.list_value_length(tokens).to_numpy() // 2
        )
        value_idx = 2 * np.arange(len(line_idx)) + line_idx + 1

        prefixes = self._pieces.take(value_idx - 1).dictionary_encode()
        parsed_names = [
            prefix.rpartition(" ")[2].removesuffix("=")
            for prefix in prefixes.dictionary.to_pylist()
        ]
        names = pa.array(parsed_names, pa.string()).dictionary_encode()
        self._names = names.dictionary
        name_idx = names.indices.take(prefixes.indices).to_numpy()

        keys = np.sort(line_idx * len(self._names) + name_idx)
        lines_with_duplicate_attrs = keys[1:][keys[1:] == keys[:-1]] // len(self._names)
        self._kind[lines_with_duplicate_attrs] = _LINE_KINDS.index(MALFORMED)
        is_record = self._kind[line_idx] == _LINE_KINDS.index(RECORD)
        self._line = line_idx[is_record]
        self._name = name_idx[is_record]
        self._value = value_idx[is_record]

    def _respell(self, lines: pa.Array, is_utf8: pa.Array) -> pa.Array:
        """Normalize every record to the simple ``<row ... />`` form and classify the non-record lines."""
        needs_parse = pc.invert(
            pc.and_(is_utf8, pc.match_substring_regex(lines, _SIMPLE_ROW_PATTERN))
        )
        normalized = []
        for index in pc.indices_nonzero(needs_parse).to_pylist():
            line = lines[index].as_py()
            attributes = line_record(line.encode()) if is_utf8[index].as_py() else None
            if attributes is None:
                self._kind[index] = _LINE_KINDS.index(
                    ENVELOPE if is_envelope(line) else MALFORMED
                )
            normalized.append(_plain_spelling(attributes or {}))
        return (
            pc.replace_with_mask(lines, needs_parse, pa.array(normalized, lines.type))
            if normalized
            else lines
        )

    def kinds(self) -> pa.Array:
        """Return the kind of each line: ``record``, ``envelope`` or ``malformed``."""
        return pa.array(_LINE_KINDS).take(self._kind)

    def values(self, attribute: str) -> pa.Array:
        """Return the decoded value of ``attribute`` for each line, or null where it is missing."""
        mask = self._name == self._names.index(attribute).as_py()
        if not mask.any():
            return pa.nulls(len(self._kind), self._pieces.type)
        indices = np.full(len(self._kind), -1)
        indices[self._line[mask]] = self._value[mask]
        return _unescape(self._pieces.take(pa.array(indices, mask=indices < 0)))

    def attributes(self) -> pa.Array:
        """Return a map of all decoded attributes for each line."""
        offsets = pa.array(
            np.searchsorted(self._line, np.arange(len(self._kind) + 1)), pa.int32()
        )
        return pa.MapArray.from_arrays(
            offsets,
            self._names.take(self._name),
            _unescape(self._pieces.take(self._value)),
        )

    def names(self, only_empty: bool = False) -> pa.Array:
        """Return the attribute names for each line, optionally only those whose value is the empty string."""
        selector = (
            pc.binary_length(self._pieces).to_numpy()[self._value] == 0
            if only_empty
            else slice(None)
        )
        offsets = np.searchsorted(self._line[selector], np.arange(len(self._kind) + 1))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._names.take(self._name[selector])
        )
