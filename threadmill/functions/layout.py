"""Classify an XML file's layout using only its skipped (non-record) lines.

Removing complete child elements from the root leaves a document well-formed. The non-record lines are therefore parsed
as a standalone document, and the offsets of the removed records are checked against its tokens.
"""

from collections import deque
from collections.abc import Iterable
from typing import NamedTuple
from xml.parsers import expat

# PLAIN: well-formed, and the record lines are the root's children. DAMAGED: malformed. DOUBTFUL: needs a full parse.
PLAIN = "plain"
DAMAGED = "damaged"
DOUBTFUL = "doubtful"

# Markup to detect in record lines: delimiters that would close an enclosing comment, CDATA section or processing
# instruction, and declarations that are only valid in the prolog.
CLOSING_DELIMITERS = ("-->", "]]>", "?>")
PROLOG_MARKUP = ("<?xml", "<!DOCTYPE")


class RecordLineStats(NamedTuple):
    """Summary of a file's record lines: count, first and last ID, and flags for closing delimiters or prolog markup."""

    count: int
    first: int | None
    last: int | None
    close_markup: bool
    have_prolog: bool


class _EnvelopeTracker:
    """Tokenize the skipped lines and track where the gaps between them fall in the document structure."""

    def __init__(self) -> None:
        self.parser = expat.ParserCreate("utf-8")
        self.parser.DefaultHandler = self._token
        self.gaps: deque[int] = deque()
        self.depth = 0
        self.has_root = self.has_doctype = self.has_other_records = (
            self.has_gap_outside
        ) = False

    def _token(self, text: str) -> None:
        start = self.parser.CurrentByteIndex
        while self.gaps and self.gaps[0] < start + len(text.encode()):
            if self.gaps.popleft() > start and text.startswith("<"):
                self.has_other_records = True
            elif self.depth == 0:
                self.has_gap_outside = True
        self.has_doctype |= text.startswith("<!DOCTYPE")
        self.has_other_records |= text.startswith("<![")
        if text.startswith("</"):
            self.depth -= 1
        elif text.startswith("<") and not text.startswith(("<!", "<?")):
            self.has_other_records |= self.has_root
            self.has_root = True
            self.depth += not text.endswith("/>")


def classify_layout(
    skipped_lines: Iterable[tuple[int, str]], stats: RecordLineStats
) -> str:
    """Classify a file from the ordered ``(line_id, text)`` pairs of all its skipped lines, in constant memory.

    Any gap between line IDs may contain records.
    """
    tracker = _EnvelopeTracker()
    offset = 0
    prev_id = float("-inf")
    opens_markup = False
    try:
        for line_id, text in skipped_lines:
            if (
                stats.count
                and line_id > max(prev_id + 1, stats.first)
                and prev_id < stats.last
            ):
                tracker.gaps.append(offset)
            opens_markup |= "<!" in text or (
                "<?" in text and "?>" not in text.rpartition("<?")[2]
            )
            if "\0" in text:
                return DAMAGED
            tracker.parser.Parse(line := f"{text}\n".encode(), False)
            offset, prev_id = offset + len(line), line_id
        tracker.parser.Parse(b"", True)
    except expat.ExpatError:
        record_may_be_root = not tracker.has_root and (
            stats.count == 1 or (stats.count > 1 and opens_markup)
        )
        is_conclusive = not (
            record_may_be_root
            or tracker.has_doctype
            or (opens_markup and stats.close_markup)
        )
        return DAMAGED if is_conclusive else DOUBTFUL
    if tracker.has_other_records or tracker.has_doctype or stats.have_prolog:
        return DOUBTFUL
    return (
        DAMAGED
        if tracker.has_gap_outside or (stats.count and stats.last > prev_id)
        else PLAIN
    )
