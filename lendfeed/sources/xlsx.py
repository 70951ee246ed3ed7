"""Parse the bytes of an .xlsx file (ECMA-376) into blocks of string cells. Type casting happens later, in Spark."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from typing import IO
from xml.etree.ElementTree import Element, fromstring, iterparse

BLOCK_BYTES = 256 * 1024

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_SHEET_DATA = re.compile(rb"<((?:\w+:)?)sheetData\b[^>]*>")
_ROW_START = re.compile(rb"""<(?:\w+:)?row(?=[\s/>])(?:[^>]*?\sr=["'](\d+))?""")


def _split_sheet_xml(sheet: IO[bytes], chunk_size: int) -> Iterator[bytes]:
    """Split sheet XML at row boundaries into small well-formed documents to avoid loading it all into memory."""
    buffer = sheet.read(chunk_size)
    while next_bytes := sheet.read(chunk_size):
        if opening_tag := _SHEET_DATA.search(buffer):
            prefix = opening_tag[1]
            rows, row_end, remainder = buffer.rpartition(b"</%srow>" % prefix)
            if row_end and b"</%ssheetData>" % prefix not in rows:
                yield rows + row_end + b"</%ssheetData></%sworksheet>" % (
                    prefix,
                    prefix,
                )
                buffer = buffer[: opening_tag.end()] + remainder
        buffer += next_bytes
    yield buffer


def _last_row_no(chunk: bytes, row_no: int) -> int:
    """Return the last row number in a chunk that follows ``row_no``, counting rows that have no explicit number."""
    tail_row_nos = _ROW_START.findall(chunk[-4096:])
    for explicit_row_no in (
        tail_row_nos if any(tail_row_nos) else _ROW_START.findall(chunk)
    ):
        row_no = int(explicit_row_no or row_no + 1)
    return row_no


def _normalize_iso_timestamp(value: str) -> str:
    """Convert an ISO date cell to UTC, rounded to the nearest second. Naive timestamps are treated as UTC."""
    try:
        dt = datetime.fromisoformat(value) + timedelta(milliseconds=500)
        return (
            (dt.astimezone(UTC) if dt.tzinfo else dt)
            .replace(microsecond=0, tzinfo=None)
            .isoformat(" ")
        )
    except (OverflowError, ValueError):
        return value


class Workbook:
    """Reader for a workbook's sheets in tab order. Chart sheets have no header. Raises if the workbook is invalid."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values())["officeDocument"]
        workbook = self._xml(workbook_part)
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())
        namespace = workbook.tag.removesuffix("workbook")
        if namespace == workbook.tag:
            raise ValueError("the archive holds no workbook")
        # Qualified tags for cell, value, inline string, shared string, text and rich text run elements.
        tags = [namespace + tag for tag in ("c", "v", "is", "si", "t", "r")]
        self._c, self._v, self._is, self._si, self._t, self._r = tags

        self._sheets = []
        for sheet_no, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet"), 1):
            sheet_type, part = relationships[
                next(value for name, value in sheet.items() if name.endswith("}id"))
            ]
            self._sheets.append(
                (
                    sheet_no,
                    sheet.get("name"),
                    None if sheet_type == "chartsheet" else part,
                )
            )
        self._strings = (
            list(self._shared_strings(parts["sharedStrings"]))
            if "sharedStrings" in parts
            else []
        )
        self._date_styles = (
            self._find_date_styles(self._xml(parts["styles"]))
            if "styles" in parts
            else set()
        )
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._columns: dict[str, int] = {}

    def blocks(
        self, shard_index: int = 0, num_shards: int = 1, block_bytes: int = BLOCK_BYTES
    ) -> Iterator[dict]:
        """Yield one shard's blocks of data rows, each with its sheet's header.

        Blocks are assigned to shards round-robin, and every sheet has at least one block. Cells are aligned with the
        header. Cells beyond the last header column are dropped, but their row still counts as a data row.
        """
        for sheet_no, sheet_name, part in self._sheets:
            if part is None:
                yield {
                    "sheet_no": sheet_no,
                    "sheet_name": sheet_name,
                    "header": None,
                    "rows": [],
                }
                continue
            header, row_no = [], 0
            with self._archive.open(part) as sheet:
                for chunk_index, chunk in enumerate(
                    _split_sheet_xml(sheet, block_bytes), sheet_no
                ):
                    in_shard = chunk_index % num_shards == shard_index
                    if not in_shard and row_no:
                        row_no = _last_row_no(chunk, row_no)
                        continue
                    rows = []
                    for row in fromstring(chunk).iterfind("{*}sheetData/{*}row"):
                        row_no = int(row.get("r") or row_no + 1)
                        cells = self._cells(row)
                        if cells and row_no == 1:
                            header = [
                                cells.get(column) for column in range(max(cells) + 1)
                            ]
                        elif cells:
                            rows.append(
                                (row_no, list(map(cells.get, range(len(header)))))
                            )
                    if in_shard:
                        yield {
                            "sheet_no": sheet_no,
                            "sheet_name": sheet_name,
                            "header": header,
                            "rows": rows,
                        }

    def _xml(self, part: str) -> Element:
        return fromstring(self._archive.read(part))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as ``{id: (type, target part)}``."""
        folder, name = posixpath.split(part)
        return {
            relationship.get("Id"): (
                posixpath.basename(relationship.get("Type")),
                posixpath.normpath(
                    posixpath.join(folder, relationship.get("Target"))
                ).lstrip("/"),
            )
            for relationship in self._xml(
                posixpath.join(folder, "_rels", name + ".rels")
            )
        }

    def _shared_strings(self, part: str) -> Iterator[str]:
        """Yield shared strings in index order, discarding the parsed XML because it is far larger than the text."""
        with self._archive.open(part) as file:
            for _, element in iterparse(file):
                if element.tag == self._si:
                    yield self._joined_runs(element)
                    element.clear()

    @staticmethod
    def _find_date_styles(styles: Element) -> set[str]:
        """Return the indexes of date and time cell styles. Only the style distinguishes a date from a number."""
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.get("numFmtId"))] = any(
                letter in code.lower() for letter in "ymdhs"
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        ]
        return {
            str(style)
            for style, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _cells(self, row: Element) -> dict[int, str]:
        """Return a row's non-empty cells, keyed by zero-based column index."""
        cells, column = {}, -1
        for cell in row.findall(self._c):
            address = cell.get("r")
            column = (
                self._column(address.rstrip("0123456789")) if address else column + 1
            )
            if text := self._text(cell):
                cells[column] = text
        return cells

    def _column(self, letters: str) -> int:
        if letters not in self._columns:
            if not re.fullmatch("[A-Z]{1,3}", letters):
                raise ValueError(f"no such column: {letters[:10]}")
            self._columns[letters] = (
                sum(
                    (ord(c) - ord("A") + 1) * 26**n for n, c in enumerate(letters[::-1])
                )
                - 1
            )
        return self._columns[letters]

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_runs, cell.findall(self._is)))
        value = cell.findtext(self._v)
        if not value or cell_type == "e":
            return None
        if cell_type == "n":
            return (
                self._time_text(value)
                if cell.get("s", "0") in self._date_styles
                else value
            )
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "true" if value in ("1", "true") else "false"
        return _normalize_iso_timestamp(value) if cell_type == "d" else value

    def _joined_runs(self, element: Element) -> str:
        """Concatenate a string element's text and rich text runs, excluding phonetic hints."""
        text = element.findtext(self._t, "")
        for run in element.findall(self._r):
            text += run.findtext(self._t, "")
        return text

    def _time_text(self, serial_date: str) -> str:
        try:
            return (
                self._day_zero
                + timedelta(seconds=math.floor(float(serial_date) * 86400 + 0.5))
            ).isoformat(" ")
        except (OverflowError, ValueError):
            return serial_date
