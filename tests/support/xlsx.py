"""Helpers for building small .xlsx files."""

import io
import zipfile
from datetime import datetime
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

MAIN_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles: 0 is general, 1 a built-in date, 2 a custom date, and 3 a number format with date characters as literals.
_STYLES_XML = f"""<styleSheet xmlns="{MAIN_NAMESPACE}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;\\h"/>
</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(NamedTuple):
    """A cell defined by its raw attributes and inner XML."""

    attributes: str
    inner: str


def _links(*relationships: tuple[str, str]) -> str:
    items = [
        f'<Relationship Id="id{n}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(relationships)
    ]
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(items)}</Relationships>'


def _encode_cell(value, shared_strings: dict[str, int]) -> RawCell:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return RawCell('t="b"', f"<v>{value:d}</v>")
    if isinstance(value, datetime):
        return RawCell(
            's="1"',
            f"<v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400!r}</v>",
        )
    if isinstance(value, str):
        return RawCell(
            't="s"', f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>"
        )
    return RawCell("", f"<v>{value}</v>")


def _sheet(rows: list[list], shared_strings: dict[str, int]) -> str:
    row_elements = []
    for row_no, row in enumerate(rows, 1):
        cells = [
            (chr(ord("A") + column_idx), _encode_cell(value, shared_strings))
            for column_idx, value in enumerate(row)
            if value is not None
        ]
        xml = "".join(
            f'<c r="{column}{row_no}" {cell.attributes}>{cell.inner}</c>'
            for column, cell in cells
        )
        row_elements.append(f'<row r="{row_no}">{xml}</row>' if cells else "")
    return f'<worksheet xmlns="{MAIN_NAMESPACE}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'


def workbook(sheets: dict[str, list[list] | str], properties: str = "") -> bytes:
    """Build a workbook from named sheets given as rows or raw XML. Sheet parts are numbered in reverse tab order."""
    shared_strings: dict[str, int] = {}
    part_names = [
        f"worksheets/sheet{number}.xml" for number in range(len(sheets), 0, -1)
    ]
    contents = [
        rows if isinstance(rows, str) else _sheet(rows, shared_strings)
        for rows in sheets.values()
    ]
    parts = {f"xl/{name}": xml for name, xml in zip(part_names, contents)}
    tabs = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    items = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>{tabs}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            *[
                ("chartsheet" if "<chartsheet" in xml else "worksheet", name)
                for name, xml in zip(part_names, contents)
            ],
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NAMESPACE}">{items}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
