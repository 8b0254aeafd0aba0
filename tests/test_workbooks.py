"""Workbooks whose cells are typed as spreadsheets type them: serial dates with
a date style, and numbers that may have an exponent. The sheet is made up here."""

import os
import zipfile
from datetime import datetime

from revlens.sources.workbooks import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
STYLES = f"""<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="171" formatCode="[Red]0.00&quot; days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>"""


def write_workbook(path, rows):
    sheet = "".join(f"<row>{''.join(cells)}</row>" for cells in rows)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/styles.xml", STYLES)
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")


def test_serial_dates_and_exponents(spark, scratch):
    text = lambda ref, value: f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    number = lambda ref, value, style: f'<c r="{ref}" s="{style}"><v>{value}</v></c>'
    write_workbook(os.path.join(scratch, "sales.xlsx"), [
        [text("A1", "date"), text("B1", "revenue")],
        [number("A2", "45366", 1), number("B2", "1.25E-2", 3)],
        [number("A3", "45366.75", 2), number("B3", "45366", 0)],
        [text("A4", "2024-03-17"), number("B4", "1.5E+3", 0)]])
    rows = sorted((r.date, r.revenue) for r in read_workbooks(spark, scratch, "a").collect())
    assert rows == [(datetime(2024, 3, 15), 0.0125), (datetime(2024, 3, 15, 18), 45366.0), (datetime(2024, 3, 17), 1500.0)]
