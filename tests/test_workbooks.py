"""Workbook decoding on small made-up .xlsx files."""

import io
import os
import tempfile
import zipfile

from fleetlens.sources.workbooks import decode_workbook, load_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_xlsx(sheet_xml: str, date1904: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                   f'<workbookPr date1904="{1 if date1904 else 0}"/>'
                   '<sheets><sheet name="Bookings" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}"><si><t>Booking Ref</t></si><si><t>Pickup Date</t></si>'
                   '<si><t>Paid</t></si><si><t>Rate</t></si>'
                   '<si><r><t>BK-</t></r><r><t>0001</t></r></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet xmlns="{MAIN}"><numFmts count="1">'
                   '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                   '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/>'
                   '</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}'
                   '</sheetData></worksheet>')
    return buf.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
    '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
    '<row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2" s="1"><v>45351</v></c>'
    '<c r="C2" t="b"><v>1</v></c><c r="D2"><f>40+5.5</f><v>45.5</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>BK-0002</t></is></c>'
    '<c r="B4" s="2"><v>45351.5</v></c><c r="D4" t="str"><f>"n"&amp;"a"</f><v>na</v></c></row>'
)


def test_decode_cell_kinds_and_sparse_rows():
    rows = {r[2]: r for r in decode_workbook("book.xlsx", make_xlsx(SHEET))}
    assert set(rows) == {2, 4}
    assert rows[2][3] == {"Booking Ref": "BK-0001", "Pickup Date": "2024-02-29", "Paid": "TRUE",
                          "Rate": "45.5"}
    assert rows[4][3] == {"Booking Ref": "BK-0002", "Pickup Date": "2024-02-29 12:00:00",
                          "Rate": "na"}
    assert rows[2][1] == "Bookings"


def test_decode_1904_date_system():
    rows = decode_workbook("b.xlsx", make_xlsx(SHEET, date1904=True))
    assert {r[2]: r[3]["Pickup Date"] for r in rows}[2] == "2028-03-01"


def test_load_workbooks_reads_a_folder_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    for i in range(3):
        with open(os.path.join(folder, f"desk{i}.xlsx"), "wb") as fh:
            fh.write(make_xlsx(SHEET))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    got = load_workbooks(spark, folder).collect()
    assert len(got) == 6
    assert {r.source_file for r in got} == {"desk0.xlsx", "desk1.xlsx", "desk2.xlsx"}


def test_a_damaged_workbook_is_reported_and_the_others_are_read(spark, tmp_path):
    for name, content in (("good.xlsx", make_xlsx(SHEET)), ("cut.xlsx", make_xlsx(SHEET)[:200]), ("text.xlsx", b"not a workbook")):
        (tmp_path / name).write_bytes(content)
    rows = load_workbooks(spark, str(tmp_path)).collect()
    assert {r.source_file: r.error is None for r in rows} == {"good.xlsx": True, "cut.xlsx": False, "text.xlsx": False}
    assert len(rows) == 4 and all("zip" in r.error for r in rows if r.error)
