"""Readers: workbook folders, and the drill-down row against the reports it combines."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import time
import zipfile
from xml.parsers import expat

import pytest

from deskmetrics.operators import technicians
from deskmetrics.plans import ticket_reports
from deskmetrics.sources import jdbc, workbooks
from deskmetrics.sources.files import load_tickets, scan_csv
from deskmetrics.sources.workbooks import scan_workbooks, sheet_rows

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheet_rows: str, shared: list[str]) -> bytes:
    """A minimal workbook: one sheet, shared strings, style 1 showing a date."""
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets>'
            '<sheet name="Tickets" sheetId="1" r:id="rId7"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_PKG}"><Relationship Id="rId7" Type="{_REL}/worksheet" '
            'Target="worksheets/data.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">'
        + "".join(f"<si><t>{s}</t></si>" for s in shared)
        + "</sst>",
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
            "</styleSheet>"
        ),
        "xl/worksheets/data.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in parts.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_workbook_folder_reads_first_sheet_as_text(spark, tmp_path):
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2" s="1"><v>45306.5</v></c>'
        '<c r="C2" t="inlineStr"><is><t xml:space="preserve"> 24 </t></is></c></row>'
        '<row r="3"><c r="A3"><v>1001</v></c><c r="C3" t="b"><v>1</v></c></row>'
    )
    (tmp_path / "one.xlsx").write_bytes(workbook(rows, ["Dispatch No.", "Date", "RESPONSETIME", "DISP-1"]))
    second = '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>1</v></c></row>'
    (tmp_path / "two.XLSX").write_bytes(workbook(second, ["Dispatch No.", "DISP-2"]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    df = scan_workbooks(spark, str(tmp_path))
    assert df.columns[:3] == ["Dispatch No.", "Date", "RESPONSETIME"]
    got = sorted((r["Dispatch No."], r["Date"], r["RESPONSETIME"]) for r in df.collect())
    assert got == [("1001", None, "TRUE"), ("DISP-1", "2024-01-15 12:00:00", " 24 "), ("DISP-2", None, None)]


@pytest.mark.parametrize("read_bytes", [7, 1 << 16])
def test_sheet_cells_keep_their_places_and_texts(monkeypatch, read_bytes):
    monkeypatch.setattr(workbooks, "READ_BYTES", read_bytes)
    rows = (
        '<row r="1">\n <c r="A1" t="inlineStr">\n <is>\n <r><t>a &amp; </t></r> <r><t>b</t></r>\n </is>\n </c>\n <c r="AB1"><f>1+1</f><v>2</v></c></row>'
        '<row><c t="inlineStr"><is><t/></is></c><c t="inlineStr"/><c><v/></c><c t="str"><f>A1</f><v>x</v></c></row>'
        '<row r="3"/><row r="4"><c r="C4"><v>7</v></c><c r="A4" t="s"><v>0</v></c></row>'
    )
    content = workbook(rows, ["shared"])
    assert list(sheet_rows(content)) == [["a & b", *[None] * 26, "2"], ["", None, None, "x"], [], ["shared", None, "7"]]
    assert list(sheet_rows(content, limit=1)) == [["a & b", *[None] * 26, "2"]]


def test_workbook_columns_follow_each_header(spark, tmp_path):
    def line(*texts):
        return "<row>" + "".join(f'<c t="inlineStr"><is><t>{t}</t></is></c>' if t else "<c/>" for t in texts) + "</row>"

    (tmp_path / "a.xlsx").write_bytes(workbook(line("Status", "Date", "Status") + line("Open", "d1", "Closed") + line("", "") + line("Open", "d2"), []))
    (tmp_path / "b.xlsx").write_bytes(workbook(line("Date", "", "status") + line("d3", "under no header", "New"), []))
    got = scan_workbooks(spark, str(tmp_path))
    assert got.columns == ["Status", "Date", "status", "source_path", "sheet_row"]
    assert sorted((r[1], r[0], r[2], r[4]) for r in got.collect()) == [("d1", "Closed", None, 1), ("d2", None, None, 3), ("d3", None, "New", 1)]
    chosen = scan_workbooks(spark, str(tmp_path), columns=["Date", "Absent"])
    assert sorted(tuple(r)[:2] for r in chosen.collect()) == [("d1", None), ("d2", None), ("d3", None)]


def test_reading_cells_takes_little_longer_than_parsing_their_sheet():
    cells = "".join(f'<c r="{c}1" t="inlineStr"><is><t xml:space="preserve">some text</t></is></c>' for c in "ABCDEFGHIJKLM")
    content = workbook(f'<row r="1">{cells}</row>' * 4_000, [])
    sheet = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/data.xml")

    def parse() -> None:
        parser = expat.ParserCreate(namespace_separator=" ")
        parser.StartElementHandler, parser.EndElementHandler = lambda tag, attributes: None, lambda tag: None
        parser.Parse(sheet, True)

    def seconds(job) -> float:
        start = time.process_time()
        job()
        return time.process_time() - start

    assert min(seconds(lambda: list(sheet_rows(content))) for _ in range(5)) < 1.8 * min(seconds(parse) for _ in range(5))


def test_technician_detail_agrees_with_its_parts(spark, odd):
    t = ticket_reports.cleaned_tickets(spark, odd)
    policy = ticket_reports.sla_policy(spark, odd)
    detail = {r.technician_name: r for r in technicians.technician_detail(t, policy).collect()}
    perf = {r.assigned_technician: r for r in technicians.technician_performance(t).collect()}
    days = {r.assigned_technician: r for r in technicians.technician_daily_volume(t).collect()}
    mix = technicians.technician_mix(t).collect()
    sla = technicians.technician_sla(t, policy).collect()
    assert set(detail) == {k for k in perf if k is not None}
    for name, d in detail.items():
        p = perf[name]
        assert (d.team, d.total_tickets, d.resolved) == (p.assigned_team, p.total_tickets, p.resolved_count)
        assert d.avg_resolution_hours == p.avg_resolution_hours
        assert d.median_resolution_hours == p.median_resolution_hours
        assert d.resolution_rate_pct == (p.resolution_rate_pct if p.resolution_rate_pct is not None else 0.0)
        assert d.avg_daily_volume == days[name].avg_daily_volume
        cats = {m.value: m.ticket_count for m in mix if m.assigned_technician == name and m.dimension == "category"}
        assert dict(d.category_breakdown) == {k: v for k, v in cats.items() if k is not None}
        pris = {m.value: m.ticket_count for m in mix if m.assigned_technician == name and m.dimension == "priority"}
        assert dict(d.priority_breakdown) == {k: v for k, v in pris.items() if k is not None}
        want = {s.priority: (s.total, s.within_sla, s.compliance_pct) for s in sla if s.assigned_technician == name}
        assert {k: tuple(v) for k, v in d.sla_compliance.items()} == want
    one = next(iter(detail))
    assert [r.technician_name for r in technicians.technician_detail(t, policy, name=one).collect()] == [one]
    assert technicians.technician_detail(t, policy, name="Nobody At All").count() == 0


def test_csv_values_follow_their_header(spark, tmp_path):
    folder = tmp_path / "vendor + exports"
    folder.mkdir()
    (folder / "a.csv").write_text("Status,Date\nOpen,2024-01-02\n")
    (folder / "b.csv").write_text('Date,Status,Problem\n2024-01-03,Closed,"two\nlines"\n')
    (folder / "c.csv").write_text("Status,Date\nResolved,2024-01-04\n")
    got = scan_csv(spark, str(folder))
    assert got.columns == ["Status", "Date", "Problem"]
    assert {tuple(r) for r in got.collect()} == {
        ("Open", "2024-01-02", None), ("Closed", "2024-01-03", "two\nlines"), ("Resolved", "2024-01-04", None),
    }


def test_loader_reads_workbooks_with_upper_case_suffix(spark, tmp_path):
    sheet = '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2" t="s"><v>1</v></c></row>'
    (tmp_path / "B.XLSX").write_bytes(workbook(sheet, ["Dispatch No.", "W-5"]))
    loaded = load_tickets(spark, str(tmp_path / "B.XLSX"), header_map={"Dispatch No.": "ticket_id"})
    assert [r.ticket_id for r in loaded.collect()] == ["W-5"]


def test_headers_of_compressed_and_empty_csv_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"Status,Date\nOpen,2024-01-02\n"))
    (tmp_path / "b.csv").write_text("Date,Status\n2024-01-03,Closed\n")
    (tmp_path / "c.csv").write_text("")
    got = scan_csv(spark, str(tmp_path))
    assert {(r.Status, r.Date) for r in got.collect()} == {("Open", "2024-01-02"), ("Closed", "2024-01-03")}


def test_bounds_reach_the_scan_of_typed_files(spark, odd, capsys):
    path = f"{odd}/desk_tickets.parquet"
    start, end = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    loaded = load_tickets(spark, path, start_date=start, end_date=end)
    loaded.explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(created_date" in pushed and "LessThanOrEqual(created_date" in pushed
    low, high = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 30)
    assert loaded.count() == sum(r[0] is not None and low <= r[0] <= high for r in spark.read.parquet(path).select("created_date").collect())


def test_database_reads_are_split(spark, monkeypatch):
    asked = []
    stored = spark.createDataFrame([("T-1", "Open")], "ticket_id string, status string")
    monkeypatch.setattr(jdbc, "scan_jdbc", lambda spark, *args: asked.append(args) or stored)
    options = {"url": "jdbc:x", "dbtable": "tickets"}
    assert load_tickets(spark, source="database", start_date="2024-01-01", end_date="2024-02-01", jdbc_options=options, partitions=8).count() == 1
    assert asked == [(options, "2024-01-01", "2024-02-01", None, 8)]
