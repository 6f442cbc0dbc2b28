"""Sources and sinks: archives, workbooks and reports, each checked by an exact round trip
with inputs built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import types as T

from stockplan.operators import stock as stock_ops
from stockplan.sources import archives, workbooks


class _GbkName(zipfile.ZipInfo):
    """Entry whose name is stored as GBK bytes without the UTF-8 flag, as old archivers do."""

    def _encodeFilenameFlags(self):
        return self.filename.encode("gbk"), self.flag_bits & ~0x800


def _gbk_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(_GbkName(name), data)
    return buf.getvalue()


def _xlsx(sheets: list[tuple[str, list[list[tuple[str, str, str]]]]], shared: list[str]) -> bytes:
    """A minimal workbook: each sheet is a list of rows, each row a list of (ref, type, value)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        sheet_tags = "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        )
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{sheet_tags}</sheets></workbook>')
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/s{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        rels += f'<Relationship Id="rIdS" Type="{rel}/sharedStrings" Target="sharedStrings.xml"/>'
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
        for i, (_, rows) in enumerate(sheets):
            body = ""
            for r, cells in rows:
                cs = ""
                for ref, kind, value in cells:
                    if kind == "s":
                        cs += f'<c r="{ref}" t="s"><v>{value}</v></c>'
                    elif kind == "inline":
                        cs += f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'
                    elif kind == "empty":
                        cs += f'<c r="{ref}"/>'
                    else:
                        cs += f'<c r="{ref}"><v>{value}</v></c>'
                body += f'<row r="{r}">{cs}</row>'
            zf.writestr(f"xl/worksheets/s{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_decode_workbook_cells():
    data = _xlsx(
        [
            ("notes", [(1, [("A1", "inline", "hello")])]),
            (
                "NA",
                [
                    (1, [("A1", "s", "0"), ("C1", "n", "12.0"), ("D1", "empty", "")]),
                    (2, []),
                    (4, [("B4", "inline", "line\nbreak"), ("AA4", "n", "7030042")]),
                ],
            ),
        ],
        ["汇总"],
    )
    rows = list(workbooks.decode_workbook(data))
    assert rows[0] == ("notes", 0, 2, 0, ["hello"])
    assert rows[1] == ("NA", 1, 2, 0, ["汇总", None, "12.0"])
    assert rows[2] == ("NA", 1, 2, 1, [])
    assert rows[3][:4] == ("NA", 1, 2, 3) and rows[3][4][1] == "line\nbreak"
    assert len(rows[3][4]) == 27 and rows[3][4][26] == "7030042" and rows[3][4][2] is None


def test_archive_to_stock_table(spark):
    header = ["SKUNo.", "P_SKU", "仓库", "已备未发", "海外库存", "SZ仓库存数量\n(除去已经备货)", "工厂已下单的量", "暂收仓待检/不良", "周期", "是否续卖", "等级"]
    cols = [chr(65 + i) for i in range(len(header))]
    rows_na = [
        (1, [("A1", "inline", "Stock NA")]),
        (2, [(f"{c}2", "inline", h) for c, h in zip(cols, header)]),
        (3, [(f"{c}3", k, v) for c, k, v in zip(cols, ["n", "inline", "inline", "n", "n", "n", "n", "n", "inline", "inline", "inline"],
                                              ["7030042.0", "FBA-P1", "US East 1", "12.0", "3", "-", "4", "1", "30d", "Y", "A"])]),
        (4, [("A4", "inline", "S2"), ("C4", "inline", "汇总"), ("D4", "n", "1")]),
        (5, []),
    ]
    book = _xlsx([("readme", [(1, [("A1", "inline", "notes")])]), ("NA", rows_na), ("totals", [])], [])
    drop = _gbk_zip({"20210510/": b"", "20210510/库存日报.xlsx": book, "20210510/空白.txt": b""})
    files = spark.createDataFrame(
        [("in/20210510.zip", dt.datetime(2021, 5, 11, 9), len(drop), drop)],
        "path string, modification_time timestamp_ntz, length long, content binary",
    )
    members = archives.extract_archives(files, "gbk")
    listed = {(r.member, r.is_dir, r.size) for r in members.collect()}
    assert listed == {("20210510/", True, 0), ("20210510/库存日报.xlsx", False, len(book)), ("20210510/空白.txt", False, 0)}
    assert {r.snapshot_date for r in members.collect()} == {dt.date(2021, 5, 10)}
    rows = workbooks.decode_workbooks(workbooks.workbook_members(members))
    table = stock_ops.load_stock_workbook(rows, path="workbook").collect()
    assert len(table) == 1
    r = table[0]
    assert (r.ssku, r.p_sku, r.sto_name, r.stockup, r.oversea_storage, r.sz_storage, r.in_factory, r.qc) == (
        "7030042", "FBA-P1", "US East 1", 12, 3, None, 4, 1
    )
    assert (r.storage_to_send, r.storage_sum, r.path, r.row_idx) == (15, None, "in/20210510.zip!20210510/库存日报.xlsx", 2)


def test_latest_drop_prefers_modification_time(spark):
    files = spark.createDataFrame(
        [("d/20210511.zip", dt.datetime(2021, 5, 11, 7)), ("d/20210510.zip", dt.datetime(2021, 5, 11, 9)),
         ("d/20210509.zip", dt.datetime(2021, 5, 11, 9))],
        "path string, modification_time timestamp_ntz",
    )
    pick = archives.latest_drop(files).collect()
    assert [(p.path, p.snapshot_date) for p in pick] == [("d/20210510.zip", dt.date(2021, 5, 10))]


def test_promote_header_finds_columns_by_name(spark):
    rows = spark.createDataFrame(
        [("p", 1, 1, ["x", "P_\nSKU", "SKUNo."]), ("p", 1, 2, ["1", "P", "S"]), ("p", 1, 3, ["2", None])],
        "path string, sheet_idx int, row_idx int, cells array<string>",
    )
    named = workbooks.promote_header(rows, [("SKUNo.", "ssku"), ("P_SKU", "p_sku"), ("仓库", "sto_name")])
    got = sorted((r.row_idx, r.ssku, r.p_sku, r.sto_name) for r in named.collect())
    assert got == [(2, "S", "P", None), (3, None, None, None)]


def test_expansion_in_small_chunks_is_identical(spark):
    drop = _gbk_zip({"d/": b"", "d/a.txt": b"x" * 50, "d/空白.txt": b"", "d/b.bin": bytes(range(256))})
    files = spark.createDataFrame([("in/20210510.zip", drop)], "path string, content binary")
    whole = archives.extract_archives(files, "gbk").collect()
    chunked = archives.extract_archives(files, "gbk", chunk_bytes=1).collect()
    assert sorted(whole, key=repr) == sorted(chunked, key=repr) and len(whole) == 4


def test_workbooks_with_macros_are_read_by_default(spark, scratch):
    book = _xlsx([("plan", [(1, [("A1", "inline", "sku")])])], [])
    for name in ("a.xlsx", "b.xlsm", "c.txt"):
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(book)
    rows = workbooks.read_sheet(spark, scratch, "plan").collect()
    assert sorted(os.path.basename(r.workbook) for r in rows) == ["a.xlsx", "b.xlsm"]


def test_workbooks_come_back_as_written(spark, scratch):
    text = [" 7030042.0", "a\r\nb <&> \"'", "Straße 汇总", None, "", "0012"]
    rows = [
        (name, sheet, i, [*text[: 3 + i], None, "12.5", "-", "1.0E7"])
        for name in ("a b=1%.xlsx", "é.xlsm")
        for sheet in ("first & 'one'", "second")
        for i in range(3)
    ]
    table = spark.createDataFrame(rows, "workbook string, sheet string, row_idx int, cells array<string>")
    workbooks.write_workbooks(table, f"{scratch}/books", numbers_from=3)
    assert {f for f in os.listdir(f"{scratch}/books") if f[0] != "."} == {"a b=1%.xlsx", "é.xlsm"}
    found = workbooks.read_workbooks(spark, f"{scratch}/books").collect()
    assert sorted((r.sheet, r.sheet_idx, r.row_idx, r.cells) for r in found) == sorted(
        (sheet, int(sheet == "second"), i, cells) for _, sheet, i, cells in rows
    )
    with zipfile.ZipFile(f"{scratch}/books/é.xlsm") as zf:
        assert zf.testzip() is None and b"macroEnabled" in zf.read("[Content_Types].xml")
