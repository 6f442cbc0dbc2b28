"""Excel workbooks (xlsx/xlsm) decoded on executors into ordered rows of text cells.

No spreadsheet library is needed: a workbook is a zip of XML parts. Each workbook is
decoded inside one ``mapInPandas`` task with a streaming XML parser, so memory holds one
worksheet row at a time plus the shared-string table. The result is one row per worksheet
row element: ``(workbook, sheet, sheet_idx, sheet_count, row_idx, cells array<string>)``.
Header promotion and typing then happen in Spark (:func:`promote_header`).
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.sources.writers import write_files

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"([A-Z]+)([0-9]*)")

# Decoded rows handed on at once.
_ROWS_HELD = 5000

ROW_SCHEMA = "workbook string, sheet string, sheet_idx int, sheet_count int, row_idx int, cells array<string>"


def _col_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    """Concatenated text of a string item: its own ``t`` and the ``t`` of each rich-text run;
    phonetic (``rPh``) runs are left out."""
    parts = [t.text or "" for t in elem.findall(_MAIN + "t")]
    parts += [t.text or "" for r in elem.findall(_MAIN + "r") for t in r.findall(_MAIN + "t")]
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in zf.namelist():
        return []
    out = []
    with zf.open(path) as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == _MAIN + "si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _sheet_list(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """Sheets in workbook order as (name, part path), and the shared-strings part path."""
    rels = {}
    shared = None
    rel_path = "xl/_rels/workbook.xml.rels"
    if rel_path in zf.namelist():
        for rel in ET.fromstring(zf.read(rel_path)).iter(_PKG + "Relationship"):
            target = rel.get("Target", "")
            full = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            rels[rel.get("Id")] = full
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = full
    if shared is None and "xl/sharedStrings.xml" in zf.namelist():
        shared = "xl/sharedStrings.xml"
    root = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = []
    for i, sh in enumerate(root.iter(_MAIN + "sheet")):
        part = rels.get(sh.get(_REL + "id")) or f"xl/worksheets/sheet{i + 1}.xml"
        sheets.append((sh.get("name"), part))
    return sheets, shared


def _cell_value(c, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_MAIN + "is")
        return None if node is None else _text_of(node)
    v = c.find(_MAIN + "v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def decode_workbook(data: bytes) -> Iterator[tuple[str, int, int, int, list]]:
    """Rows of every worksheet as ``(sheet, sheet_idx, sheet_count, row_idx, cells)``.

    ``cells`` runs from column A to the row's last non-empty cell, placed by cell reference;
    gaps are None. Text is returned exactly (newlines kept) and numbers as stored text
    (``12``, ``12.0``); a row without cells gives an empty list."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        sheets, shared_path = _sheet_list(zf)
        shared = _shared_strings(zf, shared_path)
        count = len(sheets)
        for idx, (name, part) in enumerate(sheets):
            if part not in zf.namelist():
                continue
            row_no = 0
            with zf.open(part) as fh:
                for _, elem in ET.iterparse(fh):
                    if elem.tag != _MAIN + "row":
                        continue
                    r = elem.get("r")
                    row_no = int(r) if r else row_no + 1
                    values = {}
                    pos = -1
                    for c in elem.findall(_MAIN + "c"):
                        ref = c.get("r")
                        pos = _col_index(ref) if ref else pos + 1
                        value = _cell_value(c, shared)
                        if value is not None:
                            values[pos] = value
                    width = max(values) + 1 if values else 0
                    yield name, idx, count, row_no - 1, [values.get(i) for i in range(width)]
                    elem.clear()


_ROW_COLUMNS = ("workbook", "sheet", "sheet_idx", "sheet_count", "row_idx", "cells")


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for workbook, content in zip(pdf["workbook"], pdf["content"]):
            for rows in batched(decode_workbook(bytes(content)), _ROWS_HELD):
                yield pd.DataFrame([(workbook, *row) for row in rows], columns=_ROW_COLUMNS)


def _decode_or_tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for i in range(len(pdf)):
            try:
                for rows in _decode_batches(iter([pdf.iloc[i : i + 1]])):
                    yield rows.assign(error=None)
            except Exception as error:  # whatever is wrong with a workbook, the others go on
                row = (pdf["workbook"].iloc[i], None, None, None, None, None, repr(error))
                yield pd.DataFrame([row], columns=[*_ROW_COLUMNS, "error"])


def decode_workbooks(files: DataFrame, name: str = "workbook", content: str = "content", keep_errors: bool = False) -> DataFrame:
    """Decode every workbook of ``files`` (columns ``name`` and ``content``) into rows. One that is
    unreadable fails the job; with ``keep_errors`` it gives a last row that names the ``error``."""
    books = files.select(F.col(name).alias("workbook"), F.col(content).alias("content"))
    if keep_errors:
        return books.mapInPandas(_decode_or_tell, f"{ROW_SCHEMA}, error string")
    return books.mapInPandas(_decode_batches, ROW_SCHEMA)


def workbook_members(members: DataFrame, suffixes: Sequence[str] = (".xlsx", ".xlsm")) -> DataFrame:
    """Archive members that are workbooks, named ``archive path + '!' + member``."""
    is_book = None
    for s in suffixes:
        cond = F.col("member").endswith(s)
        is_book = cond if is_book is None else (is_book | cond)
    return members.where(is_book & ~F.col("is_dir")).select(
        F.concat(F.col("path"), F.lit("!"), F.col("member")).alias("workbook"), "content"
    )


def promote_header(
    rows: DataFrame,
    columns: Sequence[tuple[str, str]],
    header_row: int = 1,
    keys: Sequence[str] = ("path", "sheet_idx"),
) -> DataFrame:
    """Name the data cells of each sheet by its header row.

    The header row (``row_idx == header_row``) of each sheet has every newline removed from
    its cells; each ``(header name, column)`` pair finds its cell position by exact name.
    Rows below the header keep their identity columns plus one text column per name
    (null when the sheet lacks that header). Headers are one row per sheet, joined back on
    ``keys``."""
    header = rows.where(F.col("row_idx") == header_row).select(
        *keys, F.transform("cells", lambda c: F.regexp_replace(c, "[\\r\\n]", "")).alias("_header")
    )
    data = rows.where(F.col("row_idx") > header_row).join(header, list(keys), "left")
    named = {
        col: F.try_element_at(F.col("cells"), F.nullif(F.array_position(F.col("_header"), name), F.lit(0)).cast("int"))
        for name, col in columns
    }
    return data.withColumns(named).drop("_header")


def all_null(cells: Column) -> Column:
    """True when every cell is null (an empty row included)."""
    return F.forall(cells, lambda c: c.isNull())


def read_workbooks(
    spark, path: str, pattern: str = "*.xls[xm]", skip_first: int = 0, skip_last: int = 0
) -> DataFrame:
    """Rows of every sheet of the workbooks under ``path`` (one task per file), leaving out
    the first ``skip_first`` and last ``skip_last`` sheets of each workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    rows = decode_workbooks(files, name="path")
    return rows.where(
        (F.col("sheet_idx") >= skip_first) & (F.col("sheet_idx") < F.col("sheet_count") - skip_last)
    )


def read_sheet(spark, path: str, sheet: str | int = 0, pattern: str = "*.xls[xm]") -> DataFrame:
    """Rows of one sheet, by name or 0-based position, of every workbook under ``path``."""
    rows = read_workbooks(spark, path, pattern)
    pick = F.col("sheet") == F.lit(sheet) if isinstance(sheet, str) else F.col("sheet_idx") == F.lit(sheet)
    return rows.where(pick)


_NUMBER = re.compile(r"-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?")
_BOOK_TYPE = {
    False: "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml",
    True: "application/vnd.ms-excel.sheet.macroEnabled.main+xml",
}
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"


def _col_letters(index: int) -> str:
    letters = ""
    while index >= 0:
        index, digit = index // 26 - 1, index % 26
        letters = chr(65 + digit) + letters
    return letters


def _sheet_xml(rows: Iterable[tuple[int, list]], numbers_from: int) -> Iterator[str]:
    yield f'<worksheet xmlns="{_MAIN[1:-1]}"><sheetData>'
    for row_idx, cells in rows:
        yield f'<row r="{row_idx + 1}">'
        for i, value in enumerate(cells):
            ref = f"{_col_letters(i)}{row_idx + 1}"
            if value is None:
                continue
            if i >= numbers_from and _NUMBER.fullmatch(value):
                yield f'<c r="{ref}"><v>{value}</v></c>'
            else:
                text = escape(value, {"\r": "&#13;"})
                yield f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        yield "</row>"
    yield "</sheetData></worksheet>"


def encode_workbook(sheets: Sequence[tuple[str, Iterable[tuple[int, list]]]], macros: bool, numbers_from: int = 0) -> bytes:
    """A workbook of named sheets, each of rows (0-based number, cells as text or None).

    Cells from position ``numbers_from`` on become numbers where their text is one; all others
    stay text, digits too. With ``macros`` the workbook is of the macro-enabled kind (``.xlsm``).
    The last byte is a newline, which zip archives allow as their comment.
    """
    head = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    types = "".join(f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" ContentType="{_SHEET_TYPE}"/>' for i in range(len(sheets)))
    links = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{_REL[1:-1]}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets))
    )
    tags = "".join(f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets))
    parts = {
        "[Content_Types].xml": '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_BOOK_TYPE[macros]}"/>{types}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{_PKG[1:-1]}">'
        f'<Relationship Id="rId1" Type="{_REL[1:-1]}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PKG[1:-1]}">{links}</Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN[1:-1]}" xmlns:r="{_REL[1:-1]}"><sheets>{tags}</sheets></workbook>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.comment = b"\n"
        for name, text in parts.items():
            zf.writestr(name, head + text)
        for i, (_, rows) in enumerate(sheets):
            with zf.open(f"xl/worksheets/sheet{i + 1}.xml", "w") as fh:
                fh.write(head.encode())
                for text in _sheet_xml(rows, numbers_from):
                    fh.write(text.encode())
    return out.getvalue()


def write_workbooks(rows: DataFrame, target: str, numbers_from: int = 0) -> None:
    """Write ``rows`` (columns ``workbook``, a file name ending in .xlsx or .xlsm, ``sheet``,
    ``row_idx`` and ``cells``) as workbooks into the new folder ``target``.

    Workbooks are made on executors, one by one; sheets stand in the order of their names. A
    workbook must fit into memory, so spread long tables over several.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, sheets in zip(batch["workbook"], batch["sheets"]):
                book = [(s["sheet"], [(r["row_idx"], r["cells"]) for r in s["rows"]]) for s in sheets]
                content = encode_workbook(book, name.endswith(".xlsm"), numbers_from)
                yield pd.DataFrame({"name": [name], "content": [content]})

    sheets = rows.groupBy("workbook", "sheet").agg(F.array_sort(F.collect_list(F.struct("row_idx", "cells"))).alias("rows"))
    books = sheets.groupBy("workbook").agg(F.array_sort(F.collect_list(F.struct("sheet", "rows"))).alias("sheets"))
    write_files(books.mapInPandas(encode, "name string, content binary"), target)
